"""Jobs over order, user and return lines: totals, groups, joins and key checks.

Keys are raw text and compare exactly ('0100345' differs from '100345').
The hot customer holds a large share of all orders, so sums and counts rely on
map-side partial aggregation, and joins keep the order lines on the streamed
side. Spark chooses each join by the sides' measured size, and adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.parse import to_bigint
from recordflow.functions.text import export_delimited
from recordflow.operators.joins import anti_join, cogroup, flag_membership, semi_join
from recordflow.operators.relational import count_rows
from recordflow.plans.layouts import parse_order_amounts, parse_order_fields, parse_returns, parse_users
from recordflow.sources.readers import read_table
from recordflow.sources.writers import write_lines

ORDER_COLUMNS = ["user_id", "f1", "f2", "amount"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_users(read_table(spark, data_dir, "user_lines")).valid


def _return_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_returns(read_table(spark, data_dir, "return_lines")).valid.select("customer_id")


def order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines as raw text: user_id, f1, f2, amount."""
    return parse_order_fields(_orders(spark, data_dir)).valid


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines with a 32-bit amount: customer_id (text), amount (int)."""
    return parse_order_amounts(_orders(spark, data_dir)).valid


def order_amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_amounts(_orders(spark, data_dir)).quarantine


# ------------------------------------------------------------ aggregates


def order_totals(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("customer_id").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"), F.count(F.lit(1)).alias("order_count")
    )


def order_total_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit order total and line count per raw customer key."""
    return order_totals(order_amounts(spark, data_dir))


def write_order_totals(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write 'customer_id, total' lines and the quarantined lines."""
    totals = order_total_per_customer(spark, data_dir)
    write_lines(totals.select(F.concat_ws(", ", "customer_id", F.col("total_amount").cast("string")).alias("value")), out_path)
    write_lines(order_amount_quarantine(spark, data_dir), quarantine_path)


def order_amounts_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount of each customer as one ascending array, duplicates kept."""
    return order_amounts(spark, data_dir).groupBy("customer_id").agg(
        F.sort_array(F.collect_list("amount")).alias("amounts")
    )


def order_amount_stats_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: count, exact total, smallest, largest and mean amount."""
    return order_amounts(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
    )


def count_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order lines, bad and repeated ones included; 0 when empty."""
    return count_rows(_orders(spark, data_dir), "line_count")


def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw order lines, compared exactly."""
    return _orders(spark, data_dir).select("value").distinct()


# ------------------------------------------------------------------ joins


def orders_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a valid order line and a valid user line with equal keys."""
    users = _users(spark, data_dir)
    return order_fields(spark, data_dir).join(users, "user_id").select(*ORDER_COLUMNS, "name")


def orders_left_join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders_with_users plus each unmatched order line once with a null name."""
    users = _users(spark, data_dir)
    return order_fields(spark, data_dir).join(users, "user_id", "left").select(*ORDER_COLUMNS, "name")


def users_right_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matching pairs, user fields first, plus each user with no order once.

    Built as the inner join (order lines streamed, users on the build side)
    plus the users whose key is absent from the distinct order keys, so the
    hot order key never sits on a buffered join side.
    """
    users = _users(spark, data_dir)
    orders = order_fields(spark, data_dir)
    matched = orders.join(users, "user_id").select("user_id", "name", "f1", "f2", "amount")
    order_keys = orders.select("user_id").distinct()
    lonely = users.join(order_keys, "user_id", "left_anti").select(
        "user_id", "name", *[F.lit(None).cast("string").alias(c) for c in ("f1", "f2", "amount")]
    )
    return matched.unionByName(lonely)


def cogroup_orders_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key in either input: all its orders and all its user names, sorted."""
    orders = order_fields(spark, data_dir)
    users = _users(spark, data_dir)
    return cogroup(
        {
            "orders": (orders, "user_id", F.struct("f1", "f2", "amount")),
            "names": (users, "user_id", F.col("name")),
        },
        key="key",
    )


def orders_without_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of customers never returning anything, typed after the anti join.

    The id is parsed only on kept lines; kept lines with a non-integer id are
    left out here and reported by orders_without_returns_quarantine.
    """
    kept = anti_join(order_fields(spark, data_dir), _return_keys(spark, data_dir), "user_id", "customer_id")
    typed = kept.select(to_bigint("user_id").alias("id"), "f1", "f2", "amount")
    return typed.where(F.col("id").isNotNull())


def orders_without_returns_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = anti_join(order_fields(spark, data_dir), _return_keys(spark, data_dir), "user_id", "customer_id")
    return kept.where(to_bigint("user_id").isNull()).select(*ORDER_COLUMNS)


def write_orders_without_returns(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> None:
    write_lines(orders_without_returns(spark, data_dir).select(export_delimited(["id", "f1", "f2", "amount"]).alias("value")), out_path)
    write_lines(orders_without_returns_quarantine(spark, data_dir).select(export_delimited(ORDER_COLUMNS).alias("value")), quarantine_path)


def orders_of_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose key is in the returns list; repeated returns never multiply rows."""
    return semi_join(order_fields(spark, data_dir), _return_keys(spark, data_dir), "user_id", "customer_id").select(*ORDER_COLUMNS)


def users_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user lines whose key matches no valid order line."""
    keys = order_fields(spark, data_dir).select("user_id").distinct()
    return _users(spark, data_dir).join(keys, "user_id", "left_anti").select("user_id", "name")


def orders_with_user_and_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """orders_left_join_users with 'returned': whether the key is in the returns list."""
    joined = orders_left_join_users(spark, data_dir)
    return flag_membership(joined, _return_keys(spark, data_dir), "user_id", "customer_id", "returned").select(
        *ORDER_COLUMNS, "name", "returned"
    )


def joined_text(df: DataFrame) -> DataFrame:
    """Rows as comma-separated text, null printed as 'null'."""
    return df.select(export_delimited(df.columns).alias("value"))


def write_orders_with_users(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write orders with their users as text, and the order and user lines with too few fields."""
    write_lines(joined_text(orders_with_users(spark, data_dir)), out_path)
    bad_users = parse_users(read_table(spark, data_dir, "user_lines")).quarantine
    write_lines(parse_order_fields(_orders(spark, data_dir)).quarantine.unionByName(bad_users), quarantine_path)


def write_orders_left_join_users(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write all orders as text, with their users where known."""
    write_lines(joined_text(orders_left_join_users(spark, data_dir)), out_path)


def write_users_right_join_orders(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write all users as text, with their orders where placed."""
    write_lines(joined_text(users_right_join_orders(spark, data_dir)), out_path)


def order_lines_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines by outcome: valid amounts, blank lines, and other invalid lines.

    One row per outcome that occurs, with its line count; the counts add up
    to the number of order lines.
    """
    checked = parse_order_amounts(_orders(spark, data_dir)).checked
    return checked.groupBy(F.col("status").alias("outcome")).agg(F.count(F.lit(1)).alias("line_count"))


def object_store_order_lines(spark: SparkSession, location: str, preview_rows: int = 20, conf_prefix: str = "recordflow.objectstore.") -> DataFrame:
    """Order lines read from text objects under an object-store location.

    Credentials and region come from session configuration and are never
    printed; a bounded preview of the lines is shown before the lines are
    returned.
    """
    from recordflow.sources.readers import read_object_store
    from recordflow.sources.writers import show_preview

    lines = read_object_store(spark, location, conf_prefix)
    if preview_rows:
        show_preview(lines, preview_rows)
    return lines
