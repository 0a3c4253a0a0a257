"""Jobs over order amounts: orders far above a customer's usual amount, and classes of customers by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ingest import Field, ingest_delimited
from recordflow.operators.timelines import running_sums
from recordflow.plans.orders import order_total_per_customer
from recordflow.sources.readers import read_table


def order_details(lines: DataFrame) -> DataFrame:
    """Valid order lines with their two codes: customer_id, f1, f2 (text) and amount (int)."""
    layout = [Field("customer_id", 1), Field("f1", 2), Field("f2", 3), Field("amount", 4, "int")]
    return ingest_delimited(lines, ",", layout, 4).valid


def median_amounts(orders: DataFrame, slices: int | None = None) -> DataFrame:
    """Exact median and number of orders per customer.

    Orders are counted per amount; running counts over the sorted amounts tell
    which amounts stand in the middle. A customer's amounts are never gathered.
    """
    amounts = orders.groupBy("customer_id", "amount").agg(F.count("*").alias("n"))
    ranked = running_sums(amounts, ["customer_id"], ["amount"], {"upto": "n"}, slices)
    totals = amounts.groupBy("customer_id").agg(F.sum("n").alias("order_count"))
    at = [F.min(F.when(F.col("upto") * 2 >= F.col("order_count") + extra, F.col("amount"))).cast("double") for extra in (0, 1)]
    return ranked.join(totals, "customer_id").groupBy("customer_id", "order_count").agg(((at[0] + at[1]) / 2).alias("median_amount"))


def amounts_above_usual(orders: DataFrame, times: float = 10, least_orders: int = 5, slices: int | None = None) -> DataFrame:
    """Orders of more than 'times' the customer's median, for customers with a positive median and enough orders."""
    usual = median_amounts(orders, slices).where((F.col("order_count") >= least_orders) & (F.col("median_amount") > 0))
    return orders.join(usual, "customer_id").where(F.col("amount") > F.col("median_amount") * times).select("customer_id", "f1", "f2", "amount", "median_amount")


def unusual_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders far above what the customer usually spends, to catch entry errors and fraud."""
    return amounts_above_usual(order_details(read_table(spark, data_dir, "order_lines")))


def sales_classes(totals: DataFrame, first: int = 80, second: int = 95, slices: int | None = None) -> DataFrame:
    """Customers by sales, largest first, with running totals and class A, B or C.

    A customer is in class A if those before bring less than 'first' percent of
    all sales, else in B below 'second' percent. Sums are exact. Customers with
    a total of 0 or less are left out.
    """
    buyers = totals.where("total_amount > 0").select("customer_id", "total_amount", (-F.col("total_amount")).alias("minus"), F.lit(1).alias("one"))
    running = running_sums(buyers, [], ["minus", "customer_id"], {"running_amount": F.col("total_amount").cast("decimal(38,0)"), "sales_rank": "one"}, slices)
    everything = buyers.select(F.sum(F.col("total_amount").cast("decimal(28,0)")).cast("decimal(30,0)")).scalar()
    before = (F.col("running_amount") - F.col("total_amount")).cast("decimal(30,0)") * 100
    return running.select(
        "customer_id", "total_amount", "sales_rank", F.col("running_amount").cast("bigint").alias("running_amount"),
        F.when(before < everything * first, "A").when(before < everything * second, "B").otherwise("C").alias("sales_class"),
    )


def customer_sales_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class A customers bring the first 80 percent of sales, B the next 15 and C the last 5."""
    return sales_classes(order_total_per_customer(spark, data_dir))
