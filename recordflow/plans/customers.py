"""Jobs over customer files: ingest, select, merge, route, snapshot and upsert.

Customer files are comma-separated 'Id,Name,LastName,City' lines with a
header at the top of each file (and sometimes repeated inside it). Later
files may carry newer versions of a customer.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import export_delimited, lower_full
from recordflow.operators.graphs import components
from recordflow.operators.ingest import Field, ingest_where
from recordflow.operators.relational import drop_header, filter_equals, route
from recordflow.plans.layouts import CUSTOMER_DISPLAY_HEADER, CUSTOMER_HEADER, parse_customers
from recordflow.sources.readers import read_table
from recordflow.sources.storage import materialize
from recordflow.sources.writers import header_row, write_lines, write_lines_with_header, write_parquet, write_routed

CUSTOMER_COLUMNS = ["id", "name", "last_name", "city"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_lines")


def typed_customers(lines: DataFrame) -> DataFrame:
    return parse_customers(lines).valid


def ingest_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customers with their source file; repeats kept."""
    return typed_customers(_lines(spark, data_dir))


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and invalid customer lines with their source file (header lines are dropped, not quarantined)."""
    return parse_customers(_lines(spark, data_dir)).quarantine


def write_ingested_customers(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Write the typed customer table and its quarantine; returns their paths."""
    return parse_customers(_lines(spark, data_dir)).write(out_path)


def customers_in_city(spark: SparkSession, data_dir: str, city: str = "Los Angeles") -> DataFrame:
    """Typed customers whose city equals the given one exactly."""
    return filter_equals(typed_customers(_lines(spark, data_dir)), "city", city).select(*CUSTOMER_COLUMNS)


def customer_text(df: DataFrame) -> DataFrame:
    """'id,name,last_name,city' lines, unquoted; null prints as 'null'."""
    return df.select(export_delimited(CUSTOMER_COLUMNS).alias("value"))


def write_customers_in_city(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str, city: str = "Los Angeles") -> None:
    """Write the selected customers as comma-separated lines, no header, and the lines that do not parse."""
    write_lines(customer_text(customers_in_city(spark, data_dir, city)), out_path)
    write_lines(customer_quarantine(spark, data_dir), quarantine_path)


def select_city_before_typing(lines: DataFrame, city: str = "Los Angeles"):
    """Select lines by the raw fourth field, then type only the survivors.

    Returns (typed, quarantine): selected lines whose id is not an integer go
    to the quarantine; unselected lines (headers included) are skipped.
    """
    layout = [Field("id", 1, "bigint"), Field("name", 2), Field("last_name", 3), Field("city", 4)]
    parsed = ingest_where(lines.select("value"), ",", 4, city, layout, 4)
    return parsed.valid.select(*CUSTOMER_COLUMNS), parsed.quarantine.select("value")


def customers_in_city_with_header(spark: SparkSession, data_dir: str, city: str = "Los Angeles") -> DataFrame:
    """Header 'Id, Name, LastName, City' then one line per selected customer.

    The header row is the first partition of the union, so a text write puts
    it in the first part file.
    """
    good, _ = select_city_before_typing(_lines(spark, data_dir), city)
    head = header_row(spark, CUSTOMER_DISPLAY_HEADER)
    return head.union(customer_text(good))


def write_customers_in_city_with_header(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str, city: str = "Los Angeles") -> None:
    good, bad = select_city_before_typing(_lines(spark, data_dir), city)
    write_lines_with_header(customer_text(good), CUSTOMER_DISPLAY_HEADER, out_path)
    write_lines(bad, quarantine_path)


def merge_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header line, then every line of every file that is not exactly the header."""
    lines = drop_header(_lines(spark, data_dir).select("value"), CUSTOMER_HEADER)
    head = header_row(spark, CUSTOMER_HEADER)
    return head.union(lines)


def write_merged_customer_files(spark: SparkSession, data_dir: str, out_path: str) -> None:
    lines = drop_header(_lines(spark, data_dir).select("value"), CUSTOMER_HEADER)
    write_lines_with_header(lines, CUSTOMER_HEADER, out_path)


ROUTE_CITIES = ["Los Angeles", "Phoenix"]


def route_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket 0 for Los Angeles, 1 for Phoenix, 2 for every other city (exact match)."""
    return route(typed_customers(_lines(spark, data_dir)).select(*CUSTOMER_COLUMNS), "city", ROUTE_CITIES)


def write_routed_customers(spark: SparkSession, data_dir: str, out_path: str, quarantine_path: str) -> list[str]:
    """Write each bucket to its own text output in one pass, then the lines that do not parse; empty buckets still exist."""
    write_lines(customer_quarantine(spark, data_dir), quarantine_path)
    routed = route_customers_by_city(spark, data_dir)
    text = routed.select(export_delimited(CUSTOMER_COLUMNS).alias("value"), "bucket")
    return write_routed(text, "bucket", len(ROUTE_CITIES) + 1, out_path)


def export_customers_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customers back to 'id,name,last_name,city' lines."""
    return customer_text(typed_customers(_lines(spark, data_dir)))


def latest_versions(typed: DataFrame) -> DataFrame:
    """Per id, the version from the greatest source_file.

    The maximum of (source_file, name, last_name, city) picks the newest file
    and, within it, one of its lines deterministically; it aggregates
    map-side, so a customer repeated in many files costs one partial row per task.
    """
    best = F.max(F.struct("source_file", "name", "last_name", "city")).alias("w")
    return typed.groupBy("id").agg(best).select(
        "id", F.col("w.name").alias("name"), F.col("w.last_name").alias("last_name"),
        F.col("w.city").alias("city"), F.col("w.source_file").alias("source_file"),
    )


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer table: one row per id from the newest file holding it."""
    return latest_versions(typed_customers(_lines(spark, data_dir)))


def customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and valid lines per city as written."""
    return typed_customers(_lines(spark, data_dir)).groupBy("city").agg(
        F.countDistinct("id").alias("customer_count"), F.count(F.lit(1)).alias("line_count")
    )


def customer_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids arriving with two or more distinct (name, last_name, city) versions."""
    return (
        typed_customers(_lines(spark, data_dir))
        .groupBy("id")
        .agg(
            F.countDistinct(F.struct("name", "last_name", "city")).alias("version_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("source_file").alias("file_count"),
        )
        .where(F.col("version_count") >= 2)
    )


def customer_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: line, header, valid, blank and other invalid counts."""
    checked = parse_customers(_lines(spark, data_dir)).checked

    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        n("header").alias("header_count"),
        n("valid").alias("valid_count"),
        n("blank").alias("blank_count"),
        n("invalid").alias("other_invalid_count"),
    )


# ---------------------------------------------------------------- history


def customer_versions(typed: DataFrame) -> DataFrame:
    """Every version of each customer, with the files that brought and replaced it.

    Files count in the order of their names. A customer's state in a file is the
    greatest of its lines there by city, last name and name. A version starts
    where the state differs from the one in the customer's file before, so a
    state that comes back is a new version. An id has one row per file at most
    when its files are put in order.
    """
    states = typed.groupBy("id", "source_file").agg(F.max(F.struct("city", "last_name", "name")).alias("state"))
    files = Window.partitionBy("id").orderBy("source_file")
    starts = states.withColumn("before", F.lag("state").over(files)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "id", F.row_number().over(files).alias("version"), "state.name", "state.last_name", "state.city",
        F.col("source_file").alias("first_file"), F.lead("source_file").over(files).alias("replaced_in_file"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers as they were, version by version."""
    return customer_versions(typed_customers(_lines(spark, data_dir)))


def write_customer_history(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_parquet(customer_history(spark, data_dir), out_path)


# ------------------------------------------------------------- duplicates


def one_edit_apart(names: DataFrame, most: int = 300_000) -> DataFrame:
    """Links (a, b) that connect the nodes of all names of one place that are one edit apart.

    'names' has a node for each place and full name; names have three characters or more.
    Names one edit apart share what is left when one character goes, so names meet
    by equal keys and are never compared pair by pair: names that leave the same
    rest at the same place differ in that character only, and a name that equals
    another's rest lacks one character.

    Such names also share the half that the edit leaves alone. So names are dealt by
    their halves, and only then cut into rests, of which a task has about 'most'.
    """
    length = F.length("full")
    # With both halves dealt, each character is left out about one and a half times.
    rests = (names.agg(F.sum(length)).first()[0] or 0) * 3 / 2
    parts = max(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rests / most))
    halves = []
    # The shorter of two names is cut in the middle; a name is as long as that one, or one longer.
    for shorter in (length, length - 1):
        start = F.floor(shorter / 2).cast("int")
        end = shorter - start
        halves.append(F.struct(F.left("full", start).alias("half"), (start + 1).alias("low"), length.alias("high")))
        halves.append(F.struct(F.right("full", end).alias("half"), F.lit(1).alias("low"), (length - end).alias("high")))
    part = F.pmod(F.xxhash64("place", "half"), F.lit(parts)).cast("int")
    dealt = names.select("place", "full", "node", F.inline(F.array_distinct(F.array(*halves)))).withColumn("part", part).drop("half").repartitionById(parts, "part")
    # At 0 stands the whole name. Long texts are compared by digests.
    cut = dealt.withColumn("at", F.explode(F.concat(F.array(F.lit(0)), F.sequence("low", "high"))))
    rest = F.concat(F.expr("substring(full, 1, at - 1)"), F.expr("substring(full, at + 1)"))
    cut = cut.select("part", "place", F.when(F.length(rest) > 64, F.sha2(rest, 256)).otherwise(rest).alias("rest"), "at", "node")
    equal, entry = Window.partitionBy("rest", "place", "part").orderBy("at", "node"), F.struct("at", "node")
    met = cut.select("at", "node", F.lag(entry).over(equal).alias("before"), F.first(entry).over(equal).alias("first"))
    replaced = F.when(F.col("before.at") == F.col("at"), F.col("before.node"))
    removed = F.when(F.col("first.at") == 0, F.col("first.node"))
    return met.select(F.explode(F.array(replaced, removed)).alias("a"), F.col("node").alias("b")).where("a <> b")


def same_customers(customers: DataFrame) -> DataFrame:
    """Customers of one city whose full names are equal or one edit apart, in groups.

    An edit adds, removes or replaces one character. Case and outer spaces don't
    count, accents do. A group holds all customers that such matches connect, and
    is named by its least id; customers without a match, first or last name are
    left out. 'customers' has one row per id.
    """
    plain = {c: lower_full(F.trim(c)) for c in ("name", "last_name", "city")}
    read = customers.select(*CUSTOMER_COLUMNS, plain["city"].alias("place"), plain["name"].alias("_first"), plain["last_name"].alias("_last"))
    read = read.where((F.col("_first") != "") & (F.col("_last") != "") & F.col("place").isNotNull())
    read = materialize(read.select(*CUSTOMER_COLUMNS, "place", F.concat_ws(" ", "_first", "_last").alias("full")), "customers")
    names = materialize(read.groupBy("place", "full").agg(F.min("id").alias("node"), F.count("*").alias("members")), "names")
    linked = components(one_edit_apart(names))
    groups = names.join(linked, "node", "left").where(F.col("component").isNotNull() | (F.col("members") > 1))
    # Written first, so that Spark knows its size when it joins the customers.
    groups = materialize(groups.select("place", "full", F.coalesce("component", "node").alias("group_id")), "groups")
    return read.join(groups, ["place", "full"]).select("group_id", *CUSTOMER_COLUMNS)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers registered under several ids, misspelt names included, so that their records can be merged."""
    return same_customers(customer_history(spark, data_dir).where("replaced_in_file IS NULL"))


# ----------------------------------------------------------------- upsert


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """(version, folder) of every committed version, oldest first."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_COMMITTED")):
            out.append((int(name[2:].split("-")[0]), f"{table_path}/{name}"))
    return sorted(out)


def read_customer_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current version of a stored customer table, or None when empty."""
    versions = _committed_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{versions[-1][1]}/table")


def upsert_customer_files(
    spark: SparkSession, lines: DataFrame, table_path: str, files_per_commit: int | None = None, max_commits: int | None = None
) -> DataFrame | None:
    """Apply customer files in source_file order to a stored table keyed by id.

    Each commit takes the next pending files, unions their valid lines with
    the current table and keeps, per id, the version from the greatest file
    (a new id is inserted, a known id takes the newer version). A commit
    writes '<table_path>/v=<n>/table' and the cumulative list of applied files
    '<table_path>/v=<n>-<token>/files' into a fresh folder, then marks the
    version committed; readers only see committed versions, and nothing is
    overwritten or deleted. A stop at any point loses at most the commit in
    progress, and a rerun skips files already applied, so applying a file
    twice changes nothing. Only file names reach the driver, never rows.
    max_commits stops early, as a scheduled run would.
    """
    versions = _committed_versions(spark, table_path)
    current = versions[-1] if versions else None
    applied = (
        spark.read.text(f"{current[1]}/files").withColumnRenamed("value", "source_file")
        if current is not None
        else spark.createDataFrame([], "source_file string")
    )
    pending = sorted(
        r[0] for r in lines.select("source_file").distinct().join(applied, "source_file", "left_anti").collect()
    )
    step = files_per_commit or max(len(pending), 1)
    commits = 0
    for start in range(0, len(pending), step):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = pending[start : start + step]
        chunk_df = spark.createDataFrame([(f,) for f in chunk], "source_file string")
        fresh = typed_customers(lines.where(F.col("source_file").isin(chunk))).select(*CUSTOMER_COLUMNS, "source_file")
        files = chunk_df
        if current is not None:
            fresh = fresh.unionByName(spark.read.parquet(f"{current[1]}/table"))
            files = applied.unionByName(chunk_df)
        nxt = 0 if current is None else current[0] + 1
        folder = f"{table_path}/v={nxt}-{uuid.uuid4().hex[:12]}"
        latest_versions(fresh).write.parquet(f"{folder}/table")
        files.select(F.col("source_file").alias("value")).write.text(f"{folder}/files")
        fs, marker = _fs(spark, f"{folder}/_COMMITTED")
        fs.create(marker, False).close()
        current = (nxt, folder)
        applied = spark.read.text(f"{folder}/files").withColumnRenamed("value", "source_file")
        commits += 1
    return read_customer_table(spark, table_path)


def upsert_customer_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply all customer files to a stored table and return its final state.

    Without table_path, the table lives in a fresh folder under the session's
    shared checkpoint folder.
    """
    from recordflow.sources.storage import scratch_path

    path = table_path or scratch_path(spark, "customer_table")
    out = upsert_customer_files(spark, _lines(spark, data_dir), path)
    if out is None:
        return spark.createDataFrame([], "id bigint, name string, last_name string, city string, source_file string")
    return out
