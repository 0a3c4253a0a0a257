"""Locations for intermediate results shared by all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the cluster's shared checkpoint folder.

    The folder is the one the session names in 'spark.checkpoint.dir'; each
    call returns a new sub-path, so concurrent jobs never share files.
    """
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    base = base or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return f"{base.rstrip('/')}/recordflow/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a reused intermediate result once and read it back, cutting its lineage.

    The table goes to a fresh folder under the session's shared checkpoint
    folder, so every executor can read it and a lost executor costs no
    recomputation. Columnar files are cheaper to write and scan than a
    row-serialised checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
