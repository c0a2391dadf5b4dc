"""Intermediate tables in the shared folder, so that a lost executor never costs finished work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.workspace import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder of the shared storage for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/cabinlens/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps start from it, not from its inputs.

    The write's shuffle files go as soon as it ends, since nothing reads them again.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def one_row_per_document(documents: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """The named columns with ``key`` as a key.

    Rows without a key are left out, and of rows that share one the smallest stays.
    Tables whose keys are all there and distinct, the usual case, are only checked.
    """
    chosen = documents.select(key, *columns)
    odd = chosen.groupBy(key).agg(F.count("*").alias("copies")).where(f"copies > 1 or {key} is null")
    if odd.isEmpty():
        return chosen
    kept = chosen.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("row"))
    return kept.select(key, "row.*")
