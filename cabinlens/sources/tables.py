"""Readers for the tables of a survey warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads use the declared schema, so column pruning and filter pushdown reach the
Parquet scan and no inference pass is spent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabinlens.sources.schemas import SCHEMAS

SURVEY_TABLES = ("survey_train", "survey_test", "upload_batches", "form_requests", "stored_scores")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one table of the warehouse folder as a file stream with its declared schema.

    A table stored as a folder of Parquet parts streams that folder; a table
    stored as a single file streams the warehouse folder filtered to that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
