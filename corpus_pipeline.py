"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before it kept and is written as Parquet, so a lost
executor or a later failure never repeats finished stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabinlens.llm.decontamination import drop_contaminated
from cabinlens.llm.mixing import Mixture
from cabinlens.llm.near_duplicates import drop_near_duplicates
from cabinlens.llm.quality import drop_low_quality
from cabinlens.llm.repeated_passages import drop_repeated_passages
from cabinlens.llm.storage import stored
from cabinlens.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, trained on the labelled ones, finds good."""
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document holds."""
    return drop_repeated_passages(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: stretches of text by output shard and slot, sources at their target weights."""
    return Mixture(docs).texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark),
    ("mixture", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
