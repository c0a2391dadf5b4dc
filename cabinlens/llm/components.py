"""Connected components of a table of links, by repeated joins with Spark.

Each pass points every node at the smallest node among its neighbours, first over its
larger neighbours and then over its smaller ones.  Chains shorten geometrically, so a few
passes settle even long ones, and a hub with many links is only ever reduced by ``min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the smallest node it can reach: (node, component).

    ``links`` is read twice, so it should be a stored table.
    """
    edges = _larger_first(links.toDF("a", "b"))
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _larger_first(large.unionAll(least.select("a", F.col("low").alias("b"))))
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(down.select("a", F.col("low").alias("b")))
        edges = stored(_larger_first(small).distinct(), "links")
        if _all_stars(edges):
            break
    tops = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(tops)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other, which points nowhere itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).unionAll(edges.select("b", F.lit(0)).distinct())
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("all")).where("out > 0 and all > 1").isEmpty()


def _larger_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
