"""Nearest neighbours by cosine: cross-polytope hashing proposes, exact cosines rank.

A unit vector is spun by a pseudo-random rotation, made of sign flips and fast Hadamard
transforms, and filed under the signed axis it then lies nearest to.  Close vectors often
share an axis.  Each of several tables uses a rotation of its own; a query also probes the next
nearest axes of every table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.storage import stored
from cabinlens.sources.tables import table_path

#: Most queries that one task compares with a bucket's vectors at a time.
QUERY_GROUP = 256


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, step, size = rows.copy(), 1, rows.shape[1]
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        step *= 2
    return rows / np.sqrt(size)


def nearest_axes(units: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes nearest to each vector after the rotation of one table, nearest first.

    Axis k counts as k where the component is positive and as -k - 1 where it is negative.
    """
    size = 1 << max(1, units.shape[1] - 1).bit_length()
    signs = np.random.default_rng([7919, table]).choice([-1.0, 1.0], (3, size))
    spun = np.zeros((len(units), size))
    spun[:, : units.shape[1]] = units
    for flips in signs:
        spun = hadamard(spun * flips)
    probes = min(probes, size)
    best = np.argsort(-np.abs(spun), axis=1, kind="stable")[:, :probes]
    return np.where(np.take_along_axis(spun, best, axis=1) >= 0, best, -best - 1)


def _buckets(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                ids, vectors = part.column("vec_id"), part.column("vector")
                lengths = np.diff(vectors.offsets.to_numpy())
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    picked = vectors.take(pa.array(rows))
                    values = picked.flatten().to_numpy().reshape(len(rows), length)
                    values = values / np.abs(values).max(axis=1, keepdims=True)
                    units = values / np.linalg.norm(values, axis=1, keepdims=True)
                    for table in range(tables):
                        axes = nearest_axes(units, table, probes)
                        yield pa.RecordBatch.from_arrays(
                            [
                                ids.take(pa.array(np.repeat(rows, axes.shape[1]))),
                                pa.array(np.full(axes.size, length, np.int32)),
                                pa.array(np.full(axes.size, table, np.int32)),
                                pa.array(axes.ravel().astype(np.int32)),
                            ],
                            ["vec_id", "size", "slot", "axis"],
                        )

    return run


def _rank(count: int):
    """Rank one tile: a bounded group of queries against a bounded share of a bucket."""

    def run(tile: pa.Table) -> pa.Table:
        asks = tile["query"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        size = len(tile["vector"][0])
        vectors = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), size)
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        rows, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        cosines = units[rows] @ units[others].T
        cosines[ids[rows][:, None] == ids[others][None]] = -np.inf
        found = []
        for row, line in zip(rows, cosines):
            # Scores this close are settled in the last step, so near ties all go on.
            edge = np.partition(line, -count)[-count] - 1e-9 if len(line) > count else -2.0
            near = np.flatnonzero((line >= edge) & (line > -np.inf))
            near = near[np.lexsort((ids[others[near]], -np.round(line[near], 12)))][: count + 3]
            found.append((np.full(len(near), ids[row]), ids[others[near]]))
        left, right = (np.concatenate(side) for side in zip(*found)) if found else (ids[:0], ids[:0])
        return pa.table({"query_id": left, "vec_id": right})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, tables: int = 24, probes: int = 4, share: int = 4096) -> DataFrame:
    """The ``count`` nearest vectors of each query by cosine, among those that share a bucket with it.

    Both frames hold (vec_id, vector), ``queries`` being rows of ``vectors``.  A query is never its
    own neighbour.  Null and zero vectors and those with null or non-finite components take no
    part; vectors only meet others of their length.  Of rows that share an id, one counts.  Ties
    go to the smaller vec_id.  A query with fewer than ``count`` vectors in its buckets is compared
    with all vectors instead.  Buckets are ranked in tiles of at most about ``share`` vectors.

    Returns (query_id, rank, vec_id, score).
    """
    usable = F.expr("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)")

    def clean(frame: DataFrame) -> DataFrame:
        rows = frame.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(usable)
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors = stored(clean(vectors), "vectors")
    queries = stored(vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "queries")
    schema = "vec_id long, size int, slot int, axis int"
    bucket = ["size", "slot", "axis"]

    def ranked(asks: DataFrame, answers: DataFrame) -> DataFrame:
        """Compare rows of equal buckets tile by tile; each tile puts out its best only."""
        asked = asks.groupBy(*bucket).agg(F.count("*").alias("asked"))
        held = answers.groupBy(*bucket).agg(F.count("*").alias("held"))
        sizes = asked.join(held, bucket).selectExpr(*bucket, f"int(ceil(asked / {QUERY_GROUP})) as tall", f"int(ceil(held / {share})) as wide")
        rows = asks.join(sizes, bucket).selectExpr(*bucket, "vec_id", "true as query", "pmod(xxhash64(vec_id), tall) as row", "explode(sequence(0, wide - 1)) as column")
        columns = answers.join(sizes, bucket).selectExpr(*bucket, "vec_id", "false as query", "explode(sequence(0, tall - 1)) as row", "pmod(xxhash64(vec_id), wide) as column")
        tiles = rows.unionAll(columns).join(vectors, "vec_id").select(*bucket, "row", "column", "query", "vec_id", "vector")
        return tiles.groupBy(*bucket, "row", "column").applyInArrow(_rank(count), "query_id long, vec_id long")

    found = stored(ranked(queries.mapInArrow(_buckets(tables, probes), schema), vectors.mapInArrow(_buckets(tables, 1), schema)).distinct(), "candidates")
    met = found.groupBy("query_id").count().where(F.col("count") >= count).select(F.col("query_id").alias("vec_id"))
    rest = queries.join(met, "vec_id", "left_anti")
    everything = [F.size("vector").alias("size"), F.lit(0).alias("slot"), F.lit(0).alias("axis")]
    more = ranked(rest.select("vec_id", *everything), vectors.select("vec_id", *everything))

    pairs = found.unionAll(more).distinct().join(queries.toDF("query_id", "query"), "query_id").join(vectors, "vec_id")
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), double(0), (s, x) -> s + x)"
    score = F.expr(f"{dot.format('query', 'vector')} / (sqrt({dot.format('query', 'query')}) * sqrt({dot.format('vector', 'vector')}))")
    best = pairs.select("query_id", "vec_id", score.alias("score")).groupBy("query_id").agg(F.expr("array_sort(collect_list(struct(-score as far, vec_id, score)))").alias("near"))
    return best.select("query_id", F.posexplode(F.slice("near", 1, count)).alias("rank", "near")).select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all of them."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
