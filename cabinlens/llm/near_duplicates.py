"""Groups of near-duplicate documents: MinHash bands propose, Bayesian bounds prune, full sets decide.

Documents are sets of word shingles.  Documents with equal sets form one class at once.
Signatures of the classes are cut into bands; classes that agree on a band are candidates.
A candidate pair's signatures are compared batch by batch, and the pair is given up as soon
as the posterior chance that its similarity reaches the threshold falls below ``miss``.
The survivors' full shingle sets decide.

A band shared by very many documents never yields all its pairs.  Its members are first
compared with one hub each, which joins the bulk of a group of copies.  After that only
members that still lie in different components are compared with each other, in blocks of
bounded size, and a block puts out only links that the full sets confirm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.components import components
from cabinlens.llm.storage import one_row_per_document, stored
from cabinlens.llm.words import Texts, running, slices, stretches, windows, words
from cabinlens.sources.tables import table_path

BANDS, ROWS, BATCH = 40, 6, 40
#: Most documents on one side of a block of comparisons, about.
TILE = 256


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text of fewer words has its whole sequence as one."""
    found = words(texts, lower=True)
    total = running(found.codes)
    grams = windows(total, width)
    for low, high in zip(found.bounds[:-1], found.bounds[1:]):
        if high - low >= width:
            yield np.unique(grams[low : high - width + 1])
        else:
            yield stretches(total, np.array([low]), np.array([high])) if high > low else grams[:0]


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240607)
    size = (BANDS * ROWS, 1)
    return draw.integers(0, 2**31, size, np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 2**32, size, np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the fixed permutations of 32-bit values."""
    times, plus = _permutations()
    low = np.full(len(times), 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(values), 2048):
        np.minimum(low, (values[first : first + 2048] * times + plus).min(axis=1), out=low)
    return low


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            sizes, keys, signatures = [], [], []
            for found in shingle_sets(texts, width):
                sizes.append(len(found))
                keys.append(hashlib.sha1(found).digest()[:16])
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [texts.batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


@cache
def least_matches(similarity: float, miss: float) -> np.ndarray:
    """Per batch boundary, the fewest equal signature values with which a pair may go on.

    With a uniform prior, m of n equal values give the similarity a Beta(m + 1, n - m + 1)
    posterior; a pair goes on while the mass at or above the threshold is ``miss`` or more.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            mass = np.exp(log - log.max())
            if mass[grid >= similarity].sum() >= miss * mass.sum():
                break
        bounds.append(m)
    return np.array(bounds)


def likely(left: np.ndarray, right: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Positions of the pairs of signatures that no batch rules out."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for step, bound in enumerate(least_matches(similarity, miss)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, equal = alive[equal >= bound], equal[equal >= bound]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)


def _likely(similarity: float, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = likely(_signatures(batch.column("left")), _signatures(batch.column("right")), similarity, miss)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _links_in_tile(width: int, similarity: float, miss: float):
    """Links between the two sides of a block of documents, first by signatures, then by full sets."""

    def run(tile: pa.Table) -> pa.Table:
        side = tile["left"].to_numpy()
        ids, groups = tile["doc_id"].to_numpy(), tile["component"].to_numpy()
        signatures = _signatures(tile["signature"].combine_chunks())
        rows, columns = np.flatnonzero(side), np.flatnonzero(~side)
        # The first batch rules out most pairs; only the others' whole signatures are looked at.
        heads, least, found = signatures[columns, :BATCH], least_matches(similarity, miss)[0], []
        for row in rows:
            close = np.count_nonzero(heads == signatures[row, :BATCH], axis=1) >= least
            others = columns[close & (groups[columns] != groups[row])]
            others = others[likely(np.broadcast_to(signatures[row], (len(others), BANDS * ROWS)), signatures[others], similarity, miss)]
            found.extend((row, other) for other in others)
        needed = np.unique(np.array(found, np.int64).reshape(-1, 2))
        chosen = tile.select(["text"]).take(pa.array(needed)).combine_chunks()
        sets = dict(zip(needed.tolist(), (one for texts in slices(chosen.to_batches()) for one in shingle_sets(texts, width))))
        links = [(ids[a], ids[b]) for a, b in found if similar(sets[a], sets[b], round(similarity * 100))]
        low, high = np.sort(np.array(links, np.int64).reshape(-1, 2), axis=1).T
        return pa.table({"a": low, "b": high})

    return run


def _confirmed(width: int, similarity: float):
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                one = pa.RecordBatch.from_arrays([batch.column(name)], ["text"])
                sides.append((found for texts in slices(iter([one])) for found in shingle_sets(texts, width)))
            keep = [similar(left, right, percent) for left, right in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-3) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id of its group of near duplicates.

    Documents are linked when their shingle sets' Jaccard similarity is ``similarity`` or more,
    and groups are the connected components.  A null or wordless text has no shingles and no
    links.  Rows without a doc_id are left out; of rows that share one, the smallest text counts.

    Returns (doc_id, n_shingles, component_id, kept); ``kept`` marks each group's smallest id.
    """
    documents = one_row_per_document(documents, "text")
    sketches = stored(documents.mapInArrow(_sketch(width), "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    ids = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = stored(sketches.join(ids.select(F.col("class_id").alias("doc_id")), "doc_id").select("doc_id", "n_shingles", "signature"), "classes")

    band = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(signature, i * {4 * ROWS} + 1, {4 * ROWS})))")
    entries = classes.select(F.explode(band).alias("band"), "doc_id", "n_shingles")
    shared = entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "band"), "members")
    # The text that copies derive from agrees with more of them than they do with each other.
    weight = members.groupBy("doc_id").agg(F.struct(F.sum("size").alias("size"), (-F.col("doc_id")).alias("tie")).alias("weight"))
    hubs = members.join(weight, "doc_id").groupBy("band").agg(F.max_by("doc_id", "weight").alias("hub"))
    members = stored(members.drop("size").join(hubs, "band"), "members")

    texts = stored(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    def verify(pairs: DataFrame) -> DataFrame:
        for table, column, check in ((classes, "signature", _likely(similarity, miss)), (texts, "text", _confirmed(width, similarity))):
            left, right = (table.select(F.col("doc_id").alias(key), F.col(column).alias(side)) for key, side in (("a", "left"), ("b", "right")))
            pairs = pairs.join(left, "a").join(right, "b").mapInArrow(check, "a long, b long")
        return pairs

    # Most documents of a group meet its hub in some band: one comparison each.
    best = members.where("doc_id <> hub").groupBy("doc_id", "hub").count().groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    links = stored(verify(best.toDF("a", "b")), "verified")
    groups = components(links)

    # What is left: members of a band outside its largest component, against the other components.
    placed = members.join(groups, members.doc_id == groups.node, "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band")
    parts = parts.agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.max("size").alias("most")).where("most < size")
    tiles = placed.join(parts, "band").selectExpr("band", "doc_id", "component", "component <> main as minor", f"int(ceil((size - most) / {TILE})) as tall", f"int(ceil(size / {TILE})) as wide")
    left = tiles.where("minor").selectExpr("*", "true as left", "pmod(xxhash64(doc_id), tall) as row", "explode(sequence(0, wide - 1)) as column")
    right = tiles.selectExpr("*", "false as left", "explode(sequence(0, tall - 1)) as row", "pmod(xxhash64(doc_id), wide) as column")
    rows = left.unionAll(right).join(classes, "doc_id").join(texts, "doc_id").select("band", "row", "column", "left", "doc_id", "component", "signature", "text")
    more = stored(rows.groupBy("band", "row", "column").applyInArrow(_links_in_tile(width, similarity, miss), "a long, b long").distinct(), "verified")
    groups = components(links.unionAll(more))

    of_class = ids.join(groups, ids.class_id == groups.node, "left").select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    result = sketches.drop("signature").join(of_class, "set_key", "left")
    result = result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words, at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), width=2)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Rows without a doc_id are left out; of rows that share one, the one with the smallest text stays.
    """
    others = [name for name in documents.columns if name not in ("doc_id", "text")]
    single = one_row_per_document(documents, "text", *others)
    kept = near_duplicates(single).where("kept").select("doc_id")
    return single.join(kept, "doc_id", "left_semi").select(documents.columns)
