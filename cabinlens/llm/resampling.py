"""Draw the documents that look most like a target collection, by importance resampling.

Runs of words are hashed into buckets.  A bucket's gain compares how often the target and the
corpus fill it, a document's weight is the mean gain of its runs, and a draw adds noise to each
weight, so that likelier documents win more often but not always.

The corpus is counted by line: lines that recur, as in copied documents, licences and menus, are
counted once and multiplied by their occurrences.  Runs that cross a line break are added
separately.  Run hashes are CRC-32 values, computed for many words at once with numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens.llm.storage import stored
from cabinlens.llm.words import Texts, slices, words
from cabinlens.sources.tables import table_path

#: Bytes as they count: digits, a-z and everything beyond ASCII stay, A-Z become a-z, the rest parts words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (_CRC >> 1)
#: Longer words are hashed one by one.
LONG = 64


def crc_after(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings that are continued by the stretches [start, end) of ``data``."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    state, at, falling = ~before[order], starts[order], -sizes[order]
    for k in range(int(min(sizes.max(initial=0), LONG))):
        some = state[: np.searchsorted(falling, -k)]
        some[:] = _CRC[(some ^ data[at[: len(some)] + k]) & 255] ^ (some >> 8)
    after = np.empty_like(before)
    after[order] = ~state
    for row in order[: np.searchsorted(falling, -LONG)].tolist():
        after[row] = zlib.crc32(data[starts[row] + LONG : ends[row]], int(after[row]))
    return after


def run_buckets(texts: Texts, longest: int, buckets: int, crossing: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of each run of 1 to ``longest`` words, by length; with ``crossing`` only of runs over a line break."""
    data = _LETTERS[texts.data]
    found = words(Texts(texts.batch, data, texts.bounds))
    row, count = found.rows, len(found.starts)
    # A run's first word, last word and hash so far.
    first, hashes = np.arange(count), np.zeros(count, np.uint32)
    breaks = np.cumsum(texts.data == 10)[found.starts] if crossing and count else None
    for length in range(longest):
        last = first + length
        if length:
            inside = last < count
            inside[inside] = row[first[inside]] == row[last[inside]]
            first, last, hashes = first[inside], last[inside], hashes[inside]
            hashes = _CRC[(~hashes ^ np.uint32(32)) & 255] ^ (~hashes >> 8)
            hashes = ~hashes
        hashes = crc_after(hashes, data, found.starts[last], found.ends[last])
        wanted = slice(None) if breaks is None else breaks[first] != breaks[last]
        yield row[first][wanted], (hashes % np.uint32(buckets)).astype(np.int64)[wanted]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; ``texts`` holds a column text.

    The result has one entry per bucket, whatever the number of texts.
    """

    def counter(crossing: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, np.int64)
            for part in slices(batches):
                times = part.batch.column("times").to_numpy()
                for row, bucket in run_buckets(part, longest, buckets, crossing):
                    # Lines that occur once are by far the most.
                    total += np.bincount(bucket, minlength=buckets)
                    often = times[row] > 1
                    np.add.at(total, bucket[often], times[row][often] - 1)
            filled = np.flatnonzero(total)
            yield pa.record_batch({"bucket": filled, "runs": total[filled]})

        return count

    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("times"))
    broken = texts.where(F.col("text").contains("\n")).select("text", F.lit(1).cast("long").alias("times"))
    counts = lines.mapInArrow(counter(False), "bucket long, runs long").unionAll(broken.mapInArrow(counter(True), "bucket long, runs long"))
    total = np.zeros(buckets, np.int64)
    for bucket, runs in counts.groupBy("bucket").agg(F.sum("runs")).collect():
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the shares of target and corpus, each bucket holding one run more."""
    inside = (target + 1.0) * (corpus.sum() + float(len(corpus)))
    outside = (corpus + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(inside / outside)).astype(np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, favouring those whose runs of words are common in ``target``.

    Returns (doc_id, n_features, weight, score, rank) for every row of ``documents``.  ``rank``
    numbers the drawn ones by falling score, then doc_id, and is null for the others.  Documents
    with fewer than ``least_words`` words or without a doc_id count in the corpus but are not drawn;
    a missing doc_id has no score either.  Null texts are empty and weigh 0, as do texts without
    words.  Rows that share a doc_id are drawn separately.
    """
    gains = bucket_gains(bucket_counts(documents.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            size = part.batch.num_rows
            runs, gain, singles = np.zeros(size, np.int64), np.zeros(size, np.int64), None
            for row, bucket in run_buckets(part, longest, buckets):
                runs += np.bincount(row, minlength=size)
                singles = runs.copy() if singles is None else singles
                edges = np.searchsorted(row, np.arange(size + 1))
                gain += np.diff(np.concatenate([[0], np.cumsum(gains[bucket])])[edges])
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([part.batch.column("doc_id"), *map(pa.array, (singles, runs, gain // np.maximum(runs, 1)))], names)

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "draws")
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    entrants = scored.where(able)
    # Scores are whole thousandths of logarithms, so there are some ten thousand different ones at most.
    sizes = entrants.groupBy("score").agg(F.count("*").alias("size"))
    above = F.sum("size").over(Window.orderBy(F.desc("score"))) - F.col("size")
    drawn = entrants.count() * percent // 100
    places = sizes.select("score", above.alias("above")).where(F.col("above") < drawn)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features"))
    ranked = entrants.join(places, "score", "left").withColumn("rank", F.when(place <= drawn, place))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionAll(scored.where(~able).select(*columns, F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark items; every document with its score."""
    documents, target = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    return resample(documents, target)
