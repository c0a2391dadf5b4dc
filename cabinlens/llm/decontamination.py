"""Find benchmark items inside documents, also slightly changed ones.

Items and all document windows of an item's length get 64-bit SimHash fingerprints of their pairs
of neighbouring words.  An index by blocks of 16 bits finds every window whose fingerprint lies
within the Hamming radius of an item: two that differ in at most 15 bits differ in at most 3 bits
of one of the four blocks.  The similarity of the weighted shingles, each weighing as often as it
occurs, then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.words import Words, running, slices, stretches, windows, words
from cabinlens.sources.tables import table_path

RADIUS = 15
BLOCKS = 4
#: Most benchmark text that goes to every task at once; more text takes more passes.
PASS_BYTES = 1 << 20
#: Items that share one index, about 0.25 MB.
INDEX_ITEMS = 8
#: Windows that are fingerprinted at once, few enough for the processor's cache.
STEP = 1 << 15
_VALUES = np.arange(1 << 16, dtype=np.uint16)
#: What to flip in a block to get all blocks that differ from it in few enough bits.
_FLIPS = _VALUES[np.bitwise_count(_VALUES) <= RADIUS // BLOCKS]


def signs(pairs: np.ndarray) -> np.ndarray:
    """A row of 64 signs, 1 or -1, for each pair of words."""
    return np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """64-bit SimHash per row of summed signs: a bit is set where the sum is positive."""
    return np.packbits((sums > 0).reshape(-1)).view(np.uint64)


class Index:
    """Finds fingerprints near those of a few items of equal length."""

    def __init__(self, length: int, items: list[int], bits: np.ndarray):
        self.length, self.items, self.bits = length, np.array(items), bits
        blocks = bits.view(np.uint16).reshape(-1, BLOCKS)
        self.close = np.zeros((BLOCKS, 1 << 16), bool)
        for block in range(BLOCKS):
            self.close[block, blocks[:, block, None] ^ _FLIPS] = True

    def near(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in ``bits``, item) whose fingerprints differ in at most :data:`RADIUS` bits."""
        blocks = bits.view(np.uint16).reshape(-1, BLOCKS)
        maybe = self.close[0][blocks[:, 0]]
        for block in range(1, BLOCKS):
            maybe |= self.close[block][blocks[:, block]]
        at = np.flatnonzero(maybe)
        near = np.bitwise_count(self.bits[:, None] ^ bits[at]) <= RADIUS
        item, found = np.divmod(np.flatnonzero(near), max(1, len(at)))
        return at[found], self.items[item]


class Items:
    """Benchmark items with their shingles, and the indexes of their fingerprints by length."""

    def __init__(self, rows: pa.Table, width: int):
        self.width = width
        self.ids, self.grams = [], []
        by_length = defaultdict(list)
        for texts in slices(rows.to_batches()):
            found = words(texts, lower=True)
            total = running(found.codes)
            pairs = windows(total, 2)
            for row, (low, high) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                if high - low >= width:
                    starts = np.arange(low, high - width + 1)
                    by_length[int(high - low)].append((len(self.ids), signs(pairs[low : high - 1]).sum(axis=0, dtype=np.int64)))
                    self.ids.append(texts.batch.column("item_id")[row].as_py())
                    self.grams.append(np.sort(stretches(total, starts, starts + width)))
        self.indexes = []
        for length, items in sorted(by_length.items()):
            for first in range(0, len(items), INDEX_ITEMS):
                numbers, sums = zip(*items[first : first + INDEX_ITEMS])
                self.indexes.append(Index(length, list(numbers), fingerprints(np.array(sums))))

    def candidates(self, found: Words, total: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first words, items) of all windows near an item; a text shorter than the item is one window.

        ``total`` is the running hash of the words found.
        """
        if not self.indexes or len(found.codes) < 2:
            return
        pairs = windows(total, 2)
        sizes = np.diff(found.bounds)
        room = np.repeat(found.bounds[1:], sizes) - np.arange(len(found.codes))
        longest = self.indexes[-1].length
        # Sums over a window fit in the type that holds the longest length, even where running sums wrap.
        small = np.min_scalar_type(-longest)
        for first in range(0, len(pairs), STEP):
            part = signs(pairs[first : first + STEP + longest])
            sums = np.zeros((len(part) + 1, 64), small)
            np.cumsum(part, axis=0, dtype=small, out=sums[1:])
            length, bits = 0, None
            for index in self.indexes:
                if index.length != length:
                    length = index.length
                    count = max(0, min(STEP, len(sums) - length + 1))
                    bits = fingerprints(sums[length - 1 : length - 1 + count] - sums[:count])
                at, item = index.near(bits)
                inside = room[first + at] >= length
                yield first + at[inside], item[inside]
        short = np.flatnonzero((sizes >= self.width) & (sizes < longest))
        if len(short):
            whole = np.concatenate([signs(pairs[found.bounds[row] : found.bounds[row + 1] - 1]).sum(axis=0, dtype=np.int64)[None] for row in short])
            bits = fingerprints(whole)
            for index in self.indexes:
                # Fewer shingles than this share of the item's cannot be similar enough.
                fits = (sizes[short] < index.length) & (sizes[short] - self.width + 1 >= least * (index.length - self.width + 1))
                at, item = index.near(bits[fits])
                yield found.bounds[short[fits][at]], item


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, each weighing as often as it occurs."""
    names, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = (np.bincount(part, minlength=len(names)) for part in (place[: len(left)], place[len(left) :]))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _search(rows: pa.Table, width: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(rows, width)
        for texts in slices(batches):
            found = words(texts, lower=True)
            total = running(found.codes)
            grams = windows(total, width)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for starts, near in items.candidates(found, total, least):
                owners = np.searchsorted(found.bounds, starts, side="right") - 1
                for start, row, item in zip(starts.tolist(), owners.tolist(), near.tolist()):
                    size = min(len(items.grams[item]), int(found.bounds[row + 1]) - start - width + 1)
                    alike = similarity(grams[start : start + size], items.grams[item])
                    if alike >= least:
                        best[row, item] = max(best.get((row, item), (0.0, 0)), (alike, -start))
            found_rows = [(texts.batch.column("doc_id")[row].as_py(), items.ids[item], -start - int(found.bounds[row]), alike) for (row, item), (alike, start) in best.items()]
            columns = list(zip(*found_rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "first_word", "similarity"])

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, first_word, similarity), the best place of each.

    An item is found where a window of as many words has a weighted similarity of ``least`` or more
    over shingles of ``width`` lower-case words.  Items of fewer words are ordinary phrases and never
    count, nor do null texts.  Repeated items count once per row; repeated documents each count.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = total // PASS_BYTES + 1, None
    for turn in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).toArrow()
        more = documents.select("doc_id", "text").mapInArrow(_search(items, width, least), "doc_id long, item_id long, first_word long, similarity double")
        found = more if found is None else found.unionAll(more)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it begins."""
    return contaminated(*(spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns.

    Rows are judged by their own text, so a missing or repeated ``doc_id`` makes no difference.
    """
    by_text = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contaminated(by_text, benchmark).select(F.col("doc_id").alias("__leaking")).distinct()
    return documents.join(found, F.xxhash64("text") == F.col("__leaking"), "left_anti")
