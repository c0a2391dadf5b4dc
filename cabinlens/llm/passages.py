"""Stretches of text that recur, found without moving a row for every position.

Every window of a text is filed under its anchor, the smallest fingerprint of the short
grams inside it.  Equal windows have equal anchors, so a window can only recur where its
anchor does.  Texts are dealt into blocks of bounded size, and each block learns which of its
anchors recur anywhere.  Runs of windows under such an anchor then meet the other runs under
the same anchor, wherever they come from, and are compared window by window.

A block forwards equal runs once and settles the others itself.  Runs that begin or end in a
document's own words differ all the same, so a passage that a third of all documents share can
file a run for each of them under one anchor.  Such crowded anchors never meet in one task: every
block counts its distinct windows, the counts are added up by window across the cluster, and each
block learns which of its windows recur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.storage import stored
from cabinlens.llm.words import mix

BLOCK_BYTES = 4 << 20
#: Most windows under one anchor that are compared in a single task.
CROWD = 1 << 18
RUNS = "block long, anchor long, doc_id long, first int, count int, settled boolean, windows binary"
SPANS = "doc_id long, begin int, end int"


def in_blocks(documents: DataFrame) -> DataFrame:
    """Number documents by block, so that a block holds a few megabytes of text."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(total // BLOCK_BYTES + 1)))


def by_anchor(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Sort rows by anchor across the cluster and compare neighbours, many whole anchors at a time."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("anchor").to_numpy()
            # The last anchor of a batch may go on in the next.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (waiting and waiting[-1].column("anchor")[-1].as_py() != keys[0]):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(count, "anchor").sortWithinPartitions("anchor").mapInArrow(stream, schema)


def recurring(sampled: DataFrame) -> DataFrame:
    """The rows (anchor, places, ...) whose anchor has more than one place in all."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        keys, places = rows["anchor"].to_numpy(), rows["places"].to_numpy()
        total = np.add.reduceat(places, np.unique(keys, return_index=True)[1])
        keep = np.repeat(total, np.unique(keys, return_counts=True)[1]) > 1
        return rows.filter(pa.array(keep)).combine_chunks().to_batches(max_chunksize=None)[0] if keep.any() else pa.RecordBatch.from_pylist([], rows.schema)

    return by_anchor(sampled, compare, sampled._jdf.schema().toDDL())


def runs(low: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of wanted windows under one anchor."""
    at = np.flatnonzero(wanted)
    if not len(at):
        return at, at
    new = np.concatenate([[True], (np.diff(at) > 1) | (low[at[1:]] != low[at[:-1]])])
    return at[new], at[np.concatenate([new[1:], [True]])]


def run_rows(block: int, ids: np.ndarray, anchor: np.ndarray, first: np.ndarray, count: np.ndarray, windows: list[bytes], earlier: bool) -> pa.Table:
    """Rows for the runs of one block; equal runs meet other blocks through one of them.

    With ``earlier`` a window goes if a smaller document has it, so equal runs of other
    documents than the smallest are settled here.  Otherwise any second place will do, and
    equal runs are all settled, but one of them still shows its windows to other blocks.
    """
    names = pa.array(windows, pa.binary()).dictionary_encode().indices.to_numpy()
    order = np.lexsort((first, ids, names))
    head = _group_starts(names[order])
    settled, shown = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    if earlier:
        settled[order] = ids[order] != ids[order][head]
        shown = ~settled
    else:
        settled[order] = np.bincount(head, minlength=len(ids))[head] > 1
        shown[order] = head == np.arange(len(ids))
    key = np.where(shown, anchor, mix(ids.astype(np.uint64) + mix(first.astype(np.uint64))))
    windows = pa.array(windows, pa.binary(), mask=~shown) if len(windows) else pa.array([], pa.binary())
    return pa.table({"block": np.full(len(ids), block, np.int64), "anchor": key.view(np.int64), "doc_id": ids, "first": first.astype(np.int32), "count": count.astype(np.int32), "settled": settled, "windows": windows})


def _group_starts(names: np.ndarray) -> np.ndarray:
    """For sorted names, the position where each entry's group begins."""
    starts = np.concatenate([[True], names[1:] != names[:-1]])[: len(names)]
    return np.flatnonzero(starts)[np.cumsum(starts) - 1]


def _spans(rows: pa.Table, row: np.ndarray, gone: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans of the runs' windows that go; ``row`` tells the run of each window."""
    ids, first, count = (rows[name].to_numpy() for name in ("doc_id", "first", "count"))
    low, high = runs(row, gone)
    begin = first[row[low]] + low - (np.cumsum(count) - count)[row[low]]
    return pa.record_batch({"doc_id": ids[row[low]], "begin": begin.astype(np.int32), "end": (begin + high - low + length).astype(np.int32)})


def settle(found: DataFrame, unpack: Callable[[pa.Array], np.ndarray], length: int, earlier: bool) -> DataFrame:
    """Compare runs under the same anchor; returns each document's spans to remove.

    ``unpack`` turns a column of runs into the fingerprints of all their windows.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["doc_id"].to_numpy()
        codes = unpack(rows["windows"].combine_chunks())
        row = np.repeat(np.arange(len(ids)), rows["count"].to_numpy())
        gone = rows["settled"].to_numpy()[row]
        if earlier:
            order = np.lexsort((ids[row], codes))
            gone[order] |= ids[row][order] != ids[row][order][_group_starts(codes[order])]
        else:
            order = np.argsort(codes)
            same = codes[order][1:] == codes[order][:-1]
            gone[order[1:][same]] = True
            gone[order[:-1][same]] = True
        return _spans(rows, row, gone, length)

    done = found.where("windows is null").selectExpr("doc_id", "first as begin", f"first + count + {length - 1} as end")
    shown = found.where("windows is not null")
    # Each crowded anchor has over CROWD windows, so there are few enough to send to every task.
    crowded = stored(shown.groupBy("anchor").agg(F.sum("count").alias("size")).where(F.col("size") > CROWD).select("anchor"), "crowded")
    spans = done.unionAll(by_anchor(shown.drop("block").join(F.broadcast(crowded), "anchor", "left_anti"), compare, SPANS))
    if not crowded.isEmpty():
        spans = spans.unionAll(_settle_crowded(shown.join(F.broadcast(crowded), "anchor", "left_semi"), unpack, length, earlier))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _settle_crowded(shown: DataFrame, unpack: Callable[[pa.Array], np.ndarray], length: int, earlier: bool) -> DataFrame:
    """The same for runs under crowded anchors, by adding up windows instead of gathering runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = unpack(batch.column("windows"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("count").to_numpy())
            block, ids = (batch.column(name).to_numpy()[row] for name in ("block", "doc_id"))
            order = np.lexsort((ids, codes, block))
            block, codes, ids = block[order], codes[order], ids[order]
            new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (block[1:] != block[:-1])])[: len(codes)])
            places = np.diff(np.append(new, len(codes)))
            yield pa.RecordBatch.from_arrays([pa.array(codes[new].view(np.int64)), pa.array(block[new]), pa.array(ids[new]), pa.array(places)], ["code", "block", "least", "places"])

    def mark(rows: pa.Table, known: pa.Table) -> pa.Table:
        codes = unpack(rows["windows"].combine_chunks())
        row = np.repeat(np.arange(len(rows)), rows["count"].to_numpy())
        gone = rows["settled"].to_numpy()[row]
        if len(known):
            names, least = known["code"].to_numpy().view(np.uint64), known["least"].to_numpy()
            order = np.argsort(names)
            at = order[np.minimum(np.searchsorted(names, codes, sorter=order), len(names) - 1)]
            gone |= (names[at] == codes) & ((least[at] != rows["doc_id"].to_numpy()[row]) | (not earlier))
        return pa.Table.from_batches([_spans(rows, row, gone, length)])

    held = stored(shown.mapInArrow(count, "code long, block long, least long, places long"), "windows")
    again = held.groupBy("code").agg(F.min("least").alias("least"), F.sum("places").alias("places")).where("places > 1")
    known = held.select("code", "block").join(again.select("code", "least"), "code")
    return shown.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(mark, SPANS)


def covered(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which entries of a run of texts lie in one of their texts' spans."""
    edge = np.zeros(int(bounds[-1]) + 1, np.int32)
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    begin, end = (column.to_numpy(zero_copy_only=False) for column in spans.flatten().flatten())
    base = np.repeat(bounds[:-1], sizes)
    np.add.at(edge, base + begin, 1)
    np.add.at(edge, base + end, -1)
    return np.cumsum(edge[:-1]) > 0
