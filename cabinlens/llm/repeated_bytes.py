"""Remove every byte that lies in a string which also occurs elsewhere in the corpus.

A suffix array finds repeats by sorting suffixes and comparing neighbours.  Sorting every
suffix of a corpus moves many times its size, so only a sample is sorted across the cluster,
one that covers all differences: any two equal strings of the wanted length hold a sampled
position at the same offset.  The sample takes the smallest fingerprint in every window, which
needs an eighth of the positions that fixed residues would.  Samples are named by the string
that starts there and sorted by name; names that occur once drop out.  The suffixes between
samples are then merged in under their sample, and neighbours in the sorted order compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.passages import RUNS, covered, in_blocks, recurring, run_rows, runs, settle
from cabinlens.llm.storage import one_row_per_document, stored
from cabinlens.llm.words import BYTE_CODES, Texts, anchors, as_long, buffers, lowest, running, slices, windows, within
from cabinlens.sources.tables import table_path


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Cut from each text all bytes covered by a ``length``-byte string that also starts elsewhere.

    Texts count as UTF-8, a null as empty; a string never crosses documents, but its other place
    may be in the same one and may overlap it.  Rows without a doc_id are left out; of rows that
    share one, the smallest text counts.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), ``kept`` being the remaining bytes.
    """
    width = max(1, length // 3)
    documents = in_blocks(one_row_per_document(documents, "text"))

    def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        found = windows(running(BYTE_CODES[texts.data]), width)
        return found, lowest(found, texts.bounds, length, width)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            found, low = grams(texts)
            at = anchors(found, low)
            block = texts.ids("block")[np.searchsorted(texts.bounds, at, side="right") - 1]
            order = np.lexsort((block, found[at]))
            names, block = found[at][order], block[order]
            new = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (block[1:] != block[:-1])])[: len(at)])
            places = np.diff(np.append(new, len(at)))
            yield pa.RecordBatch.from_arrays([as_long(names[new]), pa.array(block[new]), pa.array(places)], ["anchor", "block", "places"])

    def merge(texts: pa.Table, names: pa.Table) -> pa.Table:
        known = np.sort(names["anchor"].to_numpy()).view(np.uint64)
        ids, anchor, first, count, strings = [], [], [], [], []
        for part in slices(texts.select(["doc_id", "text"]).to_batches()):
            _, low = grams(part)
            begin, end = runs(low, np.isin(low, known) & (low > 0))
            row = np.searchsorted(part.bounds, begin, side="right") - 1
            ids.append(part.ids()[row])
            anchor.append(low[begin])
            first.append(begin - part.bounds[row])
            count.append(end - begin + 1)
            data = part.data.tobytes()
            strings.extend(data[b : e + length] for b, e in zip(begin.tolist(), end.tolist()))
        if not strings:
            return run_rows(0, np.zeros(0, np.int64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, [], False)
        return run_rows(texts["block"][0].as_py(), *(np.concatenate(x) for x in (ids, anchor, first, count)), strings, False)

    def unpack(strings: pa.Array) -> np.ndarray:
        data, bounds = buffers(strings)
        return windows(running(BYTE_CODES[data]), length)[within(bounds, length)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            gone = covered(texts.batch.column("spans"), texts.bounds)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = texts.bounds[texts.bounds < len(gone)]
            begins[edges] = gone[edges]
            removed, spans, left = (np.concatenate([[0], np.cumsum(x)])[texts.bounds] for x in (gone, begins, ~gone))
            data = texts.data[~gone].tobytes()
            kept = [data[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [texts.batch.column("doc_id"), *(pa.array(np.diff(x)) for x in (texts.bounds, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    names = recurring(documents.select("block", "text").mapInArrow(sample, "anchor long, block long, places long"))
    found = documents.groupBy("block").cogroup(stored(names, "names").groupBy("block")).applyInArrow(merge, RUNS)
    spans = stored(settle(stored(found, "runs"), unpack, length, False), "spans")
    texts = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return texts.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without 200-byte strings that occur elsewhere, as counts and a digest."""
    cut = remove_repeated_bytes(spark.read.parquet(table_path(sf_dir, "documents")))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
