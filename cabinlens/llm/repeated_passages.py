"""Remove word passages that an earlier document already holds, with Aho-Corasick automata.

Short phrases are sampled so that every passage of the wanted length holds one, the same one
wherever the passage stands.  Phrases with more than one place in the corpus are confirmed.
Documents are dealt into blocks of bounded size; each block compiles an automaton of just the
confirmed phrases that it can contain and streams its documents through it once, so the work
grows with the corpus and not with its square.  The passages around each occurrence are then
compared across blocks, and the smallest document that holds a passage keeps it.

For the automaton each word is one character, made from 20 bits of the word's fingerprint.
A chance agreement there only adds a passage to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.passages import RUNS, covered, in_blocks, recurring, run_rows, runs, settle
from cabinlens.llm.storage import one_row_per_document, stored
from cabinlens.llm.words import Words, anchors, as_long, buffers, lowest, minimum, running, slices, windows, words
from cabinlens.sources.tables import table_path

PHRASE = 8
_ABSENT = np.uint64(2**64 - 1)


def _letters(codes: np.ndarray) -> str:
    """One character beyond the basic plane for each word."""
    return ((codes >> np.uint64(44)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut from each text all words covered by a ``length``-word passage that a smaller doc_id also holds.

    Words are compared exactly; passages never cross documents and are judged on the input.
    A null text has no words.  Rows without a doc_id are left out; of rows that share one, the
    smallest text counts.

    Returns (doc_id, n_words, n_removed, text); ``text`` keeps the white space after each kept word.
    """
    phrase = min(PHRASE, length)
    documents = in_blocks(one_row_per_document(documents, "text"))

    def grams(found: Words) -> tuple[np.ndarray, np.ndarray]:
        names = windows(running(found.codes), phrase)
        return names, lowest(names, found.bounds, length, phrase)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            found = words(texts)
            names, low = grams(found)
            at = anchors(names, low)
            block = texts.ids("block")[np.searchsorted(found.bounds, at, side="right") - 1]
            order = np.lexsort((block, names[at]))
            at, block = at[order], block[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(block) != 0) | (names[at][1:] != names[at][:-1])])[: len(at)])
            letters = _letters(found.codes)
            yield pa.RecordBatch.from_arrays(
                [as_long(names[at[new]]), pa.array(block[new]), pa.array(np.diff(np.append(new, len(at)))), pa.array([letters[k : k + phrase] for k in at[new].tolist()], pa.string())],
                ["anchor", "block", "places", "phrase"],
            )

    def locate(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in phrases["phrase"].to_pylist():
            automaton.add_word(entry)
        automaton.make_automaton()
        none = np.zeros(0, np.int64)
        ids, anchor, first, count, passages = [none], [none.astype(np.uint64)], [none], [none], []
        for part in slices(texts.select(["doc_id", "text"]).to_batches()) if len(phrases) and len(texts) else ():
            found = words(part)
            names, low = grams(found)
            at = np.fromiter((end for end, _ in automaton.iter(_letters(found.codes))), np.int64) - phrase + 1
            if not len(low) or not len(at):
                continue
            marked = np.full(len(names), _ABSENT)
            marked[at] = names[at]
            begin, end = runs(low, (minimum(marked, length - phrase + 1) == low) & (low > 0))
            row = np.searchsorted(found.bounds, begin, side="right") - 1
            ids.append(part.ids()[row])
            anchor.append(low[begin])
            first.append(begin - found.bounds[row])
            count.append(end - begin + 1)
            codes = windows(running(found.codes), length).tobytes()
            passages.extend(codes[8 * b : 8 * e + 8] for b, e in zip(begin.tolist(), end.tolist()))
        return run_rows(texts["block"][0].as_py() if len(texts) else 0, *(np.concatenate(x) for x in (ids, anchor, first, count)), passages, True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            found = words(texts)
            gone = covered(texts.batch.column("spans"), found.bounds)
            after = np.minimum(np.append(found.starts[1:], len(texts.data)), texts.bounds[1:][found.rows])
            edge = np.zeros(len(texts.data) + 1, np.int8)
            edge[found.starts[~gone]] += 1
            edge[after[~gone]] -= 1
            keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
            left = np.concatenate([[0], np.cumsum(keep)])[texts.bounds].tolist()
            data = texts.data[keep].tobytes()
            removed = np.concatenate([[0], np.cumsum(gone)])[found.bounds]
            text = pa.array([data[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()).cast(pa.string(), safe=False)
            yield pa.RecordBatch.from_arrays(
                [texts.batch.column("doc_id"), pa.array(np.diff(found.bounds)), pa.array(np.diff(removed)), text], ["doc_id", "n_words", "n_removed", "text"]
            )

    phrases = recurring(documents.select("block", "text").mapInArrow(sample, "anchor long, block long, places long, phrase string"))
    found = documents.groupBy("block").cogroup(stored(phrases, "phrases").groupBy("block")).applyInArrow(locate, RUNS)
    spans = settle(stored(found, "runs"), lambda passages: buffers(passages)[0].view(np.uint64), length, True)
    texts = documents.select("doc_id", "text").join(stored(spans, "spans"), "doc_id", "left")
    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without 50-word passages of earlier documents, as counts and a digest."""
    cut = remove_repeated_passages(spark.read.parquet(table_path(sf_dir, "documents")))
    joined = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.withColumn("kept_sha256", F.sha2(joined, 256)).drop("text")


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing else left go.

    Other columns stay as they are, but ``n_chars`` is counted anew where text was removed.
    """
    cut = remove_repeated_passages(documents).where("n_removed > 0").select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"), (F.col("n_removed") == F.col("n_words")).alias("_empty"))
    joined = documents.join(cut, documents.doc_id == cut._id, "left").where("_empty is null or not _empty")
    new = {"text": F.when(F.col("_id").isNull(), F.col("text")).otherwise(F.col("_text"))}
    new["n_chars"] = F.when(F.col("_id").isNull(), F.col("n_chars")).otherwise(F.length("_text").cast("long"))
    return joined.select(*(new.get(name, documents[name]).alias(name) for name in documents.columns))
