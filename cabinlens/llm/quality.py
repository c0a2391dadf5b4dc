"""Score document quality by lines, with a linear-chain conditional random field.

Every line gets measures of its characters, words and repetition, together with those of its
neighbours.  The field labels each line good or bad, links between neighbouring labels
included.  Forward-backward marginals, weighted by line length, add up to the document's score.
Training takes a bounded number of labelled documents, each line with its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.words import BYTE_CODES, Texts, running, slices, stretches, words
from cabinlens.sources.tables import table_path

#: Measures of a line.
MEASURES = 12
#: Bytes by kind: lower-case, upper-case, digits, sentence marks, other marks, beyond ASCII.
_KINDS = np.zeros((6, 256), bool)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]):
    _KINDS[_kind, list(_bytes)] = True


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, the line's length in bytes, and the first line of each text.

    A line ends with a line feed; each text has at least one line, which may be empty.
    """
    data, bounds = texts.data, texts.bounds
    breaks = np.flatnonzero(data == 10) + 1
    row = np.searchsorted(bounds, breaks - 1, side="right") - 1
    inner = breaks[breaks < bounds[row + 1]]
    starts = np.sort(np.concatenate([bounds[:-1], inner]), kind="stable")
    first = np.searchsorted(inner, bounds[:-1]) + np.arange(len(bounds) - 1)
    first = np.append(first, len(starts))
    ends = np.append(starts[1:], bounds[-1])
    size = ends - starts

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[ends] - total[starts]

    found = words(texts)
    begins = np.zeros(len(data), bool)
    begins[found.starts] = True
    count = inside(begins)
    some = np.maximum(size, 1)
    shares = [inside(kind[data]) / some for kind in _KINDS]
    code = stretches(running(BYTE_CODES[data]), starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    order = np.lexsort((code, text))
    same = (code[order][1:] == code[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(size), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    # Words that occurred before in the same text.
    names = np.lexsort((found.codes, found.rows))
    seen = np.zeros(len(names), bool)
    seen[names[1:]] = (found.codes[names][1:] == found.codes[names][:-1]) & (found.rows[names][1:] == found.rows[names][:-1])
    old = np.zeros(len(data), bool)
    old[found.starts] = seen
    length = np.log1p(size)
    measures = np.stack([*shares, again, inside(old) / np.maximum(count, 1), length / 5, np.log1p(count) / 3, (size - count) / some / np.maximum(count, 1), size == 0], axis=1)
    return measures, size, first


def with_neighbours(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's measures with those of the lines before and after it, zeros at the ends."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([measures, before, after, np.ones((len(measures), 1))], axis=1)


@dataclass
class LineField:
    """Weights of a line's measures, and the log odds that neighbouring lines have equal labels.

    All lines of a training text share its label, so the link can't be learned from them.
    """

    weights: np.ndarray
    link: float = 1.0

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance that each line is good, given its text's other lines; all texts at a time."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30))
        potential = np.stack([1 / (1 + odds), odds / (1 + odds)], axis=1)
        keep = 1 / (1 + np.exp(-self.link))
        step = np.array([[keep, 1 - keep], [1 - keep, keep]])
        count = np.diff(first)
        order = np.argsort(-count, kind="stable")
        starts, count = first[:-1][order], count[order]
        live = np.searchsorted(-count, -np.arange(int(count.max(initial=0))), side="left").tolist()
        forward, backward, state = np.empty_like(potential), np.ones_like(potential), np.ones((len(count), 2))
        for t, n in enumerate(live):
            state = (state[:n] @ step) * potential[starts[:n] + t]
            state /= state.sum(axis=1, keepdims=True)
            forward[starts[:n] + t] = state
        for t in range(len(live) - 1, 0, -1):
            at = starts[: live[t]] + t
            back = (backward[at] * potential[at]) @ step
            backward[at - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def scores(self, measures: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Share of each text, by length, that lies in good lines; an empty text counts as one line."""
        good = self.marginals(with_neighbours(measures, first), first)
        weight = size + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def train(measures: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> LineField:
    """Fit a field to texts whose lines all carry the text's label, both labels counting alike.

    Each text weighs as much as any other of its label, however many lines it has.
    """
    features = with_neighbours(measures, first)
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    scaled = (features - centre) / spread
    count = np.diff(first)
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    line_weight, line_label = np.repeat(weight / count, count), np.repeat(labels, count)
    field, speed, moment = LineField(np.zeros(features.shape[1])), np.zeros(features.shape[1]), np.zeros(features.shape[1])
    for turn in range(1, rounds + 1):
        good = field.marginals(scaled, first)
        slope = scaled.T @ (line_weight * (line_label - good)) - penalty * field.weights
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        field.weights = field.weights + 0.1 * (moment / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-8)
    weights = field.weights / spread
    weights[-1] = field.weights[-1] - (field.weights[:-1] * centre[:-1] / spread[:-1]).sum()
    return LineField(weights, field.link)


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = 3000) -> LineField:
    """Train on at most ``most`` rows of ``labels`` (doc_id, quality), an even draw by hashed doc_id.

    Labels other than 0 and 1 and those without a document are passed over.  Without any
    label every text scores one half.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            measures, _, first = lines(texts)
            found = [measures[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([texts.batch.column("quality"), pa.array(found, pa.binary())], ["quality", "lines"])

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(measure, "quality int, lines binary").toArrow()
    if not len(found):
        return LineField(np.zeros(3 * MEASURES + 1))
    measures = np.frombuffer(b"".join(found["lines"].to_pylist()), np.float32).reshape(-1, MEASURES).astype(float)
    count = np.array([len(x) // 4 // MEASURES for x in found["lines"].to_pylist()])
    return train(measures, np.concatenate([[0], np.cumsum(count)]), found["quality"].to_numpy())


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """Each row's doc_id and its quality from 0 to 1; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            yield pa.RecordBatch.from_arrays([texts.batch.column("doc_id"), pa.array(field.scores(*lines(texts)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by its lines; a third of all ids, told by checksum, is never learned from."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    scores = score_quality(documents, fit_quality(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score at least one half, with all their columns.

    Rows are judged by their own text, so a missing or repeated ``doc_id`` makes no difference.
    """
    by_text = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    low = score_quality(by_text, fit_quality(documents, labels)).where("score < 0.5").select(F.col("doc_id").alias("__low")).distinct()
    return documents.join(low, F.xxhash64("text") == F.col("__low"), "left_anti")
