"""Token counts of the parts of a document, from encoding the whole document once.

Encoding parts alone gives other tokens than they have in the whole.  So each text is encoded as
it stands, tokens get their character spans, and an interval join assigns them to sections.
A token that crosses a boundary goes to the section that holds most of its characters, the
earlier one if they hold equally many.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.words import slices
from cabinlens.sources.tables import table_path

#: How the vocabulary's byte pairs were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and each token's length in bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def allocate(ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of tokens in each section, for tokens end to end and sections between ``edges``.

    Characters before the first edge and after the last belong to no section.
    """
    starts = np.concatenate([[0], ends[:-1]])
    low = np.searchsorted(edges, starts, side="right") - 1
    high = np.searchsorted(edges, np.maximum(ends - 1, starts), side="right") - 1
    owner = low.copy()
    for token in np.flatnonzero(low != high):
        parts = np.arange(low[token], high[token] + 1)
        left = np.where(parts >= 0, edges[np.maximum(parts, 0)], 0)
        right = np.append(edges, ends[-1])[parts + 1]
        owner[token] = parts[np.argmax(np.minimum(right, ends[token]) - np.maximum(left, starts[token]))]
    return np.bincount(owner[(owner >= 0) & (owner < len(edges) - 1)], minlength=len(edges) - 1)


def section_tokens(documents: DataFrame, edges: Column, vocabulary: str) -> DataFrame:
    """Tokens of each section: (doc_id, section, n_tokens), sections from 0.

    ``edges`` gives each row's section boundaries as rising character positions; section k lies
    between edges k and k + 1.  ``vocabulary`` is a rank file that every executor can open.
    A null text is empty, and null edges make no sections.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = encoding(vocabulary)
        for texts in slices(batches):
            found = []
            for row, edges in enumerate(texts.batch.column("edges").to_pylist()):
                data = texts.text(row)
                ends = np.cumsum(sizes[np.array(encoder.encode_ordinary(data.decode("utf-8", "replace")), np.int64)])
                # A token may end inside a character, which then counts for the next one.
                characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                after = characters[np.minimum(ends, len(data))]
                inside = np.append(np.frombuffer(data, np.uint8), 0)[np.minimum(ends, len(data))] & 0xC0 == 0x80
                edges = np.array(edges or [0], np.int64)
                counts = allocate(after - inside, edges) if len(ends) else np.zeros(len(edges) - 1, np.int64)
                found.append(counts)
            count = np.array([len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [texts.batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), count))), pa.array(np.concatenate([np.arange(k) for k in count]), pa.int32()), pa.array(np.concatenate(found), pa.int64())],
                ["doc_id", "section", "n_tokens"],
            )

    return documents.select("doc_id", "text", edges.cast("array<long>").alias("edges")).mapInArrow(run, "doc_id long, section int, n_tokens long")


def line_edges(text: Column) -> Column:
    """Boundaries of three sections: the first line, the lines between, and the last line."""
    size, first = F.length(text), F.instr(text, "\n")
    last = F.length(text) - F.instr(F.reverse(text), "\n") + 1
    return F.when(text.isNotNull(), F.when(first == 0, F.array(F.lit(0), size, size, size)).otherwise(F.array(F.lit(0), first, last, size)))


def tokens_by_section(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens in the opening line, the body and the closing line of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    counts = section_tokens(documents, line_edges(F.col("text")), vocabulary)
    return counts.withColumn("section", F.element_at(F.array(*map(F.lit, ("opening", "body", "closing"))), F.col("section") + 1))
