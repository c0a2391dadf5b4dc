"""The main text of web pages: what stands in the article, and elsewhere only what a host does not repeat.

All text around the articles of a host forms one stream of words, the beginnings of whose suffixes
are sorted; where two of them share a long string on different pages, that string is boilerplate.
It is cut out, and the words between such strings stay, unless markup names them as a menu, a form,
an advert, reader comments or the like.

Each task sorts the suffixes of its own pages and keeps one entry for equal beginnings, so the text
that a large host repeats on every page is reduced before Spark merges the entries.  Articles
themselves are never sorted or cut, since they quote and copy each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.markup import ARTICLE, OPEN, blocks
from cabinlens.llm.storage import stored
from cabinlens.llm.words import BYTE_CODES, Texts, as_long, mix, running, slices, stretches, windows, within, words
from cabinlens.sources.tables import table_path

#: Stands for the edge of a page or of its article in a stream of words.
EDGE = "\x02"
BLOCK_BYTES = 4 << 20
_PARTS = pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()}))


def _around(parts: list[tuple[int, str]], length: int) -> str:
    """The words around a page's article, with edges that count as half a string."""
    edge = " ".join([EDGE] * (length // 2))
    stream, inside = [edge], True
    for place, text in parts:
        if place != ARTICLE:
            stream.append(text)
            inside = True
        elif inside:
            stream.append(edge)
            inside = False
    return " ".join([*stream, edge]) if inside else " ".join(stream)


def _suffixes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Page and first ``length`` words of every suffix, as a fingerprint, and a fingerprint of each page's whole stream."""
    found = words(texts)
    total = running(found.codes)
    pages = mix(stretches(total, found.bounds[:-1], found.bounds[1:]))
    inside = within(found.bounds, length)
    hosts = mix(texts.ids("host").view(np.uint64))
    row = found.rows[: len(inside)][inside]
    return row, mix(windows(total, length)[inside] ^ hosts[row]), pages


def extract(pages: DataFrame, length: int = 8) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_repeated).

    Blocks are joined by an empty line.  Text in an article element stays.  Text around it loses each
    string of ``length`` words or more that also stands around the article of a different page of the
    same host; an edge of the page or its article counts as half of them.  ``n_repeated`` counts these
    words.  Pages with the same text around their articles count as one page, so a page kept under two
    addresses loses nothing.

    Pages without html or without main text have an empty text.  Rows without page_id or url and
    repeated rows are treated like any other; pages without a url share one host.
    """

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "html"):
            around = [_around(blocks(html), length) for html in texts.batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([texts.batch.column("page"), texts.batch.column("host"), pa.array(around, pa.string())], ["page", "host", "around"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "around", BLOCK_BYTES):
            row, start, streams = _suffixes(texts, length)
            order = np.argsort(start)
            start, stream = start[order], streams[row][order].view(np.int64)
            new = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]])[: len(start)])
            low, high = (f.reduceat(stream, new) if len(new) else stream for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([as_long(start[new]), pa.array(low), pa.array(high)], ["start", "low", "high"])

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "around", BLOCK_BYTES):
            row, start, _ = _suffixes(texts, length)
            found = np.unique(np.stack([texts.ids("block")[row], start.view(np.int64)]), axis=1)
            yield pa.record_batch({"block": found[0], "start": found[1]})

    def cover(rows: pa.Table, known: pa.Table) -> pa.Table:
        repeated, found = known["start"].to_numpy(), []
        for texts in slices(rows.select(["host", "around"]).to_batches(), "around"):
            _, start, _ = _suffixes(texts, length)
            bounds = words(texts).bounds
            edge = np.zeros(bounds[-1] + 1, np.int32)
            first = np.flatnonzero(within(bounds, length))[np.isin(start.view(np.int64), repeated)]
            np.add.at(edge, first, 1)
            np.add.at(edge, first + length, -1)
            gone = (np.cumsum(edge[:-1]) > 0).tobytes()
            found += [gone[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.table([rows["page"], pa.array(found, pa.binary())], ["page", "gone"])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "html"):
            parts = [[{"place": place, "text": text} for place, text in blocks(html)] for html in texts.batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(texts.batch.column(k) for k in ("page", "page_id", "url")), pa.array(parts, _PARTS)], ["page", "page_id", "url", "parts"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unique_text(parts, gone, length) for parts, gone in zip(batch.column("parts").to_pylist(), batch.column("gone").to_pylist())]
            text, repeated = (pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.string(), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text, repeated], ["page_id", "url", "text", "n_repeated"])

    host = F.xxhash64(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)))
    # Equal rows share a number, and with it what is cut from them.
    pages = pages.select(F.xxhash64("page_id", "url", "html").alias("page"), "page_id", "url", host.alias("host"), "html")
    around = stored(pages.select("page", "host", "html").mapInArrow(surroundings, "page long, host long, around string"), "surroundings")
    suffixes = around.select("host", "around").mapInArrow(sort_suffixes, "start long, low long, high long")
    repeated = suffixes.groupBy("start").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("start")
    size = around.agg(F.sum(F.octet_length("around"))).first()[0] or 0
    dealt = around.withColumn("block", F.pmod("page", F.lit(size // BLOCK_BYTES + 1)))
    known = dealt.select("host", "block", "around").mapInArrow(starts, "block long, start long").join(repeated, "start")
    covered = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(cover, "page long, gone binary")
    covered = stored(covered.groupBy("page").agg(F.min("gone").alias("gone")), "covered-words")
    divided = pages.select("page", "page_id", "url", "html").mapInArrow(divide, "page long, page_id long, url string, parts array<struct<place:int,text:string>>")
    # The marks of covered words compress to a fraction of their size in memory, so their files look small enough to broadcast.
    return divided.join(covered.hint("merge"), "page").mapInArrow(cut, "page_id long, url string, text string, n_repeated long")


def _unique_text(parts: list[dict], gone: bytes, length: int) -> tuple[str, int]:
    """Text of the article and of open blocks without the words that are gone, and how many words around it are."""
    kept, at, inside, repeated = [], length // 2, True, 0
    for part in parts:
        place, text = part["place"], part["text"]
        if place == ARTICLE:
            kept.append(text)
            at += length // 2 if inside else 0
            inside = False
            continue
        found = text.split(" ")
        out = gone[at : at + len(found)]
        repeated += sum(out)
        if place == OPEN:
            kept.append(" ".join(word for word, cut in zip(found, out) if not cut))
        at += len(found)
        inside = True
    return "\n\n".join(filter(None, kept)), repeated


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages with its length in characters."""
    return extract(spark.read.parquet(table_path(sf_dir, "pages"))).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
