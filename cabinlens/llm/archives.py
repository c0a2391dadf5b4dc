"""Write web pages as WARC archives with an index, and read selected records by byte range.

The index comes first: offset, length, URL and digest of every record, written as a table when
its archive is complete.  Reading starts from index rows, sorts them by place and merges
neighbouring ranges into few larger reads.  Each record is a gzip member of its own.

Of pages with equal payloads only one is stored whole; the others are revisit records that refer
to it.  Archives lie in the shared folder, and each attempt of a task writes a file of its own, so
the index only ever names complete files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm.storage import new_folder, one_row_per_document, stored
from cabinlens.sources.tables import table_path

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
#: Ranges closer than this are read at once, up to so many bytes; a task reads one stretch of a file.
GAP, READ, STRETCH = 64 << 10, 8 << 20, 64 << 20
_END = b"\r\n\r\n"


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**128)}>"


def page_of(record: str) -> int:
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2**128 if number >= 2**127 else number


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the response's header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in head.items()).encode() + _END + block + _END


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's header fields, the length of its full payload, and the payload that it holds."""
    head, rest = data.split(_END, 1)
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(_END, 1)
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length"))
    return fields, length, payload


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write one record per page under ``folder`` and return the index.

    ``pages`` holds (page_id, url, html); a null html has an empty payload.  Of equal payloads of
    ``least`` bytes or more the one with the largest page_id is stored, the others revisit it.
    Rows without a page_id are left out; of rows that share one, one is written.
    """
    pages = one_row_per_document(pages, "url", "html", key="page_id")
    digests = stored(pages.select("page_id", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")).where(F.col("size") >= least).drop("size"), "digests")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other")).where("other < refers_to").drop("other")
    revisits = digests.join(originals, "digest").where("page_id < refers_to").select("page_id", "refers_to")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        name, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(k) for k in ("page_id", "url", "html", "refers_to"))):
                    payload = (html.as_py() or "").encode()
                    member = gzip.compress(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py()), 3, mtime=0)
                    out.write(member)
                    rows.append((page_id.as_py(), url.as_py(), payload_digest(payload), name, offset, len(member)))
                    offset += len(member)
        names = ["page_id", "url", "digest", "file", "offset", "length"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names)

    return stored(pages.join(revisits, "page_id", "left").mapInArrow(write, INDEX), "index")


def ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted (offset, length) places into reads: (start, end, places)."""
    held: list[tuple[int, int]] = []
    for offset, length in places:
        if held and (offset - sum(held[-1]) > GAP or offset + length - held[0][0] > READ):
            yield held[0][0], sum(held[-1]), held
            held = []
        held.append((offset, length))
    if held:
        yield held[0][0], sum(held[-1]), held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows: (page_id, payload_bytes, payload_digest, record_type, refers_to, html).

    ``html`` is null for revisits.  A payload that does not match its digest raises an error.
    """

    def fetch(rows: pa.Table) -> pa.Table:
        store, path = FileSystem.from_uri(folder)
        found = []
        rows = rows.sort_by("offset")
        with store.open_input_file(f"{path}/{rows['file'][0].as_py()}") as file:
            for start, end, places in ranges(list(zip(rows["offset"].to_pylist(), rows["length"].to_pylist()))):
                data = file.read_at(end - start, start)
                for offset, length in places:
                    fields, size, payload = parse(gzip.decompress(data[offset - start : offset - start + length]))
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {offset} of {rows['file'][0]}")
                    refers_to = page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
                    found.append((page_of(fields["WARC-Record-ID"]), size, digest, kind, refers_to, payload.decode() if kind == "response" else None))
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    places = index.select("file", F.expr(f"offset div {STRETCH}").alias("stretch"), "offset", "length")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return places.groupBy("file", "stretch").applyInArrow(fetch, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read all archives back and tell what each record holds."""
    folder = new_folder(spark, "archives")
    index = write_archives(spark.read.parquet(table_path(sf_dir, "pages")), folder)
    return read_records(index, folder).drop("html")
