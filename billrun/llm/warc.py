"""WARC archives of web pages, with a two-level index to read single captures.

Pages are written as gzip members of WARC records, one file per task, so that a
record can be read alone by its place. A payload is stored once: other captures
of it are revisit records. The index has a line per capture under its host in
reverse order and path; sorted lines lie in compressed blocks, and a directory
of the blocks' first keys leads a lookup to the few blocks that can hold a URL.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.words import slices
from billrun.session import checkpoint_dir, stash

#: Captures in a block of the index.
BLOCK_LINES = 3000
_PLACE = "key string, page_id long, file string, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_LEVEL = 1


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels in reverse order, then path and query; a null URL has an empty key."""
    _, _, rest = (url or "").partition("://")
    host, slash, path = (rest or url or "").partition("/")
    return ",".join(reversed(host.lower().split(":")[0].split("."))) + ")" + slash + path.partition("#")[0]


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}", "Content-Type: text/html",
             f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", _LEVEL, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` below ``folder``; returns the place of each.

    Of captures with equal payloads the one with the largest id holds it. The
    result must be stored once: reading it again would write other files. A
    retried task writes a file of its own, and only places returned count.
    """
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "utf-8"))
    same = stash(pages.select("page_id", digest.alias("same")), "payloads")
    held = same.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stash(same.join(held, "same").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, at, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in slices(batches, "html"):
                out = out or store.open_output_stream(name, compression=None)
                rows = []
                for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    record = _record(page, url, payload, payload_digest(payload), refers_to)
                    out.write(record)
                    rows.append((url_key(url), page, name, at, len(record)))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 names=["key", "page_id", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return (pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
            .select("page_id", "url", "html", "refers_to").mapInArrow(write, _PLACE))


def _store(folder: str) -> pa.fs.FileSystem:
    return pa.fs.FileSystem.from_uri(folder)[0]


def build_index(places: DataFrame) -> DataFrame:
    """Blocks of index lines in key order: ``first_key, last_key, lines, block``."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[dict]) -> pa.RecordBatch:
            packed = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode())
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in (rows[0]["key"], rows[-1]["key"], len(rows), packed)],
                                              names=["first_key", "last_key", "lines", "block"])
        waiting = []
        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= BLOCK_LINES:
                yield block(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            yield block(waiting)

    # The page id spreads a URL with very many captures over several partitions.
    return (places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
            .mapInArrow(compress, "first_key string, last_key string, lines long, block binary"))


def lookup(index: DataFrame, url: str) -> list[tuple[str, int, str, int, int]]:
    """Places of all captures of one URL: the blocks whose keys enclose it are read, then searched by halving."""
    key = url_key(url)
    found = []
    for row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block").toLocalIterator():
        lines = [json.loads(line) for line in zlib.decompress(row.block).split(b"\n")]
        lo = bisect.bisect_left(lines, key, key=lambda line: line[0])
        hi = bisect.bisect_right(lines, key, key=lambda line: line[0])
        found += [tuple(line) for line in lines[lo:hi]]
    return found


def read_capture(folder: str, place: tuple[str, int, str, int, int]) -> tuple[dict[str, str], bytes]:
    """Read one record by its place, without the rest of its file."""
    with _store(folder).open_input_file(place[2]) as f:
        return parse_record(f.read_at(place[4], place[3]))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every capture that the index lists back from the archives.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``;
    a response's digest is taken from the payload read.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("block").to_pylist():
                lines = [json.loads(line) for line in zlib.decompress(packed).split(b"\n")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)],
                                                 names=["key", "page_id", "file", "offset", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name, source = _store(folder), None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(file)
                headers, payload = parse_record(source.read_at(length, offset))
                kind = headers["WARC-Type"]
                number = [int(headers[h][len("<urn:page:"):-1]) if h in headers else None
                          for h in ("WARC-Record-ID", "WARC-Refers-To")]
                if kind == "response":
                    size, digest = len(payload), payload_digest(payload)
                else:
                    size, digest = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((number[0], size, digest, kind, number[1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if source:
            source.close()

    # Neighbouring records of a file are read one after the other; a large file is shared by several tasks.
    run = F.floor(F.col("offset") / (16 << 20))
    return (index.select("block").mapInArrow(places, _PLACE).select("file", "offset", "length")
            .repartition("file", run).sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages to archives in the session's shared checkpoint folder, index them, and read all records back.

    Null html is an empty payload. Page ids are unique. No pages give no records.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    index = stash(build_index(stash(write_archives(pages, folder), "captures")), "capture-index")
    return read_archives(index, folder)
