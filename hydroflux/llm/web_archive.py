"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that one record can be
read by its byte range. Index lines are sorted by a key of the reversed host and path and
packed into compressed blocks, many to a file; a sparse directory at the end of the file holds
the first key and byte range of each. A lookup binary-searches the files' first keys, then the
directory, then the block, and reads only the byte ranges it needs of index and archives.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.frames import materialised, table, text_of
from hydroflux.session import run_dir

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT = 100
FILE_BYTES = 64 << 20
BLOCK_LINES = 3000
#: Blocks in an index file at most; it bounds the file's directory.
FILE_BLOCKS = 1000
_MAX_KEY = 200

CAPTURES = "key string, page_id bigint, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sort key that keeps a host's pages together: ``org,example,www)/path?query``.

    A port that is not the scheme's own follows the host, as in ``org,example:8080)/``.
    A long key ends in a hash instead, so that its size is bounded. No URL: empty key.
    """
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        if parts.port not in (None, {"http": 80, "https": 443}.get(parts.scheme)):
            host += f":{parts.port}"
    except ValueError:
        return _short("!)" + (url or ""))
    if not url:
        return ""
    return _short(host + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else ""))


def _short(key: str) -> str:
    key = "".join(c if c > " " else quote(c) for c in key)
    return key if len(key) <= _MAX_KEY else key[:_MAX_KEY] + "#" + hashlib.sha256(key.encode("utf-8", "replace")).hexdigest()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the payload's HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to WARC files; returns the captures.

    Of equal payloads of 100 bytes or more, that with the smallest id is stored, the others
    refer to it; rows that repeat that id are stored too. Null html is an empty payload. Files
    have random names and count only through the captures, which are written once all is
    well: what a lost executor leaves behind is never read.
    """
    html = text_of("html")
    df = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    slim = df.where(F.col("size") >= MIN_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    df = df.join(slim.where("n > 1").drop("n"), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for r in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "size", "first"))):
                page_id, url, payload, digest, size, first = (x.as_py() for x in r)
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                data = gzip.compress(record(page_id, url, payload, digest, size, None if first == page_id else first), 4, mtime=0)
                out.write(data)
                rows.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            yield _captures(rows)
        if out is not None:
            out.close()

    return materialised(df.mapInArrow(run, CAPTURES), "captures")


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["key", "page_id", "file", "offset", "length"])


class IndexFile(NamedTuple):
    """An index file: its first and last key, its name, and how many blocks and where its directory are."""

    first: str
    last: str
    name: str
    blocks: int
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """Index files of a folder in key order."""

    folder: str
    files: list[IndexFile]


def _coded(key: str) -> bytes:
    """Keys compare by their bytes, as they do in Spark."""
    return key.encode("utf-8", "replace")


def _packed(rows: list) -> bytes:
    return zlib.compress("\n".join(json.dumps(r) for r in rows).encode())


def _range(file: NativeFile, offset: int, length: int) -> tuple[list[list], list[bytes]]:
    """The lines in a byte range of an index file, and their keys."""
    rows = [json.loads(x) for x in zlib.decompress(file.read_at(length, offset)).split(b"\n")]
    return rows, [_coded(r[0]) for r in rows]


def _around(firsts: list[bytes], key: bytes) -> range:
    """Places in sorted first keys whose parts may hold ``key``."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def build_index(captures: DataFrame) -> CaptureIndex:
    """Sort the captures by key over all partitions and pack them into index files.

    Files of lost executors are never read: only those that the finished job names count.
    """
    folder, lines, most = run_dir(captures.sparkSession, "index"), BLOCK_LINES, FILE_BLOCKS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)

        def written(blocks: Iterator[list[tuple]]) -> IndexFile | None:
            """A file of the next blocks; None without any."""
            block = next(blocks, None)
            if block is None:
                return None
            name, directory, at = uuid.uuid4().hex, [], 0
            with store.open_output_stream(f"{top}/{name}", compression=None) as out:
                while block:
                    data, last = _packed(block), block[-1][0]
                    out.write(data)
                    directory.append((block[0][0], at, len(data)))
                    at += len(data)
                    block = next(blocks, None) if len(directory) < most else None
                end = _packed(directory)
                out.write(end)
            return IndexFile(directory[0][0], last, name, len(directory), at, len(end))

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        blocks = iter(lambda: list(islice(rows, lines)) or None, None)
        for file in iter(lambda: written(blocks), None):
            yield pa.RecordBatch.from_pylist([file._asdict()])

    order = ["key", "page_id", "file", "offset"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "first string, last string, name string, blocks bigint, offset bigint, length bigint"
    # One entry per file of up to FILE_BLOCKS blocks and at least one per partition, with bounded keys.
    files = [IndexFile(*r) for r in materialised(ordered.mapInArrow(run, schema), "index_files").collect()]
    return CaptureIndex(folder, sorted(files, key=lambda f: (_coded(f.first), _coded(f.last))))


def lookup(index: CaptureIndex, urls: DataFrame, url: str = "url") -> DataFrame:
    """All captures of the given URLs, each once; unknown URLs give none, null those without URL.

    Of an index file only the directory and the blocks that may hold a URL are read.
    """
    shared = urls.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = shared.value.files
        firsts = [_coded(f.first) for f in files]
        for batch in batches:
            found = [
                (n, key) for key in {url_key(u) for u in batch["url"].to_pylist()} for n in _around(firsts, _coded(key)) if _coded(files[n].last) >= _coded(key)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.string())], ["number", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(shared.value.folder)
        wanted = (row for batch in batches for row in zip(batch["number"].to_pylist(), batch["key"].to_pylist()))
        for number, keys in groupby(wanted, lambda row: row[0]):
            entry = shared.value.files[number]
            with store.open_input_file(f"{top}/{entry.name}") as file:
                directory, firsts = _range(file, entry.offset, entry.length)
                held, hits = -1, []
                for _, key in keys:
                    code = _coded(key)
                    for block in _around(firsts, code):
                        if block != held:
                            held, (rows, codes) = block, _range(file, *directory[block][1:])
                        hits += rows[bisect_left(codes, code) : bisect_right(codes, code)]
                        if len(hits) >= BLOCK_LINES:
                            yield _captures(hits)
                            hits = []
                yield _captures(hits)

    wanted = urls.select(F.col(url).alias("url")).mapInArrow(search, "number bigint, key string").distinct()
    return wanted.repartition("number").sortWithinPartitions("number", "key").mapInArrow(read, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's byte range and describe its full payload.

    A response's size and digest are taken from the payload read, a revisit's from its header.
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def number(name: str | None) -> int | None:
        digits = (name or "")[len("<urn:page:") : -1]
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for f, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if f != name:
                    if file is not None:
                        file.close()
                    name, file = f, store.open_input_file(f"{top}/{f}")
                warc, http, payload = parsed(gzip.decompress(file.read_at(length, offset)))
                kind = warc["WARC-Type"]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if kind == "revisit":
                    size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((number(warc["WARC-Record-ID"]), size, digest, kind, number(warc.get("WARC-Refers-To"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)
        if file is not None:
            file.close()

    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, look all of them up by URL, and read their records back."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    folder = os.path.join(run_dir(spark, "archives"), "warc")
    index = build_index(write_archives(pages, folder))
    return read_records(lookup(index, pages.select("url").distinct()), folder)
