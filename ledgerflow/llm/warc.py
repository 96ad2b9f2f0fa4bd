"""Web archives of crawled pages, and an index to read any page back.

Pages are written as WARC records, each compressed on its own so that it can be read by
its place alone. The capture index has two levels: entries sorted by URL with the host
reversed (so a site's pages lie together) fill compressed blocks, and a sparse directory
holds only the first key of each block. A lookup searches the directory, reads one
block, searches that, and then reads just the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import sorted_groups, written
from ledgerflow.session import new_run_dir

FILE_BYTES = 64 << 20
BLOCK_ENTRIES = 2000
READ_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


class CaptureIndex(NamedTuple):
    """Key range and path of each sorted part of an index; as many as its writing had tasks."""

    first_keys: list[str]
    last_keys: list[str]
    paths: list[str]


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI or local path that all executors share."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed lower-case host, then path and query; scheme and port don't count."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?#:]*)", 1))
    rest = F.regexp_replace(bare, r"^[^/?#:]*(:[0-9]*)?", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One compressed WARC record; ``first_id`` names the page with the same payload, if this is a revisit."""
    revisit = first_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {(url or '').replace(chr(13), '%0D').replace(chr(10), '%0A')}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{first_id}>"] if revisit else []),
        f"Content-Length: {len(body)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record; raises if a full payload's digest is wrong."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    http_headers = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{base32_sha1(payload)}":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, http_headers, payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) into files of ``folder``.

    Returns one entry per record: ``key, file, start, size``. Of pages with equal
    payloads of ``min_revisit_bytes`` or more, the one with the smallest ``page_id``
    carries the payload, and others refer to it; so do rows without an id if another
    has one. Rows that repeat the smallest id carry the payload too. A NULL ``html`` is
    an empty payload. A repeated task writes files of its own, and only the entries of
    the task that counted are returned.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        out, path, at = None, "", 0
        for batch in batches:
            for i in range(0, len(batch), 200):
                entries = []
                for row in batch.slice(i, 200).to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, path, at = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0
                    data = record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                    out.write(data)
                    entries.append((row["key"], path, at, len(data)))
                    at += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*entries, strict=True)], ["key", "file", "start", "size"])
        if out:
            out.close()

    store, root = storage(folder)
    store.create_dir(root)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("key"), payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", "key", "payload", refers.alias("refers_to"))
    return written(marked.mapInArrow(write, "key string, file string, start long, size long"), "warc-entries")


def write_index(entries: DataFrame, folder: str) -> CaptureIndex:
    """Sort entries by key into compressed blocks with a sparse directory for each sorted part."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        name = uuid.uuid4().hex
        directory, held, at, last = [], [], 0, ""
        with store.open_output_stream(f"{root}/{name}.blocks", compression=None) as out:

            def flush(rows: list) -> int:
                data = zlib.compress(json.dumps(rows).encode())
                out.write(data)
                directory.append((rows[0][0], at, len(data)))
                return at + len(data)

            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in ("key", "file", "start", "size")), strict=True):
                    held.append(row)
                    if len(held) == BLOCK_ENTRIES:
                        at, last, held = flush(held), held[-1][0], []
            if held:
                at, last = flush(held), held[-1][0]
        with store.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (directory[0][0], last, f"{folder}/{name}")], ["first_key", "last_key", "path"])

    store, root = storage(folder)
    store.create_dir(root)
    order = ["key", "file", "start"]
    parts = entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "first_key string, last_key string, path string")
    found = sorted(tuple(r) for r in parts.collect())  # one row for each task
    return CaptureIndex(*([r[i] for r in found] for i in range(3)))


def find_captures(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """``key, file, start, size`` of every record whose URL has the key of one in ``urls``."""

    def route(batches):
        for batch in batches:
            keys, parts = [], []
            for key in batch["key"].to_pylist():
                # A key with many captures may go on over several parts.
                for part in range(bisect_left(index.last_keys, key), bisect_right(index.first_keys, key)):
                    keys.append(key)
                    parts.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(parts, pa.int32())], ["key", "part"])

    def search(batches):
        for table in sorted_groups(batches, ["part"]):
            path = index.paths[table["part"][0].as_py()]
            store, inner = storage(path)
            with store.open_input_stream(f"{inner}.directory", compression=None) as file:
                directory = json.loads(file.read())
            firsts = [d[0] for d in directory]
            with store.open_input_file(f"{inner}.blocks") as file:
                open_block, rows, keys = -1, [], []
                for key in table["key"].to_pylist():
                    found = []
                    # The key may begin inside the block before the first that starts with it.
                    for block in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                        if block != open_block:
                            _, at, size = directory[block]
                            file.seek(at)
                            rows = json.loads(zlib.decompress(file.read(size)))
                            keys, open_block = [r[0] for r in rows], block
                        found += rows[bisect_left(keys, key) : bisect_right(keys, key)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["key", "file", "start", "size"])

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    return keys.mapInArrow(route, "key string, part int").repartition(max(len(index.paths), 1), "part").sortWithinPartitions("part", "key").mapInArrow(search, "key string, file string, start long, size long")


def read_records(captures: DataFrame, with_payload: bool = True, total_bytes: int = 0) -> DataFrame:
    """The records at ``file, start, size``, in one read for neighbours; a revisit has no payload of its own.

    ``total_bytes``, about what all records hold, sets the number of tasks: the places alone
    are so small that Spark would read everything they point to in one.
    """

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def runs(rows: list[dict]) -> Iterator[list[dict]]:
        run: list[dict] = []
        for row in rows:
            last = run[-1] if run else None
            if last and (row["file"] != last["file"] or row["start"] != last["start"] + last["size"] or row["start"] - run[0]["start"] > READ_BYTES):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    def read(batches):
        open_path, file = None, None
        for batch in batches:
            for run in runs(batch.to_pylist()):
                if run[0]["file"] != open_path:
                    open_path = run[0]["file"]
                    store, inner = storage(open_path)
                    file = store.open_input_file(inner)
                begin = run[0]["start"]
                file.seek(begin)
                data, found = file.read(run[-1]["start"] + run[-1]["size"] - begin), []
                for row in run:
                    headers, http, payload = parse_record(data[row["start"] - begin :][: row["size"]])
                    revisit = headers["WARC-Type"] == "revisit"
                    found.append(
                        (
                            page(headers["WARC-Record-ID"]),
                            headers["WARC-Target-URI"],
                            headers["WARC-Type"],
                            page(headers.get("WARC-Refers-To")),
                            int(http["Content-Length"]) if revisit else len(payload),
                            headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            *([None if revisit else payload] if with_payload else []),
                        )
                    )
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                arrays = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays(arrays, [c.split(" ")[0] for c in (RECORD_COLUMNS + ", payload binary").split(", ")][: len(arrays)])

    columns = RECORD_COLUMNS + ", payload binary" * with_payload
    # Stretches of a file go to different tasks.
    stretch = (F.col("start") / (4 * READ_BYTES)).cast("long")
    return captures.select("file", "start", "size").repartition(1 + total_bytes // (4 * READ_BYTES), "file", stretch).sortWithinPartitions("file", "start").mapInArrow(read, columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and read every page back through the index."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = new_run_dir(spark, "archives")
    entries = write_archives(pages, folder)
    index = write_index(entries, f"{folder}/index")
    total_bytes = entries.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    records = read_records(find_captures(index, pages.select("url")), with_payload=False, total_bytes=total_bytes)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
