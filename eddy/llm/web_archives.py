"""Web pages as WARC records in ZIP packages, read back by ranges without unpacking.

A package holds ``archive/data.warc.gz``, one gzip member per record, and ``indexes/index.cdxj`` with the place of
each. Both are stored, not compressed again, so a record's place in the package is its member's
place plus its own. The reader finds the members by the package's central directory, ZIP64
included, and then reads ranges of records wherever Spark's tasks run.

Packages are written and read by tasks themselves, through pyarrow's file systems (local and shared
folders, HDFS, S3, GCS). A package counts only once its row is in the table of packages, which Spark
commits, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import new_scratch_path
from eddy.sinks.tables import write_table
from eddy.sources import read_table

#: Size from which a package is closed and the next one begun.
PACKAGE_BYTES = 1 << 28
#: Records are read in ranges of about this size.
RANGE_BYTES = 1 << 22
#: Compressed bytes that one task reads.
TASK_BYTES = 1 << 26
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE = "urn:page:"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC 1.1 record. A revisit has the HTTP headers only; they give the size of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(http) + len(payload)}"]
    if url:
        headers.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if is_revisit:
        headers += [f"WARC-Refers-To: <{PAGE}{'' if refers_to is None else refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _write_package(path: str, records: Iterator[tuple[str, bytes]]) -> tuple[int, int]:
    """Write records until the package is full or none are left; returns their number and packed size."""
    system, name = _open(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    index, offset = [], 0
    with system.open_output_stream(name, compression=None) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as member:
            for url, record in records:
                packed = zlib.compress(record, 1, 31)
                member.write(packed)
                index.append(f"{url} {json.dumps({'offset': offset, 'length': len(packed), 'filename': DATA})}\n")
                offset += len(packed)
                if offset >= PACKAGE_BYTES:
                    break
        package.writestr(INDEX, "".join(index))
    return len(index), offset


def write_packages(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages as packages under ``folder``; returns the table of packages: ``path, records, bytes``.

    ``pages`` has ``page_id, url, html, size, digest, refers_to, is_revisit``; ``html`` is not read for revisits.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["size"], row["digest"],
                                     row["refers_to"], row["is_revisit"], date)
                yield quote(row["url"] or "-", safe="/:"), record

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = records(batches)
        for head in rows:
            path = f"{folder}/packages/{uuid.uuid4().hex}.wacz"
            n, size = _write_package(path, chain([head], rows))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n], "bytes": [size]})

    columns = pages.select("page_id", "url", F.when(~F.col("is_revisit"), F.col("html")).alias("html"), "size", "digest", "refers_to", "is_revisit")
    return write_table(columns.mapInArrow(write, "path string, records long, bytes long"), f"{folder}/table")


class Member(NamedTuple):
    """A stored file of a package: where its bytes start, and their number."""

    start: int
    size: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: BinaryIO, length: int) -> dict[str, Member]:
    """The stored members of a ZIP file of ``length`` bytes, by its central directory.

    Compressed members are left out. Raises ValueError if the directory isn't there.
    """
    tail_start = max(length - (1 << 16) - 22, 0)
    tail = _read(file, tail_start, length - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, start = struct.unpack_from("<II", tail, end + 12)
    locator = _read(file, tail_start + end - 20, 20) if tail_start + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        size, start = struct.unpack_from("<QQ", _read(file, struct.unpack_from("<Q", locator, 8)[0], 56), 40)
    directory = _read(file, start, size)
    members, at = {}, 0
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # The ZIP64 field holds only those numbers that did not fit, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            # Names and extra fields of the local header can differ in length from those above.
            n_name, n_extra = struct.unpack_from("<HH", _read(file, header, 30), 26)
            members[name] = Member(header + 30 + n_name + n_extra, packed)
    return members


def record_ranges(path: str) -> Iterator[tuple[int, list[int]]]:
    """Ranges of neighbouring records of a package: where each starts, and the records' lengths."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        members = stored_members(file, file.size())
        places = []
        for index in (m for n, m in members.items() if n.endswith(".cdxj")):
            for line in _read(file, *index).splitlines():
                entry = json.loads(line[line.index(b" {"):])
                places.append((members[entry["filename"]].start + int(entry["offset"]), int(entry["length"])))
    start, end, lengths = 0, 0, []
    for at, length in sorted(places):
        if lengths and (at != end or end - start >= RANGE_BYTES):
            yield start, lengths
            lengths = []
        start, end = start if lengths else at, at + length
        lengths.append(length)
    if lengths:
        yield start, lengths


def _headers(block: bytes) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the body starts."""
    end = block.index(b"\r\n\r\n")
    fields = (line.split(":", 1) for line in block[:end].decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in fields}, end + 4


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def parse_record(record: bytes, keep_payload: bool) -> dict:
    """A record's fields. A response is ``intact`` if size and digest fit its payload."""
    warc, start = _headers(record)
    block = record[start:start + int(warc["content-length"])]
    http, start = _headers(block)
    payload = block[start:]
    size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:")
    is_revisit = warc["warc-type"] == "revisit"
    return {"page_id": _page_id(warc["warc-record-id"]), "record_type": warc["warc-type"], "refers_to": _page_id(warc.get("warc-refers-to")),
            "payload_bytes": size if is_revisit else len(payload),
            "payload_digest": digest if is_revisit else hashlib.sha256(payload).hexdigest(),
            "intact": is_revisit or (size == len(payload) and digest == hashlib.sha256(payload).hexdigest()),
            "payload": payload if keep_payload and not is_revisit else None}


def read_packages(packages: DataFrame, keep_payload: bool = True) -> DataFrame:
    """The records of all ``packages`` (path, bytes): page, type, page revisited, size, digest and payload.

    Size and digest are taken from the payload itself; revisits state those of the full payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for start, lengths in record_ranges(path):
                    yield pa.RecordBatch.from_pydict({"path": [path], "start": [start], "lengths": [lengths]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = _open(row["path"])
                with system.open_input_file(name) as file:
                    packed = memoryview(_read(file, row["start"], sum(row["lengths"])))
                rows, at = [], 0
                for length in row["lengths"]:
                    rows.append(parse_record(zlib.decompress(packed[at:at + length], 31), keep_payload))
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema)

    total = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    ranges = packages.select("path").mapInArrow(find, "path string, start long, lengths array<long>")
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add size and digest of each page's HTML, and which page it repeats.

    Of pages with equal HTML of at least ``least_bytes`` bytes, the smallest id is the response and the others
    revisit it; rows that share this id are all responses, as are all rows if none has an id. Shorter
    pages are always responses. Null HTML is empty.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.octet_length("html").cast("long").alias("size"), F.sha2("html", 256).alias("digest"))
    repeated = (sized.filter(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
                .select(F.col("digest").alias("_key"), "_first"))
    # Short pages get keys of their own, so that empty ones don't meet in one task.
    key = F.when(F.col("size") >= least_bytes, F.col("digest")).otherwise(F.concat_ws(" ", F.lit("page"), "page_id"))
    is_revisit = F.coalesce("_key", F.lit("")).eqNullSafe(F.col("digest")) & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return (sized.join(repeated, key == F.col("_key"), "left").withColumn("is_revisit", is_revisit)
            .withColumn("refers_to", F.when(F.col("is_revisit"), F.col("_first"))).drop("_key", "_first"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back."""
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    packages = write_packages(pages, new_scratch_path(spark, "web-archives"))
    return read_packages(packages, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
