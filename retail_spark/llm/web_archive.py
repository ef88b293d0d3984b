"""Web archives: write pages as WARC files, and normalise archives that were compressed as one stream.

A WARC file compressed as a whole can only be read from its start. The normaliser
inflates such a stream once, writes every record as a gzip member of its own, and
returns an index of where each one lies, so that single records can be read. On
the way it can turn records whose payload is already elsewhere into revisits.

As with all files that tasks write here, each attempt has its own files and only
those of committed attempts are in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import create_file, map_batches, open_file, stored, table, text_bytes
from retail_spark.session import scratch_path

PAGE_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_CHARACTERS = "%:/?#[]@!$&'()*+,;=~"
LISTING = "file string, record int, page_id long, payload_bytes long, payload_digest string"
INDEX = "file string, offset long, length long, record_id string, record_type string"

Headers = dict[str, str]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: Headers, block: bytes) -> bytes:
    """A whole WARC record. The length header is set from ``block``."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": str(len(block))}.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[Headers, bytes]]:
    """Headers and block of each record of an inflated stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip()] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head, with its closing blank line, and the payload behind it."""
    head, mark, payload = block.partition(b"\r\n\r\n")
    return head + mark, payload


def _page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    record_id = f"{PAGE_ID}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes({
        "WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url or record_id, safe=URL_CHARACTERS), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response"}, head.encode() + payload)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) rows as response records, one gzip stream for each task; returns their listing.

    A NULL html is an empty payload and a NULL url is replaced by the record's id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, raw, out, number = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, itertools.count()
        for batch in batches:
            if out is None:
                raw = create_file(name)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = html or b""
                digest = payload_digest(payload)
                out.write(_page_record(page_id, url, payload, digest, date))
                rows.append((name, next(number), page_id, len(payload), digest))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
        if out:
            out.close()
            raw.close()

    names = ["file", "record", "page_id", "payload_bytes", "payload_digest"]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    source = pages.select(F.col("page_id").cast("long"), "url", text_bytes("html"))
    return stored(map_batches(source, write, LISTING), "archive-listing")


def repeated_payloads(listing: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(file, record, refers_to) of the records whose payload a page with a smaller id has too.

    ``refers_to`` is the smallest such page id. Smaller payloads than ``least_bytes`` are left alone.
    """
    first = (listing.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
             .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
             .filter("first_id < last_id").drop("last_id"))
    return (listing.join(first, ["payload_digest", "payload_bytes"]).filter("page_id > first_id")
            .select("file", "record", F.concat(F.lit(PAGE_ID), F.col("first_id").cast("string")).alias("refers_to")))


def _revisit(headers: Headers, block: bytes, refers_to: str) -> tuple[Headers, bytes]:
    """The record without its payload. The HTTP head stays, and with it the payload's length."""
    return {**headers, "WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{refers_to}>"}, split_http(block)[0]


def normalise_archives(files: DataFrame, folder: str, revisits: DataFrame | None = None) -> DataFrame:
    """Rewrite each archive in ``files`` (file) with one gzip member for each record; returns their index.

    ``revisits`` (file, record, refers_to) names records by their place in the file,
    from 0, that become revisits of another record. The index is also stored as Parquet in ``folder``/index.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for source, marks in itertools.groupby(rows, key=lambda row: row["file"]):
            marks = (m for m in marks if m["record"] >= 0)
            mark = next(marks, None)
            name, found = f"{folder}/{uuid.uuid4().hex}.warc.gz", []
            with open_file(source) as raw, gzip.open(raw) as stream, create_file(name) as out:
                for number, (headers, block) in enumerate(read_records(io.BufferedReader(stream, 1 << 20))):
                    if mark and mark["record"] == number:
                        headers, block = _revisit(headers, block, mark["refers_to"])
                        mark = next(marks, None)
                    member, at = gzip.compress(record_bytes(headers, block), 5, mtime=0), out.tell()
                    out.write(member)
                    found.append({"file": name, "offset": at, "length": len(member),
                                  "record_id": headers["WARC-Record-ID"].strip("<>"),
                                  "record_type": headers["WARC-Type"]})
                    if len(found) == 1000:
                        yield pa.RecordBatch.from_pylist(found, schema=index)
                        found = []
            yield pa.RecordBatch.from_pylist(found, schema=index)

    index = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                       ("record_id", pa.string()), ("record_type", pa.string())])
    work = files.select("file", F.lit(-1).alias("record"), F.lit(None).cast("string").alias("refers_to"))
    if revisits is not None:
        work = work.unionByName(revisits)
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = work.repartition(parts, "file").sortWithinPartitions("file", "record")
    map_batches(work, rewrite, INDEX).write.parquet(f"{folder}/index")
    return files.sparkSession.read.parquet(f"{folder}/index")


def read_pages(index: DataFrame) -> DataFrame:
    """Read each indexed record on its own: page_id, payload_bytes, payload_digest, record_type and refers_to.

    For a revisit, size and digest are those of the payload that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")),
                                            strict=True):
                if path != name:
                    name, file = path, open_file(path)
                file.seek(offset)
                headers, block = next(read_records(io.BytesIO(gzip.decompress(file.read(length)))))
                head, payload = split_http(block)
                revisit = headers["WARC-Type"] == "revisit"
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]) if revisit else len(payload)
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                rows.append({"page_id": _page_id(headers["WARC-Record-ID"]), "payload_bytes": size,
                             "payload_digest": digest, "record_type": headers["WARC-Type"],
                             "refers_to": _page_id(headers.get("WARC-Refers-To", ""))})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return map_batches(index, read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long")


def _page_id(record_id: str) -> int | None:
    found = re.fullmatch(rf"<?{PAGE_ID}(-?\d+)>?", record_id)
    return int(found[1]) if found else None


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table, normalise the archives with repeated payloads as revisits, and read every record."""
    folder = scratch_path(spark, "page-archives")
    listing = write_archives(table(spark, data_dir, "pages"), f"{folder}/streams")
    index = normalise_archives(listing.select("file").distinct(), f"{folder}/records", repeated_payloads(listing))
    return read_pages(index)
