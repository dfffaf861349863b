"""Web archives: write pages as WARC 1.1 files and read such files in sequence.

Every record is a gzip member of its own.  Of pages with equal payloads, the one with the
smallest id is archived as a response and the others as revisits that refer to it.  Files
are written and read by the tasks through Arrow's file systems, so the folder can be any
that Arrow opens (a shared mount, S3, GCS, HDFS).  A file counts only if its task reported
it; what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import work_dir
from crashlens.sources.tables import table_path

FILE_BYTES = 64 << 20
_CHUNK = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, verified boolean"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = _HTTP % len(payload)
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url and re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("WARC-Refers-To", refers_to is not None and f"<urn:page:{refers_to}>"),
        ("WARC-Profile", refers_to is not None and _REVISIT),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v or v == "")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, records, size, done = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(data := _record(page_id, url, (html or "").encode(), refers_to, date))
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    out.close()
                    out = None
                    done.append((f"{folder}/{name}", records, size))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records, size))
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done, strict=True)], names=["path", "records", "bytes"])
    return write


def write_archive(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); return the files written, with their records and bytes.

    A null html is an empty payload.  Payloads shorter than ``least_revisit_bytes`` are always written in
    full.  A row without page_id is a response that no other row refers to.  White space and control
    characters in an url are percent-encoded.  The list of files is itself kept in ``folder``.
    """
    spark = pages.sparkSession
    if "://" not in folder and not folder.startswith("/"):
        folder = f"file://{folder.removeprefix('file:')}"
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    seen = pages.where(F.col("page_id").isNotNull() & (F.col("size") >= least_revisit_bytes)).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    again = seen.join(first, "digest").where("page_id > refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = pages.join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(
        _writer(folder, date, file_bytes), "path string, records long, bytes long")
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


class RecordReader:
    """Reads the records of an open archive one after another, a little at a time."""

    def __init__(self, stream):
        self.stream = stream
        self.packed = b""
        self.plain = bytearray()
        self.member = None

    def _more(self) -> bool:
        """Unpack some more of the current member; False at its end."""
        while not self.member.eof:
            self.packed = self.packed or self.stream.read(_CHUNK)
            if not self.packed:
                raise EOFError("the archive ends within a record")
            plain = self.member.decompress(self.packed, _CHUNK)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if plain:
                self.plain += plain
                return True
        return False

    def _take(self, n: int) -> bytes:
        while len(self.plain) < n:
            if not self._more():
                raise EOFError("a record is shorter than its headers say")
        out = bytes(self.plain[:n])
        del self.plain[:n]
        return out

    def _line_block(self) -> bytes:
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record has no end of headers")
        return self._take(end + 4)[:-4]

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Each record's headers, by lower-case name, and its content block."""
        while self.packed or (packed := self.stream.read(_CHUNK)):
            self.packed = self.packed or packed
            self.member = zlib.decompressobj(31)
            version, *lines = self._line_block().decode("utf-8", "replace").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            block = self._take(int(headers["content-length"]))
            if self._take(4) != b"\r\n\r\n" or self._more() or self.plain:
                raise ValueError("a record is longer than its headers say")
            yield headers, block


def _page(headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    payload = block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
    own = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    verified = headers.get("warc-block-digest") == f"sha1:{digest(block)}" and (payload is None or own == digest(payload))
    url = headers.get("warc-target-uri")
    return (number("warc-record-id"), url and re.sub("%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), url), headers["warc-type"], payload,
            len(payload) if payload is not None else int(headers.get("x-payload-length", 0)), own, number("warc-refers-to"), verified)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = [x.split()[0] for x in _RECORD.split(", ")]
    pack = lambda rows: pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for headers, block in RecordReader(stream):
                    rows.append(_page(headers, block))
                    size += len(block) + 500
                    if size > 4 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)


def read_archive(files: DataFrame) -> DataFrame:
    """The records of the archive files named in column ``path``, each file in one task.

    A revisit has no payload, only its length and digest.  ``verified`` tells whether the digests of the
    block and of the payload match what was read.  A damaged or cut file raises an error.
    """
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(_read, _RECORD)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages in ``folder`` and list the records as they are read back."""
    return read_archive(write_archive(pages, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "verified")


def archive_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table in a new work folder and read it back."""
    return archive_round_trip(spark.read.parquet(table_path(root, "pages")), work_dir(spark, "archive"))
