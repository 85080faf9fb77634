"""WARC archives: write web pages as compressed records and read archives back record by record.

Each record is one gzip member, so an archive can be read from any record on. The
reader decompresses a member piece by piece, frames the record by its
Content-Length and checks its digests. A page whose payload an earlier record
holds is written as a revisit of that record, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.llm.skew import lookup

READ_BYTES = 1 << 16
# Smaller payloads are always stored: a revisit record would be no shorter.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "<urn:page:{}>"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def headers(first: str, fields: dict[str, object]) -> bytes:
    """A header block; control characters and spaces in a value would break its line, so they are percent-encoded."""
    clean = {k: re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: f"%{ord(m[0]):02X}", str(v)) if k == "WARC-Target-URI" else v for k, v in fields.items()}
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in clean.items()), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the response's headers alone."""
    revisit = refers_to is not None
    http = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": PAGE_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": PAGE_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return gzip.compress(headers("WARC/1.1", fields) + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) into new archives in `folder`, one for each partition of `pages`.

    Of pages with equal payloads of at least LEAST_REVISITED bytes, that with the
    smallest page_id is stored and the others revisit it. Null html is an empty payload. Rows that repeat a
    page_id are all stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    held = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    held = held.withColumn("digest", F.sha2("payload", 256))
    stored = (
        held.filter((F.octet_length("payload") >= LEAST_REVISITED) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("stored"), F.count("*").alias("copies"))
        .filter("copies > 1").drop("copies")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                first = row["stored"] if row["stored"] != row["page_id"] else None
                member = record(row["page_id"], row["url"], row["payload"], row["digest"], first, date)
                # The text writer ends each row with the separator, here a zero byte: the last byte of any member
                # of less than 16 MiB. A longer one is followed by an empty member, which ends in one too.
                out.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    members = lookup(held, stored, ["digest"]).mapInArrow(run, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(folder)


@dataclass
class Record:
    """A record read from an archive, with what is wrong with it, if anything."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None

    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and payload of an HTTP response record."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return parse_fields(head), payload


def agrees(declared: str, data: bytes) -> bool:
    """Whether data has the digest that a header names, such as sha1:BASE32 or sha256:hex; unknown kinds can't be checked."""
    kind, _, value = declared.partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind.lower(), data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def parse_fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order. Damage ends a record, not the archive: reading goes on at the next member."""
    view, at = memoryview(archive), 0
    while at < len(view):
        found, start, data = Record(at), at, bytearray()
        stream = zlib.decompressobj(wbits=31)
        try:
            while not stream.eof and at < len(view):
                data += stream.decompress(view[at:at + READ_BYTES])
                at = min(len(view), at + READ_BYTES)
            at -= len(stream.unused_data)
            if not stream.eof:
                found.problem = "cut off"
        except zlib.error as e:
            found.problem = f"damaged: {e}"
            following = archive.find(b"\x1f\x8b\x08", start + 1)
            at = following if following >= 0 else len(view)
        if not data and not found.problem:
            continue  # an empty member holds no record
        frame(found, data)
        yield found


def frame(found: Record, data: bytearray) -> None:
    """Split a record into fields and block by its Content-Length, and check its digest."""
    end = data.find(b"\r\n\r\n")
    if end < 0 or not data.startswith(b"WARC/"):
        found.problem = found.problem or "no record header"
        return
    found.fields = parse_fields(bytes(data[:end]))
    length = found.fields.get("content-length", "")
    if not length.isdigit():
        found.problem = found.problem or "no length"
        return
    found.block = bytes(data[end + 4:end + 4 + int(length)])
    if data[end + 4 + int(length):] != b"\r\n\r\n":
        found.problem = found.problem or "length differs"
    if not agrees(found.fields.get("warc-block-digest", ""), found.block):
        found.problem = found.problem or "digest differs"


ROW = "archive string, offset long, record_type string, record_id string, refers_to string, url string, payload binary, " \
      "payload_bytes long, payload_digest string, problem string"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in `folder`.

    payload_bytes and payload_digest (hex) describe the full payload; for a
    revisit, which holds none, they are those its headers give. `problem` is null for a sound record.
    An archive is held in memory as a whole, so it may not exceed 2 GB.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
                            ("refers_to", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("problem", pa.string())])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in read_records(content.as_py()):
                    rows.append(as_row(path, found))
                    size += len(found.block)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, ROW)


def as_row(path: str, found: Record) -> dict[str, object]:
    fields, (http, payload) = found.fields, found.http()
    declared = fields.get("warc-payload-digest", "")
    revisit = fields.get("warc-type") == "revisit"
    digest = declared.removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    problem = found.problem or (None if revisit or agrees(declared, payload) else "payload digest differs")
    length = http.get("content-length", "")
    return {
        "archive": path, "offset": found.offset, "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"), "payload": None if revisit else payload,
        "payload_bytes": (int(length) if length.isdigit() else None) if revisit else len(payload), "payload_digest": digest, "problem": problem,
    }
