"""Web archives (WARC): one record per page, repeated payloads as revisits, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.text_arrays import column
from tracklens.sources.scratch import Scratch

LEAST_REVISIT_BYTES = 1000
# Records in a file by the most bytes that one of them may have, so that no file outgrows what one task can read.
RECORDS_PER_FILE = {64 << 10: 4000, 4 << 20: 64, None: 1}
# Digests of repeated payloads go to every task up to this many; above, the pages are exchanged by digest.
BROADCAST_DIGESTS = 500_000
_END = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))
_STEP = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("file string, offset long, record_id string, record_type string, url string, payload_digest string, payload_length long, "
           "refers_to string, payload binary, quarantined_bytes long, reason string")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def _base32(data: bytes) -> str:
    return base64.b32encode(data).decode()


def write_archives(pages: DataFrame, path: str, scratch: Scratch, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as WARC files to `path`.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest page_id is a response record; the others are revisit records that
    name it and hold no payload of their own. Null html is an empty payload,
    null urls are left out of the header. Rows that repeat a page_id each get
    a record; they revisit another page's response, never their own. A page
    without id is named null, and is no response where a page with an id has its payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    last = rows.where(f"size >= {LEAST_REVISIT_BYTES}").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"), F.max("size").alias("most"))
    last = scratch.save(last, "payloads")
    repeated = last.where("n > 1").select("digest", "first")
    rows = rows.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_DIGESTS else repeated, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    url = F.regexp_replace("url", r"[\x00-\x20]", "")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", _record_id(F.col("page_id"))),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", url)).otherwise(""), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), line("X-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))), F.lit("\r\n"))
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("payload")))
    # A record ends with two line ends, which the text writer puts after each row.
    longest, above = last.agg(F.max("most")).first()[0] or 0, -1
    for most, records in RECORDS_PER_FILE.items():
        if above < longest:
            some = rows.where((F.col("size") > above) & (F.col("size") <= (most or longest)))
            some.select(record.alias("value")).write.mode("append").option("lineSep", _END).option("maxRecordsPerFile", records).text(path)
        above = most


def _parse(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record at `at` and where it ends, or None and why it can't be read."""
    version = _VERSION.match(data, at)
    if not version:
        return None, at, "no version line"
    stop = data.find(b"\r\n\r\n", version.end() - 2)
    if stop < 0:
        return None, at, "no end of header"
    fields = {}
    for row in data[version.end(): stop].split(b"\r\n"):
        name, colon, value = row.partition(b":")
        if row and not colon:
            return None, at, "bad header line"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = fields.get("content-length", "")
    if not size.isdigit():
        return None, at, "no length"
    body, end = stop + 4, stop + 4 + int(size)
    if data[end: end + 4] != b"\r\n\r\n":
        return None, at, "length does not lead to the record's end"
    payload, kind = data[body:end], fields.get("warc-type", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http = re.search(rb"\r\n\r\n", payload) if "application/http" in fields.get("content-type", "") else None
    payload = payload[http.end():] if http else payload
    if digest and kind != "revisit" and digest.lower() != hashlib.sha1(payload).hexdigest() and digest.upper() != _base32(hashlib.sha1(payload).digest()):
        return None, at, "payload does not match its digest"
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "payload_digest": digest or None,
            "payload_length": int(fields.get("x-payload-length") or len(payload)), "refers_to": fields.get("warc-refers-to"),
            "payload": None if kind == "revisit" else payload}, end + 4, ""


def _unpack(data: bytes, at: int) -> tuple[bytes | None, int]:
    """What the compressed member at `at` holds and where it ends, or None if it can't be unpacked."""
    member, plain = zlib.decompressobj(31), []
    view = memoryview(data)
    try:
        while not member.eof and at < len(data):
            plain.append(member.decompress(view[at: at + _STEP]))
            at = min(at + _STEP, len(data))
    except zlib.error:
        return None, at
    return (b"".join(plain), at - len(member.unused_data)) if member.eof else (None, at)


def _next_start(data: bytes, at: int) -> int:
    """The next version line or the next member that unpacks to a record, whichever is nearer."""
    for found in _START.finditer(data, at):
        if found[0] != _MEMBER or any("reason" not in row for row in salvage(_unpack(data, found.start())[0] or b"")):
            return found.start()
    return len(data)


def salvage(data: bytes) -> Iterator[dict]:
    """All readable records of an archive, and a row for each stretch of bytes that had to be skipped.

    After a failed check the search goes on at the next version line or at the
    next compressed member that holds a record, whatever the archive began
    with. Offsets are those of the file; a record in a compressed member has
    the member's.
    """
    at = 0
    while at < len(data):
        if data.startswith(_MEMBER, at):
            plain, end = _unpack(data, at)
            rows, reason = None if plain is None else (row | {"offset": at} for row in salvage(plain)), "member can't be unpacked"
        else:
            record, end, reason = _parse(data, at)
            rows = [{"offset": at, **record}] if record else None
        if rows is None:
            end = _next_start(data, at + 1)
            rows = [{"offset": at, "quarantined_bytes": end - at, "reason": reason}]
        yield from rows
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under `path`, plain or compressed by member, as salvaged.

    Rows with quarantined_bytes report a skipped stretch and have no record.
    Stretches side by side are reported one by one. A file is read by one task.
    """
    fields = [f.split()[0] for f in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in _RECORD.split(", ")]
        pack = lambda rows: pa.record_batch([pa.array([r.get(f) for r in rows], t) for f, t in zip(fields, kinds)], fields)
        for batch in batches:
            for name, data in zip(column(batch, "path"), column(batch, "content")):
                rows, size = [], 0
                for row in salvage(data.as_py()):
                    rows.append({"file": name.as_py(), **row})
                    size += len(row.get("payload") or b"") + 200
                    if size > 8 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                yield pack(rows)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RECORD)
