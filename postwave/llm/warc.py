"""Web archives: pages written as WARC records, and payloads put together again from them.

Archives are plain text files of records that Spark writes to and reads from any store it
knows. A block longer than ``SEGMENT_BYTES`` is cut into a first record and continuation
records, which may lie in other files. Reading groups the segments by the record that they
continue, orders them by number, verifies their count and total length, and undoes the chunked
transfer framing of the HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
RECORDS_PER_FILE = 20_000
_END = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def cut(data: bytes, size: int) -> list[bytes]:
    """Pieces of UTF-8 text of at most ``size`` bytes that do not break a character; at least one."""
    pieces, at = [], 0
    while len(data) - at > size:
        to = at + size
        while data[to] & 0xC0 == 0x80:
            to -= 1
        pieces.append(data[at:to])
        at = to
    return [*pieces, data[at:]]


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    return b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in cut(payload, CHUNK_BYTES) if x) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(_END)
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk ends early")
        at = line + 4 + size


def records(page_id: int | None, name: str, url: str | None, payload: bytes, refers_to: int | None,
            segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page: a revisit, or a response and its continuations."""
    record_id = f"<urn:page:{'' if page_id is None else page_id}:{name}>"
    common = [f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        blocks = [b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)]
        common.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    else:
        blocks = cut(b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
                     + chunked(payload), segment_bytes)
    for number, block in enumerate(blocks, 1):
        kind = "continuation" if number > 1 else "revisit" if refers_to is not None else "response"
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id[:-1]}{f':{number}' if number > 1 else ''}>", *common]
        if len(blocks) > 1:
            head.append(f"WARC-Segment-Number: {number}")
        if number > 1:
            head.append(f"WARC-Segment-Origin-ID: {record_id}")
        if number == len(blocks) > 1:
            head.append(f"WARC-Segment-Total-Length: {sum(map(len, blocks))}")
        yield b"\r\n".join([b"WARC/1.1", "\r\n".join(head).encode(), b"Content-Length: %d" % len(block), b"", block])


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one page (page_id, url, html) after another as records of new archives at ``path``.

    Of equal payloads of at least ``least_revisit_bytes`` the page with the smallest id is
    written in full and the others refer to it. A null html is an empty payload; a null url is
    left empty. Pages without an id refer to others but are never referred to.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    original = (F.octet_length("payload") < least_revisit_bytes) | F.col("page_id").eqNullSafe(F.col("first"))
    rows = (rows.join(copies, "sha1", "left")
            .select("page_id", "url", "payload", F.when(~original, F.col("first")).alias("refers_to")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found: list[bytes] = []
                for page in batch.slice(at, 256).to_pylist():
                    number += 1
                    found += records(page["page_id"], f"{task}-{number}", page["url"], page["payload"],
                                     page["refers_to"], segment_bytes)
                # The writer ends each row with a line break, the second of the two that end a record.
                yield pa.RecordBatch.from_arrays([pa.array([x + b"\r\n" for x in found], pa.binary()).cast(pa.string())], ["value"])

    (rows.mapInArrow(write, "value string").write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(archive: bytes) -> Iterator[dict]:
    """The records of an archive, by the lengths that they state."""
    at = 0
    while at < len(archive):
        end = archive.index(_END, at)
        head = dict(x.split(": ", 1) for x in archive[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(head["Content-Length"])
        at = start + size + 4
        if archive[at - 4:at] != _END:
            raise ValueError(f"record {head['WARC-Record-ID']} does not end where it should")
        yield {"record_id": head["WARC-Record-ID"], "origin_id": head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]),
               "record_type": head["WARC-Type"], "refers_to": head.get("WARC-Refers-To"),
               "digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "segment": int(head.get("WARC-Segment-Number", 0)),
               "total": int(head.get("WARC-Segment-Total-Length", 0)), "block": archive[start:start + size]}


_RECORD = pa.schema([*((x, pa.string()) for x in ("record_id", "origin_id", "record_type", "refers_to", "digest")),
                     ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at ``path``, segments apart."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for record in parse(gzip.decompress(content.as_buffer())):
                    found.append(record)
                    size += len(record["block"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, _RECORD)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, _RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, "record_id string, origin_id string, record_type string, refers_to string, "
                                  "digest string, segment int, total long, block binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: page_id, record_type, refers_to, digest, payload_bytes and payload.

    A revisit has no payload of its own, but tells its length. A missing segment, a wrong total
    length or a payload that does not fit its digest is an error.
    """
    found = read_records(spark, path)
    first = F.min_by(F.struct("record_type", "refers_to", "digest"), "segment").alias("head")
    parts = (found.where("segment > 0").groupBy("origin_id")
             .agg(first, F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")))

    @F.pandas_udf("binary")
    def assemble(origins: pd.Series, parts: pd.Series, totals: pd.Series) -> pd.Series:
        blocks = []
        for origin, own, total in zip(origins, parts, totals, strict=True):
            blocks.append(b"".join(x["block"] for x in own))
            if [x["segment"] for x in own] != list(range(1, len(own) + 1)) or len(blocks[-1]) != total:
                raise ValueError(f"segments of {origin} are missing or damaged")
        return pd.Series(blocks, dtype=object)

    joined = parts.select("origin_id", "head.*", assemble("origin_id", "parts", "total").alias("block"))
    whole = found.where("segment = 0").select(joined.columns)

    @F.pandas_udf("payload binary, payload_bytes long")
    def decode(kinds: pd.Series, digests: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        pages = []
        for kind, expected, block in zip(kinds, digests, blocks, strict=True):
            if kind == "revisit":
                pages.append((None, int(block.partition(b"Content-Length: ")[2].split(b"\r\n")[0])))
                continue
            payload = http_payload(block)
            if digest(payload) != expected:
                raise ValueError(f"a payload does not fit its digest {expected}")
            pages.append((payload, len(payload)))
        return pd.DataFrame(pages, columns=["payload", "payload_bytes"])

    page = lambda name: F.regexp_extract(name, "^<urn:page:([0-9-]*)", 1).try_cast("long")
    return (whole.unionByName(joined).withColumn("page", decode("record_type", "digest", "block"))
            .select(page("origin_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), "digest",
                    "page.payload_bytes", "page.payload"))
