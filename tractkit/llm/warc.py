"""WARC archives: written with continuation records and chunked framing, read back and put together again."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.arrow import map_slices
from tractkit.session import checkpoint_dir, cut_lineage
from tractkit.sources.tables import read_table

#: Largest block of one record and most records of one file: together they bound what a reading task holds.
SEGMENT_BYTES = 1 << 16
FILE_RECORDS = 1000
CHUNK_BYTES = 1 << 14
NAME = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, digest string, "
    "origin string, segment int, total_length long, block binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, upper case."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": len(block)}.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> list[bytes]:
    """The records of one page: a revisit, or a response cut into segments of at most SEGMENT_BYTES."""
    payload = (html or "").encode()
    own = {
        "WARC-Record-ID": f"<{NAME}{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": f"<{NAME}{refers_to}>"} | own, b"")]
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    block = HTTP_HEAD + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", "Content-Type": "application/http;msgtype=response"} | own
    if len(parts) == 1:
        return [_record(first, block)]
    out = [_record(first | {"WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{NAME}{page_id}:{n}>", "WARC-Segment-Origin-ID": own["WARC-Record-ID"], "WARC-Segment-Number": n}
        out.append(_record(more | ({"WARC-Segment-Total-Length": len(block)} if n == len(parts) else {}), part))
    return out


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``(page_id, url, html)`` as gzipped archives below ``folder``, one record for each distinct payload.

    Of pages with equal payloads the one with the largest id is the response, the others are revisits of it. A
    null text is an empty payload; pages without an id cannot be named and are left out.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", "html")
    marked = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    kept = marked.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = marked.join(kept, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    planned = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    records = map_slices(
        planned, "records array<binary>", lambda *columns: {"records": [page_records(*row) for row in zip(*columns)]}, rows=64
    )
    (
        records.select(F.explode("records").alias("record")).select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped in one or many members or plain."""
    parts, rest = [], content
    while rest[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(rest))
        rest = member.unused_data
    data = b"".join(parts) if parts else content
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(head.get("content-length", 0))
        plain = lambda name: head[name].strip("<>") if name in head else None
        number = lambda name: int(head[name]) if name in head else None
        yield {
            "record_id": plain("warc-record-id"), "record_type": head.get("warc-type"), "uri": head.get("warc-target-uri"),
            "refers_to": plain("warc-refers-to"), "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin": plain("warc-segment-origin-id"), "segment": number("warc-segment-number"),
            "total_length": number("warc-segment-total-length"), "block": data[start:at],
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives below a folder, segments still apart."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_archive(content.as_py()))
                types = {"segment": pa.int32(), "total_length": pa.int64(), "block": pa.binary()}
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def decode_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, freed of chunked framing; None if it is cut short."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or b"transfer-encoding: chunked" not in head.lower():
        return body if found else None
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) < size:
            return None
        at = end + 4 + size
    return None


def reassemble(records: DataFrame) -> DataFrame:
    """``(record_id, record_type, uri, refers_to, digest, payload, complete)`` of whole responses and revisits.

    Segments are grouped by the record they continue and joined by number. ``complete`` is false where a segment
    is missing, the total length differs from what the last segment states, or the framing is cut short. Records
    that occur twice come back once.
    """
    names = ["record_type", "uri", "refers_to", "digest"]
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "total_length", "block").alias("part")
    own = F.col("segment").isNull()
    single = records.where(own).select("record_id", *names, F.array(part).alias("parts"))
    first = lambda name: F.max(F.when(F.col("origin").isNull(), F.col(name))).alias(name)
    joined = (
        records.where(~own).groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(*map(first, names), F.array_sort(F.collect_set(part)).alias("parts"))
    )

    def decode(*columns: list) -> dict:
        out: dict[str, list] = {"payload": [], "complete": []}
        for kind, digest, parts in zip(columns[1], columns[4], columns[5]):
            block = b"".join(p["block"] for p in parts)
            whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1))
            whole &= len(parts) == 1 or parts[-1]["total_length"] == len(block)
            payload = decode_payload(block) if kind == "response" and whole else None
            out["payload"].append(payload)
            out["complete"].append(whole and (kind != "response" or payload is not None and digest in (None, payload_digest(payload))))
        return dict(zip(["record_id", *names], columns)) | out

    schema = "record_id string, record_type string, uri string, refers_to string, digest string, payload binary, complete boolean"
    return map_slices(single.union(joined), schema, decode, rows=64)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages of a data folder as archives below the shared checkpoint folder and report what they hold."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).cast("long")
    read = cut_lineage(
        reassemble(read_records(spark, folder)).where("complete").select(
            number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
        )
    )
    responses = read.where("record_type = 'response'")
    originals = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size"))
    revisits = read.where("record_type = 'revisit'").join(originals, "refers_to")
    return responses.unionByName(revisits.select("page_id", F.col("size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
