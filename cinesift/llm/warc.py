"""Web archives: pages written as WARC records, and records put together again.

A response is stored as a server sends it, with chunked transfer framing. If it is longer than
``SEGMENT_BYTES`` it is cut into segments: the first record and continuation records that name
it. That bounds every record, and so the size of a file with a given number of records.
Readers group continuations by the record they belong to, order them by number, check the
total length, join them and take the framing off.

Archives are written and read through Spark's own file sources, so any store that Spark can
reach will do, and a lost executor's files are written again.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.session import materialize

SEGMENT_BYTES = 64 * 1024
RECORDS_PER_FILE = 2048  # at most 128 MB, since readers take files whole
CHUNK_BYTES = 16 * 1024  # of the transfer framing
_BATCH_BYTES = 8 << 20   # parsed records are handed on in batches of about this size

_RECORD = ("record_id string, type string, origin_id string, segment int, total_length long, refers_to string, "
           "digest string, block binary")


def base32_sha1(data: str) -> Column:
    """Upper-case base32 SHA-1 of a column, as archives write digests."""
    whole = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(whole, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def add_chunks(body: bytes) -> bytes:
    """Chunked transfer framing around a body."""
    parts = [body[at:at + CHUNK_BYTES] for at in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def take_chunks(framed: bytes) -> bytes | None:
    """The body inside chunked transfer framing, null if the framing is broken."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        try:
            size = int(framed[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(framed):
            return None
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(kind: str, record_id: str, block: bytes, **headers: str | int | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit without a body, or a response in one or more segments."""
    common = {"Date": date, "Target_URI": "".join((url or "").split()) or None, "Payload_Digest": f"sha1:{digest}"}
    start = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        yield _record("revisit", record_id, start + b"Content-Length: %d\r\n\r\n" % len(payload), Refers_To=f"<{refers_to}>",
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common)
        return
    block = start + b"Transfer-Encoding: chunked\r\n\r\n" + add_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", record_id, block, **common)
        return
    yield _record("response", record_id, block[:SEGMENT_BYTES], Segment_Number=1, **common)
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), start=2):
        last = at + SEGMENT_BYTES >= len(block)
        yield _record("continuation", f"{record_id}/{number}", block[at:at + SEGMENT_BYTES], Date=date, Segment_Origin_ID=f"<{record_id}>",
                      Segment_Number=number, Segment_Total_Length=len(block) if last else None)


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as archives into the new folder ``path``.

    Of pages with equal payloads the one with the smallest id is a response and the others
    refer to it, if the payload has ``min_revisit_bytes`` at least. A null html is an empty
    payload. ``date`` is the time of capture, such as ``2024-05-01T00:00:00Z``.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1("html"))
    firsts = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
    again = materialize(firsts.select(F.col("digest").alias("of"), "first_id"), "repeated-payloads")
    joined = rows.join(again, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row in zip(*batch.columns, strict=True):
                page_id, url, html, digest, first_id = (x.as_py() for x in row)
                name = f"urn:page:{'' if page_id is None else page_id}:{digest}"
                for record in page_records(name, url, html.encode("utf-8", "surrogatepass"), digest,
                                           None if first_id is None else f"urn:page:{first_id}:{digest}", date):
                    found.append(record)
                    size += len(record)
                if size > _BATCH_BYTES:
                    yield pa.record_batch({"record": pa.array(found, pa.binary())})
                    found, size = [], 0
            yield pa.record_batch({"record": pa.array(found, pa.binary())})

    # the text writer puts out the bytes as they are, and the line break that ends a record
    (joined.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, compressed or not, with the columns of ``read_records``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no archive record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(headers["content-length"]) + 4
        number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
        yield (headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-segment-origin-id", "").strip("<>") or None,
               number and int(number), total and int(total), headers.get("warc-refers-to", "").strip("<>") or None,
               headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, content[start:at - 4])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record in the archives of a folder, continuations apart."""
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, _RECORD.split(", "), strict=True)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found, size = [], 0
                for record in parse_archive(content.as_py()):
                    found.append(record)
                    size += len(record[-1])
                    if size > _BATCH_BYTES:
                        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)
                        found, size = [], 0
                if found:
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, _RECORD)


def join_segments(segments: list[dict]) -> tuple[bytes | None, int]:
    """The whole block of a record, null if a part is missing, and how many times it was stored."""
    parts = {x["segment"]: x for x in segments}
    block = b"".join(parts[n]["block"] for n in sorted(parts))
    total = next((x["total_length"] for x in parts.values() if x["total_length"] is not None), None)
    whole = sorted(parts) == list(range(1, len(parts) + 1)) and total == len(block)
    return (block if whole else None), sum(x["segment"] == 1 for x in segments) or 1


def read_payloads(records: DataFrame) -> DataFrame:
    """Responses and revisits with their payloads, segments joined and framing taken off.

    Returns ``record_id``, ``type``, ``refers_to``, ``digest`` (as stored), ``payload`` and
    ``payload_bytes``. A revisit has no payload, only its size. A response that lacks a
    segment or is broken has neither. Only segmented records are shuffled.
    """
    part = F.struct("segment", "total_length", "block")
    head = F.col("segment") == 1
    single = records.where("segment IS NULL").select("record_id", "type", "refers_to", "digest", F.array(part).alias("segments"))
    several = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.coalesce(F.max(F.when(head, F.col("type"))), F.lit("response")).alias("type"), F.max(F.when(head, F.col("refers_to"))).alias("refers_to"),
        F.max(F.when(head, F.col("digest"))).alias("digest"), F.collect_list(part).alias("segments"))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, bodies, sizes = [], [], []
            for place, segments in enumerate(batch.column("segments")):
                segments = segments.as_py()
                block, times = (segments[0]["block"], 1) if segments[0]["segment"] is None else join_segments(segments)
                head, _, body = (block or b"").partition(b"\r\n\r\n")
                headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                if block is None:
                    body, size = None, None
                elif batch.column("type")[place].as_py() == "revisit":
                    body, size = None, int(headers.get(b"content-length", b"0"))
                else:
                    body = take_chunks(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
                    size = None if body is None else len(body)
                places += [place] * times
                bodies += [body] * times
                sizes += [size] * times
            kept = batch.select(["record_id", "type", "refers_to", "digest"]).take(pa.array(places, pa.int64()))
            yield pa.record_batch([*kept.columns, pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64())],
                                  names=[*kept.schema.names, "payload", "payload_bytes"])

    return single.unionByName(several).mapInArrow(
        payloads, "record_id string, type string, refers_to string, digest string, payload binary, payload_bytes long")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in archives that ``write_archives`` made.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page that a revisit refers to. Digests of responses are taken of the
    payloads that came back.
    """
    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(split({record_id}, ':')[2] AS BIGINT)")

    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(base32_sha1("payload"))
    return read_payloads(read_records(spark, path)).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
