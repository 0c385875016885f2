"""WARC archives of web pages in which repeated payloads are stored once.

Only headers (record id and payload digest) are shuffled by digest to find the original of
each repeated payload; the archive then holds that response in full and short ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.shared import join_hot

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "
READ_COLUMNS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 in upper-case base32, from five bytes (eight characters) at a time."""
    code = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(code, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_originals(heads: DataFrame, least: int = 0) -> DataFrame:
    """``page_id, payload_digest, refers_to`` of the records that repeat another's payload.

    ``heads`` has ``page_id, payload_bytes, payload_digest``. Of equal payloads of ``least``
    bytes or more the one with the largest ``page_id`` is the original; rows that repeat
    that id with the same payload are originals too. A record without id refers to the
    original, and is one itself only where no equal payload has an id.
    """
    large = heads.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest")
    shared = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return join_hot(large, shared, ["payload_digest"]).where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def write_archive(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) as a WARC record to ``folder``.

    The files are gzipped, each a sequence of up to 10,000 records. A null html is an empty payload; a
    null url becomes the record's own id.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("bigint").alias("payload_bytes"), payload_digest(payload).alias("payload_digest"))
    originals = find_originals(pages, least)
    same = F.col("a.page_id").eqNullSafe(F.col("b.page_id")) & (F.col("a.payload_digest") == F.col("b.payload_digest"))
    records = pages.alias("a").join(originals.alias("b"), same, "left").select("a.*", "b.refers_to")

    own = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), own)
    repeats = F.col("refers_to").isNotNull()
    body = F.when(repeats, "").otherwise(F.concat(F.lit(HTTP), F.col("payload_bytes").cast("string"), F.lit(BREAK * 2), F.col("html")))
    fields = [
        ("WARC-Type", F.when(repeats, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), own, F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("X-Payload-Length", F.col("payload_bytes").cast("string")),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(repeats, PROFILE)),
        ("Content-Type", F.when(~repeats, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length("body").cast("string")),
    ]
    head = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields]  # null where there is no value
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), F.concat_ws("", *head), F.lit(BREAK), F.col("body"))
    # Two breaks end a record, as the line separator of a text file.
    records.withColumn("body", body).select(record.alias("value")).write.option("maxRecordsPerFile", 10_000).option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def parse_archive(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        head = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        yield head, file.read(int(head["Content-Length"]))
        file.read(4)


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``, with the size and digest of the full payload.

    Both are computed from a stored payload as it is read back; a ``revisit`` record, which
    stores none, has them in its headers.
    """
    def number(address: str | None) -> int | None:
        name = (address or "").strip("<>").rpartition(":")[2]
        return int(name) if name not in ("", "none") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in READ_COLUMNS.split(", "))])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, body in parse_archive(gzip.open(io.BytesIO(content.as_buffer()))):
                    length, digest, payload = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].partition(":")[2], None
                    if head["WARC-Type"] == "response":
                        stored = body.partition(b"\r\n\r\n")[2]
                        length, digest = len(stored), base64.b32encode(hashlib.sha1(stored).digest()).decode()
                        payload = stored.decode(errors="replace") if with_payload else None
                    rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], length, digest, head["WARC-Type"], number(head.get("WARC-Refers-To")), payload))
                    size += len(body)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, READ_COLUMNS)
