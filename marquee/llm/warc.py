"""Write pages as deduplicated WARC archives and read them back.

Pages are compared by the digest of their payload. The first page with a payload keeps it in a
``response`` record; the others become ``revisit`` records, which hold fresh headers only and
refer to it. Archives are written by Spark's text writer: every WARC record ends with two line
breaks, which is exactly what a record separator of that writer is. They are read with the
``binaryFile`` source, so both sides work on any storage that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ship_package

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
#: Bounds the size of an archive file, which one task reads whole in compressed form.
RECORDS_PER_FILE = 10_000

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``payload_digest``, ``payload_bytes``, ``refers_to``.

    ``refers_to`` is the smallest ``page_id`` with an equal payload of at least ``min_bytes``, and
    null for that page itself, for smaller payloads and for a null ``page_id``. Only digests and
    ids are shuffled before the join, and one digest on a third of all pages is summed up per task
    first. A null ``html`` is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headed = pages.select(
        "page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")
    )
    originals = (
        headed.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
        .where("_first < _last")
    )
    return headed.join(originals, F.col("payload_digest") == F.col("_digest"), "left").select(
        *headed.columns, F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("refers_to")
    )


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header_value(text: Column) -> Column:
    """Header fields end at a line break, so breaks inside a URL are percent-encoded."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, folder: str, captured_at: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` to gzip-compressed WARC 1.1 files in ``folder``.

    ``captured_at`` is the crawl's date in ISO form, which every record carries.
    """
    html = F.coalesce("html", F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("WARC-Target-URI: "), _header_value(F.col("url")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    )
    record = F.concat(headers, F.lit(RECORD_END), http, F.when(revisit, "").otherwise(html))
    (
        resolve_revisits(pages, min_bytes)
        .select(record.alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, read one record at a time."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != RECORD_END.encode():
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't end where its length says")
        yield headers, block


def _page_id(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with the payload it holds itself.

    A revisit record has a null payload. A response whose payload doesn't match its digest raises.
    """
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column(0):
                out, held = [], 0
                for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha256:")
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"record {headers['warc-record-id']} is damaged")
                    out.append((_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, _page_id(headers.get("warc-refers-to")), digest, payload))
                    held += len(block)
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(rows, RECORD_SCHEMA)


def payload_summary(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` per record.

    A revisit's payload is that of the response it refers to, found by a join; many revisits of one
    response are a skewed join, which adaptive execution splits.
    """
    slim = records.select(
        "page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("own_bytes")
    )
    responses = (
        slim.where("record_type = 'response'")
        .groupBy(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"))
        .agg(F.max("own_bytes").alias("_bytes"))
    )
    return slim.join(
        responses, (F.col("refers_to") == F.col("_id")) & (F.col("payload_digest") == F.col("_digest")), "left"
    ).select("page_id", F.coalesce("own_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
