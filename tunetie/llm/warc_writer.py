"""Write web pages as WARC archives, one file per task, deduplicating payloads."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.llm.documents import frugal_stages, repartition_if_small
from tunetie.llm.files import publish
from tunetie.llm.warc_records import HTTP_RESPONSE, digest, encode_record
from tunetie.operators.joins import skew_join
from tunetie.sources.journal import write_journal_entry
from tunetie.sources.stages import exists, qualify_path, stage

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    gzip_level: int | None = 6,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new `folder` and return the count.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest ID
    is written as a response record and the rest as revisit records that refer to it. Null IDs sort
    lowest, and rows tied for the largest ID are all responses. Null HTML is treated as empty. A
    null or empty URL becomes `about:blank`, and characters not allowed in a URI are
    percent-encoded. Other columns are ignored.

    Files are `.warc.gz`, or `.warc` if `gzip_level` is None. `_SUCCESS` marks a completed write.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file,
        folder=qualify_path(spark, folder),
        date=date,
        gzip_level=gzip_level,
    )
    rows = pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")
    rows = rows.withColumn("fingerprint", F.unhex(F.sha2("payload", 256)))
    with frugal_stages(spark):
        duplicate_groups = stage(
            rows.filter(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("fingerprint")
            .agg(
                F.expr("max(struct(page_id, url)) AS original"),
                F.count("*").alias("copies"),
            )
            .filter("copies > 1")
            .drop("copies")
        )
        records = skew_join(
            repartition_if_small(rows), duplicate_groups, ["fingerprint"], "left"
        )
        partition_counts = stage(
            records.drop("fingerprint").mapInArrow(write_partition, "records bigint")
        )
        count = partition_counts.agg(F.sum("records")).first()[0] or 0
    write_journal_entry(spark, f"{folder}/_SUCCESS", {"records": count})
    return count


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID generated by `write_archives`; null for other IDs."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    suffix = "warc" if gzip_level is None else "warc.gz"
    count = 0
    with publish(
        f"{folder}/part-{TaskContext.get().partitionId():08d}.{suffix}"
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, date, gzip_level))
            count += 1
    yield pa.record_batch({"records": [count]})


def _encode_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    original = page["original"] or page
    payload_digest = digest(payload)
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": HTTP_RESPONSE,
    }
    if original["page_id"] == page["page_id"]:
        return encode_record(fields, http_header + payload, gzip_level)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, payload_digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, gzip_level)


def _record_id(page: dict, payload_digest: str) -> str:
    return f"<urn:page:{page['page_id']}:{digest(f'{_target_uri(page)} {payload_digest}'.encode())}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)
