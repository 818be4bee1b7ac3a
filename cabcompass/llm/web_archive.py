"""Archive and restore web pages (`page_id`, `url`, `html`) using WARC files with deduplicated payloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from cabcompass.functions.times import to_utc
from cabcompass.llm.corpus import dedup_by_id
from cabcompass.llm.warc_source import read_warc, write_warc
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.scratch import stage

RESPONSE, REVISIT = "response", "revisit"
_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The standard WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _record_id(page_id: Column, date: str) -> Column:
    """Build a deterministic record id, so that task retries and referencing records can recompute it."""
    id_hash = md5(concat_ws(" ", page_id, col("digest"), lit(date)))
    return regexp_replace(
        id_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Append one record per page to the directory, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is
    written as a `response`, and the others as `revisit` records that refer to it. Null HTML is treated as
    empty, a null URL is written as `about:blank`, and line breaks in URLs are percent-encoded. Null and
    duplicate ids are handled as in `dedup_by_id`. Other columns are ignored.
    """
    date = f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"
    page_id = col("page_id")
    pages = dedup_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.withColumn("payload", coalesce("html", lit("")).cast("binary")).drop(
        "html"
    )
    pages = pages.withColumn("digest", sha2("payload", 256))

    by_payload = pages.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_payload.agg(
        F.min(page_id).alias("original"), count("*").alias("pages")
    ).filter(col("pages") > 1)
    is_revisit = coalesce(col("original") < page_id, lit(False))
    uri = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    headers = [
        lit(_PAGE_ID_HEADER),
        page_id.cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    ]
    records = pages.join(broadcast_if_small(duplicates), "digest", "left").select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id(page_id, date).alias("record_id"),
        lit(date).alias("date"),
        uri.alias("target_uri"),
        when(is_revisit, _record_id(col("original"), date)).alias("refers_to"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(*headers).alias("headers"),
        concat(lit(_HTTP_HEAD), length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def restore_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read the output of `archive_pages` as `page_id`, `url`, `record_type`, `refers_to` (a page id) and `content`.

    `content` defaults to the full payload, which revisits take from the response they refer to. Pass an
    expression over `payload` to override it. It is evaluated once per response, and only its result is staged.
    """

    def read_records(record_type: str, include_payloads: bool) -> DataFrame:
        records = read_warc(
            spark,
            path,
            col("record_type") == record_type,
            [_PAGE_ID_HEADER],
            include_payloads,
        )
        return records.withColumns(
            {"page_id": col("page_id").cast("bigint"), "url": col("target_uri")}
        )

    page_columns = ["page_id", "url", "record_type"]
    content = col("payload") if content is None else content
    responses = stage(
        read_records(RESPONSE, True).select(
            *page_columns, "record_id", content.alias("content")
        ),
        "responses",
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), "content"
    )
    revisits = read_records(REVISIT, False).select(
        *page_columns, col("refers_to").alias("record_id")
    )
    restored = revisits.join(originals, "record_id", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return restored.select(*page_columns, "refers_to", "content")
