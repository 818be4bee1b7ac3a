"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import io
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cabcompass.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    encode_gzip_member,
)
from cabcompass.llm.warc_source import read_warc, write_warc
from cabcompass.llm.web_archive import archive_pages, restore_pages
from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2023, 1, 1, 12)
NESTED_RECORD = encode_record({"WARC-Type": "nested"}, b"\r\n\r\n")
BLOCKS = [b"", NESTED_RECORD, random.Random(0).randbytes(3_000_000), b"a" * 50_000]
RECORDS = [
    encode_record({"WARC-Type": "resource", "Number": str(index)}, block)
    for index, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS), 1),
    "a member each": b"".join(gzip.compress(record, 1) for record in RECORDS),
    "sized members": b"".join(encode_gzip_member(record, 1) for record in RECORDS),
}


def read_blocks(content, indices):
    reader = RecordReader(io.BytesIO(content))
    return [reader.block() for headers in reader if int(headers["number"]) in indices]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (1, 3), (2,), ()])
def test_reads_selected_blocks_in_every_layout(layout, wanted):
    assert (
        read_blocks(LAYOUTS[layout] * 2, wanted)
        == [BLOCKS[index] for index in wanted] * 2
    )
    with pytest.raises(CorruptArchiveError):
        read_blocks(LAYOUTS[layout][:2_000_000], wanted)


def test_skipped_payload_is_not_decompressed():
    assert gzip.decompress(LAYOUTS["sized members"]) == LAYOUTS["plain"]
    content = bytearray(LAYOUTS["sized members"])
    content[100_000:2_000_000] = bytes(1_900_000)
    assert read_blocks(content, (3,)) == [BLOCKS[3]]


def test_folded_and_repeated_headers_are_joined():
    record = b"WARC/1.0\r\nNote: one\r\n\ttwo\r\nnote:three\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n"
    assert list(RecordReader(io.BytesIO(record))) == [
        {"note": "one two, three", "content-length": "0"}
    ]


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, as_if_large
):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n港\0" * 200_000
    rows = [
        (1, "http://a/é b", small_html),
        (2, "http://a/", small_html),
        (3, None, None),
        (4, "http://a/\r\nX: y", warc_like_html),
    ]
    rows += [(page_id, "http://hot/", large_html) for page_id in range(300, 9, -1)]
    pages = make_df(
        spark, PAGE_SCHEMA, [*rows, rows[0], (None, "http://no.id/", large_html)]
    ).repartition(3)
    archive_dir = tmp_path / "with space"
    archive_pages(
        with_clashing_columns(pages, "digest", "payload", "original"),
        str(archive_dir),
        NOON,
    )
    assert collect_sorted_rows(restore_pages(spark, str(archive_dir))) == [
        (1, "http://a/é b", "response", None, small_html.encode()),
        (2, "http://a/", "response", None, small_html.encode()),
        (3, "about:blank", "response", None, b""),
        (4, "http://a/%0D%0AX: y", "response", None, warc_like_html.encode()),
        (10, "http://hot/", "response", None, large_html.encode()),
        *(
            (page_id, "http://hot/", "revisit", 10, large_html.encode())
            for page_id in range(11, 301)
        ),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        archive_bytes.count(large_html.encode()) == 1
        and archive_bytes.count(b"WARC-Date: 2023-01-01T12:00:00Z") == 295
    )
    assert (
        len(
            set(re.findall(rb"WARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>", archive_bytes))
        )
        == 295
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "new"), NOON)
    assert restore_pages(spark, str(tmp_path / "new")).isEmpty()


@pytest.fixture
def crawl(tmp_path):
    for index, (record_type, tag) in enumerate(
        [("request", "ab"), ("response", "b"), ("response", None), ("metadata", "c")]
    ):
        headers = {"WARC-Type": record_type} | ({"X-Tag": tag} if tag else {})
        (tmp_path / f"{index}.warc").write_bytes(encode_record(headers, b"%d" % index))
    (tmp_path / "part-0.warc.gz.open").write_bytes(b"left by a lost task")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("condition", "payloads"),
    [
        ("record_type = 'response' AND x_tag IS NULL", b"2"),
        ("x_tag NOT IN ('b', 'c')", b"0"),
        ("x_tag LIKE '%b' AND record_type > 'request'", b"1"),
        ("record_type LIKE 're%' AND x_tag NOT LIKE '%a%'", b"1"),
    ],
)
def test_header_predicates_are_pushed_down(spark, crawl, condition, payloads):
    result = read_warc(spark, crawl, condition, ["X-Tag"])
    assert b"".join(row.payload for row in result.collect()) == payloads
    assert "Filter " not in get_physical_plan(result)


def test_dataframe_can_be_reused_with_different_filters(spark, crawl):
    records = read_warc(spark, crawl)
    requests, responses = (
        records.filter(col("record_type") == record_type)
        for record_type in ("request", "response")
    )
    assert collect_sorted_rows(requests.union(responses), "payload") == [
        (b"0",),
        (b"1",),
        (b"2",),
    ]
    assert records.count() == 4
    assert records.filter("payload = X'33' OR record_type = 'request'").count() == 2


def test_corrupt_file_raises_or_is_reported_in_tolerant_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[1] + RECORDS[3][:500])
    with pytest.raises(Exception, match="cut.warc: a record is cut short"):
        read_warc(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), tolerant=True), "record_type"
    ) == [("damaged",), ("resource",)]


def test_write_rejects_missing_required_headers(spark, tmp_path):
    with pytest.raises(Exception, match="needs record_type"):
        write_warc(make_df(spark, "record_type string", [("resource",)]), str(tmp_path))
