"""Tests for which partitions each sliding window step reads and rewrites. All trips and zones are synthetic."""

from datetime import date

import pytest

from cabcompass.plans.trip_window import TripWindow
from cabcompass.schemas import RAW_TRIP_SCHEMA
from cabcompass.session import temporary_settings
from tests.builders import (
    ZONE_SCHEMA,
    at,
    box,
    make_df,
    collect_sorted_rows,
    make_trip,
    make_two_zones,
)


def record(seq, key, month, **overrides):
    return {
        "ingest_seq": seq,
        **make_trip(
            key, trip_start_timestamp=month and at(f"2023-0{month}-09"), **overrides
        ),
    }


def advance(window, start_month, end_month):
    window.advance(date(2023, start_month, 1), date(2023, end_month, 1))


def list_written_months(base_dir, step):
    return sorted(
        int(partition.name[-5:-3])
        for partition in base_dir.glob(f"{step:06d}_*/month=*")
    )


@pytest.fixture
def queries_naming(spark):
    """Yield a function that counts the session's queries whose physical plan contains the given text."""

    def count_queries(text):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        queries = spark._jsparkSession.sharedState().statusStore().executionsList()
        return sum(
            text in queries.apply(i).physicalPlanDescription()
            for i in range(queries.size())
        )

    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield count_queries


def test_advance_scans_retained_partition_only_once(spark, tmp_path, queries_naming):
    source_df = make_df(
        spark,
        RAW_TRIP_SCHEMA,
        [record(1, "a", 1), record(2, "b", 2), record(3, "b", 3)],
    )
    window = TripWindow(source_df, make_two_zones(spark), str(tmp_path))
    advance(window, 1, 3)
    advance(window, 2, 4)
    [february_partition] = tmp_path.glob("*/month=2023-02-01")
    assert queries_naming(str(february_partition)) == 1


def test_advance_updates_dedup_flags_for_duplicate_tied_and_incomplete_records(
    spark, tmp_path, as_if_large
):
    records = [
        record(1, "many", 1),
        record(2, "many", 3),
        record(3, "many", 2),
        record(4, "many", 8),
    ]
    records += [record(5, "tied", 1), record(6, "tied", 4), record(6, "tied", 5)]
    records += [
        record(7, "overtaken", 1),
        record(8, "overtaken", 8),
        record(9, "overtaken", 2),
    ]
    records += [
        record(10, "replaced", 8),
        record(11, "replaced", 8),
        record(12, "replaced", 6),
    ]
    records += [
        record(13, "copied", 7),
        record(13, "copied", 7),
        record(13, "copied", 8),
    ]
    records += [
        record(14, None, 8),
        record(15, "", 2),
        record(None, "many", 2),
        record(0, "many", None),
    ]
    overlapping_zones_df = make_df(
        spark,
        ZONE_SCHEMA,
        [(1, "A", [[box(0, 0, 2, 2)]]), (2, None, [[box(0, 0, 3, 3)]])],
    )
    window = TripWindow(
        make_df(spark, RAW_TRIP_SCHEMA, records), overlapping_zones_df, str(tmp_path)
    )
    advance(window, 1, 8)
    advance(window, 2, 9)
    expected_rows = sorted(
        (seq, zone_id) for seq in (2, 6, 6, 8, 10, 13, 13, 13) for zone_id in (1, 2)
    )
    assert (
        collect_sorted_rows(window.read(), "ingest_seq", "cartodb_id") == expected_rows
    )
    assert list_written_months(tmp_path, 1) == [3, 4, 5, 6, 8]


def test_advance_handles_empty_months(spark, tmp_path):
    window = TripWindow(
        make_df(spark, RAW_TRIP_SCHEMA, [record(1, "a", 3)]),
        make_two_zones(spark),
        str(tmp_path),
    )
    for step, (expected_months, expected_rows) in enumerate(
        [([], []), ([3], [(1,)]), ([], [(1,)]), ([], [])]
    ):
        advance(window, 1 + step, 3 + step)
        assert (
            list_written_months(tmp_path, step),
            collect_sorted_rows(window.read(), "ingest_seq"),
        ) == (expected_months, expected_rows)
