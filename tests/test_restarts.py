"""Tests for restarting jobs after a partial run."""

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, lower
from cabcompass.operators.routing import CallPolicy
from cabcompass.operators.travel import all_zone_pairs
from cabcompass.plans import end_to_end
from cabcompass.plans.extract import export_time_range
from cabcompass.plans.maintenance import DailyZoneTotals, TripStore
from cabcompass.plans.routes import fill_missing_travel_times
from cabcompass.plans.trip_window import TripWindow
from cabcompass.schemas import TRIP_UPDATE_SCHEMA
from tests.builders import (
    RESPONSE_SCHEMA,
    at,
    make_df,
    get_physical_plan,
    make_raw_trips,
    response,
    collect_sorted_rows,
    make_trip,
    make_two_zones,
    update,
)

START = at("2022-01-01")
END = at("2022-01-11")
DAY = timedelta(days=1)
CENTROID_SCHEMA = "name string, average_longitude double, average_latitude double"


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


def list_files(directory: Path, suffix: str) -> set[Path]:
    return set(directory.rglob(f"*{suffix}"))


@pytest.fixture
def source(spark):
    """Return two trips per midnight from END back to the day before START, inclusive."""
    starts = [START + DAY * day for day in range(10, -2, -1)] * 2
    return make_raw_trips(
        spark,
        *(
            make_trip(str(i), trip_start_timestamp=start)
            for i, start in enumerate(starts)
        ),
    )


def test_export_is_sorted_by_start_time(source, tmp_path, as_if_large):
    export_time_range(source, START, END, str(tmp_path))
    lines = [
        line
        for path in sorted(list_files(tmp_path, ".csv"))
        for line in path.read_text().splitlines()[1:]
    ]
    starts = [line.split(",")[3] for line in lines]
    assert len(starts) == 20 and starts == sorted(starts)


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, source, tmp_path, monkeypatch
):
    saved_responses = [
        (1, "West", "West", response("10 mins")),
        (2, "East", "West", response("20 mins")),
    ]
    tables = (
        source,
        make_two_zones(spark),
        make_df(spark, RESPONSE_SCHEMA, saved_responses),
    )

    def run_pipeline(origin):
        ranking = end_to_end.run_all_stages(
            *tables, START, END, origin, at("2023-01-20"), str(tmp_path)
        )
        return collect_sorted_rows(ranking, "name", "final_potential")

    def write_partial_output_then_crash(_records, _zones, output_dir):
        spark.range(1).write.parquet(output_dir)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "run_preparation", write_partial_output_then_crash)
        run_pipeline("West")
    monkeypatch.setattr(end_to_end, "export_time_range", stop)
    assert run_pipeline("West") == [("West", pytest.approx(0.4 * 0.04 * 50))]
    monkeypatch.setattr(end_to_end, "run_preparation", stop)
    assert run_pipeline("East") == [("West", pytest.approx(0.4 * 0.04 * 40))]


def updates(spark, *rows):
    return make_df(spark, TRIP_UPDATE_SCHEMA, rows)


def test_feed_resumes_from_last_applied_batch(spark, tmp_path):
    incomplete = update(1, "b", fare=None)
    redelivered = update(3, "b")
    feed = updates(
        spark,
        incomplete,
        update(2, "a"),
        redelivered,
        redelivered,
        update(4, "b"),
        update(9, "c"),
    )
    store = TripStore(spark, str(tmp_path))
    merged_batches = []
    store.initialize(make_raw_trips(spark, make_trip("a")))

    def merge_then_crash_once(batch):
        store.insert_new(batch)
        merged_batches.append(sorted({row.update_id for row in batch.collect()}))
        if len(merged_batches) == 2:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        store.follow(feed, merge_then_crash_once)
    TripStore(spark, str(tmp_path)).follow(feed, merge_then_crash_once, batches=1)
    store.follow(feed, stop)
    assert merged_batches == [[1, 2], [3], [3, 4, 9]]
    assert collect_sorted_rows(store.read(), "unique_key", "update_id") == [
        ("a", None),
        ("b", 3),
        ("c", 9),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "update_id") == [(1,)]


def test_stored_index_is_read_once_across_feed_batches(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.initialize(
        make_raw_trips(spark, make_trip("a"), make_trip("b"), make_trip("z"))
    )

    def merge_then_corrupt_index(batch):
        store.upsert(batch)
        # Corrupt the index files so that rereading them fails the test.
        for file in list_files(tmp_path / "index/snapshot-0000000000", ".parquet"):
            file.write_text("not Parquet")

    store.follow(
        updates(spark, update(1, "a"), update(2, "c"), update(3, "b")),
        merge_then_corrupt_index,
    )
    assert collect_sorted_rows(store.read(), "unique_key", "update_id", "outcome") == [
        ("a", 1, "updated"),
        ("b", 3, "updated"),
        ("c", 2, "inserted"),
        ("z", None, "kept"),
    ]


def test_upsert_sees_earlier_batches_with_duplicate_and_missing_keys(
    spark, tmp_path, as_if_large
):
    def make_update(update_id, key, month):
        return update(update_id, key, trip_start_timestamp=at(f"2023-0{month}-01"))

    feed = [
        make_update(1, "a", 2),
        make_update(2, "b", 2),
        update(3, None),
        update(4, ""),
        make_update(5, "a", 3),
        make_update(6, "b", 4),
    ]
    store = TripStore(spark, str(tmp_path))
    store.initialize(
        make_raw_trips(
            spark, make_trip("a"), make_trip("a"), make_trip(None), make_trip("")
        )
    )
    store.follow(updates(spark), stop)
    store.follow(updates(spark, *feed, *feed, update(None, "c")), store.upsert)
    assert collect_sorted_rows(
        store.read(), "unique_key", "trip_start_timestamp", "outcome"
    ) == [
        ("a", at("2023-03-01"), "updated"),
        ("b", at("2023-04-01"), "inserted"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "update_id") == [(3,), (4,)]


def test_feed_supports_empty_store_and_merge_that_rewrites_keys(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.follow(updates(spark, update(1, "a"), update(2, "a")), store.insert_new)
    assert collect_sorted_rows(store.read(), "unique_key", "update_id") == [("a", 1)]

    correction = updates(spark, update(3, "A", trip_start_timestamp=at("2023-02-01")))
    store.follow(
        correction,
        lambda batch: store.upsert(batch.withColumn("unique_key", lower("unique_key"))),
    )
    assert collect_sorted_rows(store.read(), "unique_key", "update_id") == [("a", 3)]


def test_upsert_keeps_highest_update_id_and_refresh_rewrites_only_affected_days(
    spark, tmp_path
):
    day1, day2, day3 = (at(f"2023-01-0{day} 10:00") for day in (1, 2, 3))
    store = TripStore(spark, str(tmp_path / "store"))
    store.initialize(
        make_raw_trips(
            spark,
            make_trip("a", trip_start_timestamp=day1),
            make_trip("z", trip_start_timestamp=day3),
        )
    )
    totals = DailyZoneTotals(store, make_two_zones(spark), str(tmp_path / "totals"))
    totals.refresh()

    correction = update(5, "a", trip_start_timestamp=day2, pickup_longitude=3.0)
    newer_batch = updates(
        spark,
        correction,
        update(6, "b", trip_start_timestamp=day2),
        update(8, "a", tips=None),
    )
    mixed_batch = updates(
        spark, update(1, "a"), update(7, "b", trip_start_timestamp=day2, trip_total=4.0)
    )
    for batch in (newer_batch, mixed_batch, newer_batch):
        store.upsert(batch)
    assert collect_sorted_rows(store.read(), "unique_key", "update_id", "outcome") == [
        ("a", 5, "updated"),
        ("b", 7, "inserted"),
        ("z", None, "kept"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "update_id") == [(8,)]

    totals.refresh()
    totals.refresh()
    assert collect_sorted_rows(
        totals.read(), "start_date", "cartodb_id", "total_paid"
    ) == [
        (day2.date(), 1, 4.0),
        (day2.date(), 2, 10.0),
        (day3.date(), 1, 10.0),
    ]
    [batch_dir] = (tmp_path / "totals").glob("batch-*")
    assert {row.start_date for row in spark.read.parquet(str(batch_dir)).collect()} == {
        day1.date(),
        day2.date(),
    }


def test_routes_are_retried_stored_and_not_fetched_twice(spark, tmp_path):
    pairs = all_zone_pairs(make_df(spark, CENTROID_SCHEMA, [("A", 1, 0), ("B", 2, 0)]))
    responses = [
        (1, "A", "A", response("1 min")),
        (2, "A", "B", response("2 mins")),
        (3, "A", "B", None),
    ]
    saved_responses = make_df(spark, RESPONSE_SCHEMA, responses)
    call_log = tmp_path / "calls"
    stub_response = response("1 hour")
    policy = CallPolicy(
        max_in_flight=1, attempts=2, first_pause_seconds=0, pairs_per_batch=2
    )

    def fetch(failing_call):
        def router(origin, destination):
            call = f"{origin}>{destination}"
            with call_log.open("a") as log_file:
                log_file.write(f"{call}\n")
            if call == failing_call or call_log.read_text().count(call) == 1:
                raise TimeoutError
            return stub_response

        call_log.write_text("")
        travel_times = fill_missing_travel_times(
            pairs, saved_responses, router, str(tmp_path / "store"), policy
        )
        return collect_sorted_rows(travel_times), set(call_log.read_text().split())

    resolved = [
        ("A", "A", 1, "saved"),
        ("A", "B", 60, "fetched"),
        ("B", "A", 60, "fetched"),
    ]
    b_to_b = "0.0,2.0>0.0,2.0"
    assert fetch(failing_call=b_to_b) == (
        [*resolved, ("B", "B", None, None)],
        {"0.0,1.0>0.0,2.0", "0.0,2.0>0.0,1.0", b_to_b},
    )
    assert fetch(failing_call=None) == (
        [*resolved, ("B", "B", 60, "fetched")],
        {b_to_b},
    )


def test_rate_limited_response_is_retried_and_never_stored(spark, tmp_path):
    pairs = all_zone_pairs(make_df(spark, CENTROID_SCHEMA, [("A", 1, 0)]))
    saved_responses = make_df(spark, RESPONSE_SCHEMA, [])
    policy = CallPolicy(first_pause_seconds=0)
    # Synthetic routing API responses.
    rate_limited = json.dumps({"rows": [], "status": "OVER_QUERY_LIMIT"})
    no_route = json.dumps(
        {"rows": [{"elements": [{"status": "ZERO_RESULTS"}]}], "status": "OK"}
    )

    def fetch(store_name, *responses):
        pending = list(responses)
        travel_times = fill_missing_travel_times(
            pairs,
            saved_responses,
            lambda *_: pending.pop(0),
            str(tmp_path / store_name),
            policy,
        )
        return collect_sorted_rows(travel_times, "travel_minutes", "source")

    assert fetch("busy", rate_limited, "<html>", rate_limited) == [(None, None)]
    assert fetch("busy", rate_limited, response("4 mins")) == [(4, "fetched")]
    assert (
        fetch("island", no_route)
        == fetch("island", response("4 mins"))
        == [(None, "fetched")]
    )


@pytest.mark.parametrize(("merge", "winner"), [("upsert", 3), ("insert_new", 2)])
def test_out_of_order_updates_are_applied(spark, tmp_path, merge, winner):
    feed = updates(
        spark,
        update(0, "c", fare=None),
        update(1, "b"),
        update(2, "c"),
        update(3, "c"),
        update(4, "d"),
    )
    feed = feed.union(updates(spark, update(-1, "e")))
    store = TripStore(spark, str(tmp_path))
    store.initialize(make_raw_trips(spark, make_trip("a")))
    store.follow(feed.filter("update_id IN (1, 3)"), getattr(store, merge), batches=1)
    store.follow(feed, getattr(store, merge), batches=1)
    assert dict(collect_sorted_rows(store.read(), "unique_key", "update_id")) == {
        "a": None,
        "b": 1,
        "c": winner,
        "d": 4,
        "e": -1,
    }
    assert collect_sorted_rows(store.quarantine.read(), "update_id") == [(0,)]


@pytest.mark.parametrize(
    ("period", "folder"), [("day", "2023-02-15"), ("month", "2023-02-01")]
)
def test_single_day_correction_prunes_unaffected_partitions(
    spark, tmp_path, period, folder
):
    starts = {str(month): at(f"2023-0{month}-15 10:00") for month in (1, 2, 3)}
    store = TripStore(spark, str(tmp_path / "store"), period)
    store.initialize(
        make_raw_trips(
            spark,
            *(
                make_trip(key, trip_start_timestamp=start)
                for key, start in starts.items()
            ),
        )
    )
    totals = DailyZoneTotals(store, make_two_zones(spark), str(tmp_path / "totals"))
    totals.refresh()
    # Corrupt the other partitions so that reading any of them fails the test.
    other_files = [
        file
        for file in (tmp_path / "store/trips").rglob("*.parquet")
        if folder not in file.parent.name
    ]
    for file in other_files:
        file.write_text("not Parquet")

    store.upsert(
        updates(spark, update(1, "2", trip_start_timestamp=starts["2"], trip_total=4.0))
    )
    totals.refresh()
    assert len(other_files) == 2 and [
        row[1] for row in collect_sorted_rows(totals.read(), "start_date", "total_paid")
    ] == [10, 4, 10]
    assert re.search(
        rf"PartitionFilters: \[[^]]*{folder}",
        get_physical_plan(store.read([starts["2"].date()])),
    )
    with pytest.raises(ValueError, match=f"folder per {period}"):
        TripStore(
            spark, str(tmp_path / "store"), "day" if period == "month" else "month"
        )


def test_deduplication_without_ingest_seq_keeps_earliest_then_lowest_record(
    spark, tmp_path
):
    early, late = START, START + DAY
    duplicates = [
        make_trip(trip_start_timestamp=late, taxi_id="a"),
        make_trip(trip_start_timestamp=early, company="b"),
    ]
    duplicates += [make_trip(trip_start_timestamp=early, company=' "B",\n')] * 2
    source = (
        make_raw_trips(spark, *duplicates)
        .drop("ingest_seq")
        .withColumn("tolls, all", lit(2))
    )
    prepared = end_to_end.extract_and_prepare(
        source, make_two_zones(spark), START, END, str(tmp_path)
    )
    assert collect_sorted_rows(prepared.trips, "company", "tolls, all") == [
        (' "B",\n', 2)
    ]
    assert (tmp_path / "prepared/start_year=2022/start_month=1").is_dir()


def test_window_advance_matches_full_rebuild_and_rewrites_only_changed_months(
    spark, tmp_path
):
    def make_record(key, month, **overrides):
        return make_trip(key, trip_start_timestamp=at(f"2023-0{month}-09"), **overrides)

    outside_zones = {"pickup_longitude": 9.0}
    records = [
        make_record("expires", 1, **outside_zones),
        make_record("expires", 2),
        make_record("replaced", 5, **outside_zones),
    ]
    records += [
        make_record("replaced", 3),
        make_record("stays", 4),
        make_record("stays", 5),
        make_record("new", 5),
    ]
    window = TripWindow(
        make_raw_trips(spark, *records), make_two_zones(spark), str(tmp_path)
    )
    assert window.read().isEmpty()
    window.advance(date(2023, 1, 1), date(2023, 5, 1))
    # Simulate a partially written step.
    step_dir = tmp_path / "000001_2023-02-01_2023-06-01"
    spark.range(1).write.parquet(str(step_dir / "month=2023-04-01"))
    assert collect_sorted_rows(window.read(), "ingest_seq") == [(4,), (5,)]

    for _ in range(2):
        window.advance(date(2023, 2, 1), date(2023, 6, 1))
    assert collect_sorted_rows(window.read(), "ingest_seq") == [(2,), (5,), (7,)]
    assert sorted(
        partition_dir.name[-5:-3] for partition_dir in step_dir.glob("month=*")
    ) == ["02", "03", "05"]
    assert [partition_dir[-5:-3] for partition_dir in window.retired_folders()] == [
        "01",
        "02",
        "03",
    ]
    with pytest.raises(ValueError, match="only forward"):
        window.advance(date(2023, 1, 1), date(2023, 6, 1))
