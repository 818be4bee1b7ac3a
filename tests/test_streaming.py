"""Test streaming jobs with late, duplicate and out-of-order rows, and with mid-batch failures."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabcompass.plans.recommend import build_recommender
from cabcompass.streaming.live_tables import LatestRoutes, ZoneHourRates
from cabcompass.streaming.requests import Recommendations, RequestPickups
from cabcompass.streaming.trip_feed import LateDeliveryMonitor, TripPreparation
from tests.builders import (
    PICKUP_SCHEMA,
    RESPONSE_SCHEMA,
    make_arrow_table,
    at,
    make_df,
    response,
    collect_sorted_rows,
    make_two_zones,
    update,
)


def deliver(job, *rows_per_input):
    """Write each non-empty input as a Parquet file in its source directory, then process all available data."""
    source_dirs = [Path(job.folder) / "inbox" / table for table in job.inputs]
    for source_dir, schema, rows in zip(
        source_dirs, job.inputs.values(), rows_per_input, strict=True
    ):
        source_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(schema, rows), source_dir / f"{uuid.uuid4()}.parquet"
            )
    job.catch_up(*map(str, source_dirs), state_partitions=2)


def deliver_and_crash(job, *rows_per_input):
    """Fail the job after it writes its tables but before Spark commits the batch, forcing a replay on restart."""
    original_store = job.store

    def store_and_fail(batch, batch_no):
        original_store(batch, batch_no)
        raise OSError("made-up crash")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(job, *rows_per_input)
    job.store = original_store


def test_hourly_rates_include_late_trips_and_recover_from_crash(spark, tmp_path):
    def make_pickup(start, total):
        return {
            "name": "A",
            "trip_start_timestamp": start,
            "trip_total": total,
            "trip_seconds": 60.0,
        }

    first_batch = [
        make_pickup("2021-03-14 02:00:00", 1.0),
        make_pickup("2023-01-01 00:00:00", 5.0),
        make_pickup("unknown", 9.0),
    ]
    deliver_and_crash(ZoneHourRates(spark, str(tmp_path)), first_batch)
    job = ZoneHourRates(spark, str(tmp_path))
    deliver(job, [make_pickup("2021-03-14 02:59:59", 3.0)])
    assert collect_sorted_rows(job.result()) == [
        ("A", at("2021-03-14 02:00"), 2, 2.0, 1.0),
        ("A", at("2023-01-01"), 1, 5.0, 1.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_updates_are_counted_and_listed_once(spark, tmp_path):
    on_time_update = update(1, arrived_at=at("2023-01-02 10:00"))
    late_update = update(2, arrived_at=at("2023-01-02 10:00:01"), fare=None)
    job = LateDeliveryMonitor(spark, str(tmp_path))
    deliver(job, [on_time_update, update(3, trip_start_timestamp=None)])
    deliver_and_crash(job, [late_update, late_update, on_time_update])
    deliver(job, [late_update])
    assert collect_sorted_rows(job.result()) == [(at("2023-01-01").date(), 2, 1, 86401)]
    assert collect_sorted_rows(job.late_updates.read(), "update_id") == [(2,)]


def test_out_of_order_update_with_lower_id_replaces_trip(spark, tmp_path):
    job = TripPreparation(spark, str(tmp_path), make_two_zones(spark))
    deliver(
        job, [update(5, "a"), update(6, "b"), update(7, "c"), update(1, "c", fare=None)]
    )
    new_zone_update = update(2, "a", pickup_longitude=3.0)
    out_of_zone_update = update(3, "b", pickup_longitude=9.0)
    deliver(
        job,
        [
            new_zone_update,
            out_of_zone_update,
            update(8, "c"),
            update(1, "c", fare=None),
        ],
    )
    assert collect_sorted_rows(job.result(), "unique_key", "update_id", "name") == [
        ("a", 2, "East"),
        ("c", 7, "West"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "update_id") == [(1,)]


def test_failed_or_stale_response_does_not_overwrite_route(spark, tmp_path):
    success = (2, at("2023-01-02"), "A", "B", response("5 mins"))
    job = LatestRoutes(spark, str(tmp_path))
    deliver(job, [success, (4, at("2023-01-01"), "B", "A", "<html>")])
    deliver(
        job,
        [
            success,
            (3, at("2023-01-03"), "A", "B", None),
            (9, at("2023-01-01"), "A", "B", response("1 min")),
        ],
    )
    assert collect_sorted_rows(job.result()) == [
        ("A", "B", 3, 1, 2, at("2023-01-02"), 5),
        ("B", "A", 1, 1, None, None, None),
    ]


def test_requests_join_trips_regardless_of_arrival_order(spark, tmp_path):
    def make_request(request_id, taxi_id):
        return {
            "request_id": request_id,
            "taxi_id": taxi_id,
            "as_of": at("2023-01-01 10:30"),
        }

    def make_trip_start(ingest_seq, taxi_id, time):
        return {
            "ingest_seq": ingest_seq,
            "taxi_id": taxi_id,
            "trip_start_timestamp": at(f"2023-01-01 {time}"),
        }

    job = RequestPickups(spark, str(tmp_path))
    first_trips = [
        make_trip_start(7, "x", "11:30"),
        make_trip_start(8, "y", "11:00"),
        make_trip_start(9, None, "10:45"),
    ]
    deliver_and_crash(job, [make_request(1, "x"), make_request(3, None)], first_trips)
    deliver(
        job,
        [make_request(2, "y"), make_request(3, None)],
        [make_trip_start(5, "x", "11:15"), make_trip_start(4, "x", "10:30")],
    )
    outcomes = collect_sorted_rows(
        job.result(), "request_id", "ingest_seq", "wait_seconds"
    )
    assert outcomes == [(1, 5, 2700), (2, 8, 1800), (3, None, None)]


def test_retried_requests_are_deduplicated(spark, tmp_path):
    trips = make_df(spark, PICKUP_SCHEMA, [("A", at("2023-01-01 10:00"), 10.0, 600.0)])
    recommender = build_recommender(
        trips, make_df(spark, RESPONSE_SCHEMA, [(1, "A", "A", response("10 mins"))])
    )
    as_of = at("2023-01-02 10:30")
    requests = [
        {"request_id": i, "origin": origin, "as_of": as_of}
        for i, origin in enumerate(["A", "a"])
    ]
    job = Recommendations(spark, str(tmp_path), recommender)
    deliver(job, requests)
    deliver(job, requests)
    assert collect_sorted_rows(job.result()) == [
        (0, 1, "A", 10, pytest.approx(0.2 * 0.02 * 50))
    ]
    assert collect_sorted_rows(job.unanswered.read(), "request_id", "origin") == [
        (1, "a")
    ]
