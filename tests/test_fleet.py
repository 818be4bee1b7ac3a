"""Recommendation uptake tests. All requests and trips are synthetic."""

import pytest

from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.timeline import next_within
from cabcompass.plans import fleet
from cabcompass.plans.recommend import build_recommender
from tests.builders import (
    PICKUP_SCHEMA,
    RESPONSE_SCHEMA,
    at,
    make_df,
    make_raw_trips,
    response,
    collect_sorted_rows,
    make_trip,
    make_two_zones,
)

REQUEST_SCHEMA = "request_id bigint, taxi_id string, origin string, as_of timestamp_ntz"


@pytest.fixture(scope="module")
def uptake_of(spark):
    """Return a function that computes uptake rows for 2023-01-01, when taxis in West are advised to stay there."""
    pickups = make_df(
        spark, PICKUP_SCHEMA, [("West", at("2022-01-01 10:00"), 10.0, 600.0)]
    )
    recommender = build_recommender(
        pickups,
        make_df(spark, RESPONSE_SCHEMA, [(1, "West", "West", response("10 mins"))]),
    )

    def build_report(requests, records):
        trips = clean_trips(make_raw_trips(spark, *records))
        return collect_sorted_rows(
            fleet.compute_uptake(
                make_df(spark, REQUEST_SCHEMA, requests),
                recommender,
                trips,
                make_two_zones(spark),
            )
        )

    return build_report


def asked(request_id, taxi_id, time_of_day, origin="West"):
    return request_id, taxi_id, origin, at(f"2023-01-01 {time_of_day}")


def fare(key, taxi_id, time_of_day, total=10.0, **overrides):
    return make_trip(
        key,
        taxi_id=taxi_id,
        trip_start_timestamp=at(f"2023-01-01 {time_of_day}"),
        trip_total=total,
        **overrides,
    )


def test_trips_outside_request_windows_are_pruned_before_lookup(uptake_of, monkeypatch):
    candidate_trips = []

    def next_within_spy(probes, facts, *args):
        candidate_trips.extend(
            collect_sorted_rows(facts, "taxi_id", "trip_start_timestamp")
        )
        return next_within(probes, facts, *args)

    monkeypatch.setattr(fleet, "next_within", next_within_spy)
    records = [
        fare(f"{taxi_id}{hour}", taxi_id, f"{hour:02d}:00")
        for taxi_id in "ab"
        for hour in range(24)
    ]
    assert uptake_of([asked(1, "a", "10:30"), asked(2, "a", "10:40")], records) == [
        ("followed", 2, 2, 25, 10, 10)
    ]
    assert candidate_trips == [("a", at("2023-01-01 11:00"))]


def test_uptake_respects_one_hour_window_with_duplicate_and_missing_ids(
    uptake_of, as_if_large
):
    requests = [
        asked(1, "a", "10:00"),
        asked(1, "a", "10:00"),
        asked(2, "b", "10:30"),
        asked(3, "b", "11:50"),
    ]
    requests += [
        asked(4, None, "10:00"),
        asked(5, "", "10:00"),
        asked(6, "a", "10:45", origin=None),
    ]
    records = [
        fare("as asked", "a", "10:00", 1.0),
        fare("on the hour", "a", "11:00", 2.0),
        fare("tied", "a", "11:00", 4.0, pickup_longitude=3.0),
        fare("too late", "a", "11:00:00.000001", 8.0),
        fare("repeated", "c", "03:00"),
        fare("repeated", "a", "10:50"),
        fare("in the east", "b", "11:30", 16.0, pickup_longitude=3.0),
        fare("between two requests", "b", "11:40"),
        fare("no taxi", None, "10:10"),
        fare("empty taxi", "", "10:10"),
        fare(None, "a", "10:50"),
    ]
    assert uptake_of(requests, records) == [
        ("elsewhere", 1, 1, 60, 16, 16),
        ("followed", 1, 1, 60, 2, 6),
        ("no_advice", 1, 1, 15, 2, 14),
        ("no_fare", 3, 0, None, None, 0),
    ]


def test_uptake_handles_empty_requests_or_trips(uptake_of):
    assert uptake_of([], [fare("a", "a", "10:10")]) == []
    assert uptake_of([asked(1, "a", "10:00")], []) == [("no_fare", 1, 0, None, None, 0)]
