import random
from collections import Counter
from datetime import timedelta

import pytest

from cabcompass.operators import scoring
from cabcompass.operators.cohorts import (
    LEGACY_SCORING,
    ScoringConfig,
    CohortWeights,
    label_cohorts,
)
from cabcompass.operators.dispatch import assign_requests_to_zones
from cabcompass.operators.history import ZoneHistory
from cabcompass.plans import steps
from cabcompass.plans.evaluation import store_potential_lookup
from cabcompass.plans.recommend import build_recommender, recommend, store_cohort_tables
from cabcompass.sources.tables import read_table, create_scratch_database
from tests.builders import (
    PICKUP_SCHEMA,
    RESPONSE_SCHEMA,
    at,
    make_df,
    get_physical_plan,
    response,
    collect_sorted_rows,
)

WEDNESDAY = at("2023-11-08 14:30")
EARLIER_WEDNESDAY = at("2022-11-09 03:00")
REQUEST_SCHEMA = "request_id bigint, origin string, as_of timestamp_ntz"
BLEND_STEPS = ["weighted_paid_rates", "paid_shares_by_cohort", "stacked_ride_rates"]
BLEND_STEPS += ["paid_blend", "ride_blend", "product_of_blends"]


def get_cohort_members(spark, cohort, as_of, start_times, options=ScoringConfig()):
    trips = make_df(
        spark, PICKUP_SCHEMA, [(start, at(start), 1.0, 1.0) for start in start_times]
    )
    return [
        name
        for label, name in collect_sorted_rows(
            label_cohorts(trips, as_of, options), "cohort", "name"
        )
        if label == cohort
    ]


def prepared(spark, rows):
    return make_df(spark, PICKUP_SCHEMA, rows).selectExpr(
        "*",
        "trip_start_timestamp AS trip_end_timestamp",
        "length(name) / 10d AS pickup_longitude",
        "0d AS pickup_latitude",
    )


def make_route_responses(spark, origins, durations):
    routes = [
        (origin, zone, response(duration))
        for origin in origins
        for zone, duration in durations.items()
    ]
    return make_df(
        spark, RESPONSE_SCHEMA, [(i, *route) for i, route in enumerate(routes)]
    )


def test_recent_cohort_ends_at_as_of_except_in_legacy_mode(spark):
    start_times = [
        "2023-08-30 14:15",
        "2023-08-30 14:30",
        "2023-11-07 15:00",
        "2023-11-08 14:30",
        "2023-11-08 14:45",
    ]
    assert get_cohort_members(spark, "recent", WEDNESDAY, start_times) == [
        start_times[1],
        start_times[3],
    ]
    assert get_cohort_members(
        spark, "recent", WEDNESDAY, start_times, LEGACY_SCORING
    ) == [start_times[1], start_times[3], start_times[4]]
    assert get_cohort_members(
        spark, "recent", WEDNESDAY, start_times, ScoringConfig(lookback_weeks=4)
    ) == [start_times[3]]


def test_legacy_weekday_cohort_is_two_days_early_and_empty_on_mondays(spark):
    start_times = ["2022-11-05", "2022-11-07", "2022-11-09", "2022-12-07", "2023-11-01"]
    assert get_cohort_members(spark, "weekday", WEDNESDAY, start_times) == [
        "2022-11-09"
    ]
    assert get_cohort_members(
        spark, "weekday", WEDNESDAY, start_times, LEGACY_SCORING
    ) == ["2022-11-07"]
    assert get_cohort_members(spark, "weekday", at("2023-11-06"), start_times) == [
        "2022-11-07"
    ]
    assert (
        get_cohort_members(
            spark, "weekday", at("2023-11-06"), start_times, LEGACY_SCORING
        )
        == []
    )


def test_leap_day_cohort_matches_only_leap_years(spark):
    assert get_cohort_members(
        spark, "date", at("2024-02-29"), ["2020-02-29", "2023-02-28", "2024-02-29"]
    ) == ["2020-02-29"]


@pytest.mark.parametrize(
    "options",
    [
        {"lookback_weeks": 0},
        {"weights": (1, 2)},
        {"weekday_mode": "x"},
        {"duration_mode": "x"},
    ],
)
def test_scoring_config_rejects_invalid_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        ScoringConfig(**options)


def test_rates_are_ratios_of_sums(spark):
    trips = make_df(
        spark,
        PICKUP_SCHEMA,
        [("A", WEDNESDAY, 10.0, 600.0), ("A", WEDNESDAY, 50.0, 1200.0)] * 100,
    )
    assert collect_sorted_rows(scoring.paid_per_minute(trips)) == [("A", 2.0)]
    assert collect_sorted_rows(scoring.rides_per_minute(trips)) == [
        ("A", pytest.approx(1 / 15))
    ]


def test_ride_total_is_null_for_zone_with_only_zero_duration_trips(spark):
    trips = make_df(spark, PICKUP_SCHEMA, [("A", EARLIER_WEDNESDAY, 10.0, 0.0)])
    assert collect_sorted_rows(scoring.paid_per_minute(trips)) == [("A", None)]
    assert collect_sorted_rows(scoring.zone_potential(trips, WEDNESDAY)) == [
        ("A", 0.0, None, None)
    ]


@pytest.mark.parametrize("stored", [False, True])
def test_ranking_is_identical_with_and_without_stored_tables(spark, stored):
    start_in_two_cohorts = at("2017-11-08 09:00")
    trips = [
        (name, EARLIER_WEDNESDAY, 10.0, 600.0)
        for name in ("B", "A", "Far", "Unrouted", None)
    ]
    trips += [
        ("Both", start_in_two_cohorts, 10.0, 600.0),
        ("Idle", EARLIER_WEDNESDAY, 10.0, 0.0),
    ]
    trips += [("Late", at("2024-01-01"), 1.0, 1.0)]
    durations = dict.fromkeys(["A", "B", "Both", "Idle", "Late"], "10 mins") | {
        "Far": "1 hour 10 mins",
        "Unrouted": "",
    }
    database = create_scratch_database(spark) if stored else None
    routes = make_route_responses(spark, ["Home"], durations)
    result = recommend(
        prepared(spark, trips), routes, "Home", WEDNESDAY, database=database
    )
    assert collect_sorted_rows(result.ranking, "rank", "name", "final_potential") == [
        (1, "Both", pytest.approx(0.8 * 0.08 * 50)),
        (2, "A", pytest.approx(0.4 * 0.04 * 50)),
        (3, "B", pytest.approx(0.4 * 0.04 * 50)),
        (4, "Far", pytest.approx(0.4 * 0.04 * -10)),
        (5, "Idle", None),
    ]
    assert "Both" in result.message and "$3.20" in result.message
    if stored:
        assert spark.sql(f"SHOW TABLES IN {database}").count() == 1 + 3 + 6


def test_weights_and_horizon_are_configurable_and_unknown_origin_returns_empty_ranking(
    spark,
):
    tables = prepared(
        spark, [("A", EARLIER_WEDNESDAY, 10.0, 600.0)]
    ), make_route_responses(spark, ["A"], {"A": "10 mins"})
    options = ScoringConfig(weights=CohortWeights(0, 1, 0), horizon_minutes=30)
    assert collect_sorted_rows(
        recommend(*tables, "A", WEDNESDAY, options).ranking, "final_potential"
    ) == [(pytest.approx(2.0),)]
    unknown_origin_result = recommend(*tables, "a", WEDNESDAY)
    assert (
        unknown_origin_result.ranking.isEmpty()
        and unknown_origin_result.message is None
    )


def test_recommend_falls_back_to_router_for_missing_responses(spark):
    trips = prepared(
        spark, [(name, EARLIER_WEDNESDAY, 10.0, 600.0) for name in ("A", "BB")]
    )
    router_responses = {("0.0,0.1", "0.0,0.2"): response("7 mins")}
    saved_responses = make_route_responses(spark, ["A"], {"A": "1 min"})
    result = recommend(
        trips,
        saved_responses,
        "A",
        WEDNESDAY,
        router=lambda *endpoints: router_responses[endpoints],
    )
    assert collect_sorted_rows(result.ranking, "name", "travel_minutes") == [
        ("A", 1),
        ("BB", 7),
    ]


def test_empty_cohort_overwrites_existing_table(spark):
    trips = prepared(spark, [("A", EARLIER_WEDNESDAY, 10.0, 600.0)])
    database = create_scratch_database(spark)
    assert store_cohort_tables(trips, database, WEDNESDAY)["weekday"].count() == 1
    store_cohort_tables(trips, database, at("2023-12-06"))
    assert spark.table(f"{database}.cohort_weekday").isEmpty()


def test_zone_potential_uses_single_scan_with_time_filter_pushdown(spark, tmp_path):
    prepared(spark, [("A", WEDNESDAY, 1.0, 1.0)]).write.parquet(str(tmp_path / "trips"))
    plan = get_physical_plan(
        scoring.zone_potential(spark.read.parquet(str(tmp_path / "trips")), WEDNESDAY)
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "PushedFilters: [Or(" in plan and "pickup_longitude" not in plan


def test_string_timestamps_at_scan_range_boundaries_are_included(spark):
    cohorts_by_start = {
        "2022-10-31 00:01:00-23:59": ["date"],
        "2022-12-01 23:58:00+23:59": ["weekday"],
        "  2022-11-01 00:00:00": ["date"],
        "2023-08-22 14:30:00-10:00": ["recent"],
        "2017-10-31 19:00:00-05:00": ["date", "weekday"],
        "2022-11-01 00:00:00+00:01": [],
        "2022-11-01": [],
    }
    trips = make_df(
        spark,
        "name string, trip_start_timestamp string",
        [(start, start) for start in cohorts_by_start],
    )
    actual = collect_sorted_rows(
        label_cohorts(trips, at("2023-11-01 00:30")), "name", "cohort"
    )
    assert actual == sorted(
        (start, cohort)
        for start, cohorts in cohorts_by_start.items()
        for cohort in cohorts
    )


def test_archive_string_timestamps_are_filtered_in_single_scan(spark, tiny_data_dir):
    archive = read_table(spark, tiny_data_dir, "zoned_trips")
    for result in (
        scoring.rates_by_cohort(archive, WEDNESDAY),
        steps.date_cohort(spark, tiny_data_dir),
    ):
        plan = get_physical_plan(result)
        assert (
            plan.count("FileScan") == 1
            and "Or(GreaterThanOrEqual(trip_start_timestamp,2023-08-" in plan
        )


@pytest.mark.parametrize("step", BLEND_STEPS)
def test_blend_step_scans_trips_once(spark, tiny_data_dir, monkeypatch, step):
    plans, original_checkpoint = [], steps.checkpoint
    monkeypatch.setattr(
        steps,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(getattr(steps, step)(spark, tiny_data_dir)))
    assert "".join(plans).count("FileScan") == 1


def test_all_time_rates_and_published_archive_keep_rows_with_invalid_timestamps(
    spark, tmp_path
):
    schema = "name string, trip_start_timestamp string, trip_total double, trip_seconds double, geometry binary"
    rows = [
        ("A", "2023-01-01 00:00:00", 10.0, 60.0, b"1"),
        ("A", "unknown", 50.0, 180.0, b"2"),
    ]
    make_df(spark, schema, rows).write.parquet(str(tmp_path / "zoned_trips.parquet"))
    assert collect_sorted_rows(steps.paid_rates(spark, str(tmp_path))) == [("A", 15.0)]
    assert collect_sorted_rows(steps.ride_rates(spark, str(tmp_path))) == [("A", 0.5)]
    assert collect_sorted_rows(steps.published_archive(spark, str(tmp_path))) == rows


def test_trip_not_aligned_to_quarter_hour_adds_one_scoring_timestamp(spark):
    base_time = at("2023-03-01 10:00")
    start_times = [base_time + timedelta(minutes=15 * i) for i in range(8)] + [
        base_time + timedelta(seconds=7)
    ]
    history = ZoneHistory(
        make_df(spark, PICKUP_SCHEMA, [("A", start, 1.0, 1.0) for start in start_times])
    )
    requests = make_df(
        spark,
        "as_of timestamp_ntz",
        [(base_time + timedelta(seconds=second),) for second in range(7200)],
    )
    assert history.scoring_moments(requests).select("_moment").distinct().count() == 9


def brute_force_potential(trips, zone, as_of, weeks):
    def is_same_month_in_earlier_year(start):
        return start.year < as_of.year and start.month == as_of.month

    cohorts = [
        (
            0.2,
            lambda start: as_of - timedelta(weeks=weeks) <= start <= as_of
            and start.hour == as_of.hour,
        ),
        (
            0.4,
            lambda start: is_same_month_in_earlier_year(start)
            and start.weekday() == as_of.weekday(),
        ),
        (
            0.4,
            lambda start: is_same_month_in_earlier_year(start)
            and start.day == as_of.day,
        ),
    ]
    paid_rate = ride_rate = 0
    for weight, is_member in cohorts:
        cohort_trips = [
            (total, seconds)
            for name, start, total, seconds in trips
            if name == zone and is_member(start)
        ]
        if minutes := sum(seconds for _, seconds in cohort_trips) / 60:
            paid_rate += weight * sum(total for total, _ in cohort_trips) / minutes
            ride_rate += weight * len(cohort_trips) / minutes
    return paid_rate * ride_rate if ride_rate else None


@pytest.mark.parametrize(
    "tick", [timedelta(minutes=15), timedelta(seconds=900, microseconds=1)]
)
def test_each_request_is_scored_at_its_as_of_time(spark, tick):
    rng = random.Random(5)

    def random_timestamp():
        day = at(f"{rng.choice([2021, 2022, 2023])}-03-01 08:00") + timedelta(
            days=rng.randrange(16)
        )
        return day + tick * rng.randrange(8)

    trips = [
        (
            rng.choice("ABC"),
            random_timestamp(),
            rng.uniform(-5, 50),
            rng.choice([0.0, 300.0, 900.0]),
        )
        for _ in range(400)
    ]
    requests = [
        (
            request_id,
            "A",
            random_timestamp() + timedelta(seconds=rng.choice([0, 0, 1, 899])),
        )
        for request_id in range(150)
    ]
    travel_minutes = {"A": 1, "B": 20, "C": 65}
    routes = make_route_responses(
        spark, ["A"], {"A": "1 min", "B": "20 mins", "C": "1 hour 5 mins"}
    )
    recommender = build_recommender(
        prepared(spark, trips), routes, ScoringConfig(lookback_weeks=1)
    )
    recommendations = recommender.best_zones(
        make_df(spark, REQUEST_SCHEMA, requests), 3
    ).filter("rank IS NOT NULL")
    expected = [
        (request_id, zone, pytest.approx(potential * (60 - travel_minutes[zone])))
        for request_id, _, as_of in requests
        for zone in "ABC"
        if (potential := brute_force_potential(trips, zone, as_of, weeks=1)) is not None
    ]
    assert (
        collect_sorted_rows(recommendations, "request_id", "name", "final_potential")
        == expected
    )


def test_potential_lookup_overwrites_only_recomputed_dates(spark, tmp_path):
    def make_history(*start_times):
        return ZoneHistory(
            make_df(
                spark,
                PICKUP_SCHEMA,
                [("A", at(start), 10.0, 600.0) for start in start_times],
            )
        )

    first_day = at("2023-05-01").date()
    second_day = at("2023-05-02").date()
    assert (
        store_potential_lookup(
            make_history("2022-05-01", "2022-05-02"),
            first_day,
            second_day,
            str(tmp_path),
        ).count()
        == 48
    )
    assert store_potential_lookup(
        make_history(), second_day, second_day, str(tmp_path)
    ).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).groupBy("date").count()
    ) == [(first_day, 24)]


def test_request_burst_is_distributed_across_zones(spark, as_if_large):
    totals = {"Best": 50.0, "Good": 40.0, "Fair": 30.0, "Poor": 20.0, "Far": 99.0}
    trips = prepared(
        spark,
        [(zone, EARLIER_WEDNESDAY, total, 600.0) for zone, total in totals.items()],
    )
    routes = make_route_responses(
        spark, ["North", "South"], dict.fromkeys(totals, "10 mins") | {"Far": "2 hours"}
    )
    routes = routes.union(
        make_route_responses(spark, ["Island"], {"Poor": "5 mins", "Far": "2 hours"})
    )
    origins = ["North"] * 10 + ["South"] * 7
    burst_requests = [
        (i, origin, WEDNESDAY + timedelta(seconds=i))
        for i, origin in enumerate(origins)
    ]
    hour_later = WEDNESDAY + timedelta(hours=1)
    island_requests = [(i, "Island", hour_later + timedelta(hours=1)) for i in (22, 23)]
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        [
            *burst_requests,
            (20, None, WEDNESDAY),
            (21, "North", hour_later),
            *island_requests,
        ],
    )
    assignments = assign_requests_to_zones(
        requests, build_recommender(trips, routes), timedelta(minutes=15), 3
    )
    zones = [zone for _, zone in collect_sorted_rows(assignments, "request_id", "name")]
    assert Counter(zones[:17]) == {"Best": 6, "Good": 6, "Fair": 5}
    assert zones[:10] == ["Best"] * 6 + ["Good"] * 4
    assert zones[17:] == [None, "Best", "Poor", "Poor"]
