from cabcompass.plans.reports import (
    compute_pickup_wait_times,
    compute_weekly_profile,
    compare_year_over_year,
)
from tests.builders import PICKUP_SCHEMA, at, make_df, collect_sorted_rows


def test_wait_times_order_trips_by_start_end_and_key(spark):
    schema = """
        unique_key string, index_right bigint, taxi_id string, name string,
        trip_start_timestamp string, trip_end_timestamp string
    """
    trips = [
        ("a", None, "09:00", "09:30"),
        ("c", "A", "10:00", "10:00"),
        ("b", "B", "10:00", "10:00"),
        ("d", "A", "10:00", "10:00"),
        ("e", "A", "10:45", "11:00"),
        ("f", "A", "10:45", "11:00"),
        ("g", "A", "13:00", "13:15"),
        ("h", "A", "15:30", "15:45"),
        ("i", "A", "16:00", "late"),
    ]
    rows = [
        (key, 0, "taxi", name, *(f"2023-01-01 {time}:00" for time in times))
        for key, name, *times in trips
    ]
    assert collect_sorted_rows(
        compute_pickup_wait_times(make_df(spark, schema, rows))
    ) == [
        ("A", 10, 3, 15.0, 0.0),
        ("A", 13, 1, 120.0, 120.0),
        ("B", 10, 1, 30.0, 30.0),
    ]


def test_weekly_profile_zero_fills_hours_for_partial_week(spark):
    pickups = make_df(
        spark, PICKUP_SCHEMA, [("A", at("2023-01-02 08:30"), 10.0, 60.0)] * 2
    )
    profile = collect_sorted_rows(compute_weekly_profile(pickups))
    assert len(profile) == 168 and [row for row in profile if row[3:] != (0, 0, 0)] == [
        ("A", 2, 8, 2, 2.0, 20.0)
    ]


def test_year_over_year_compares_only_same_month_of_prior_year(spark):
    starts = ["2020-03-05", "2022-03-05", "2022-04-05", "2023-03-05", "2023-03-06"]
    comparison = compare_year_over_year(
        make_df(
            spark, PICKUP_SCHEMA, [("A", at(start), 10.0, 60.0) for start in starts]
        )
    )
    actual = collect_sorted_rows(
        comparison, "start_month", "prior_trips", "trips_ratio"
    )
    assert [row[1:] for row in actual] == [(0, None), (0, None), (0, None), (1, 2.0)]
