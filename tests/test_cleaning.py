import math

import pytest
from pyspark.sql.functions import col, desc, floor
from cabcompass.operators import dedup
from cabcompass.operators.cleaning import clean_trips, get_complete_records
from cabcompass.plans.quality import (
    check_plausibility,
    dedup_random,
    get_trip_duplicates,
)
from cabcompass.sources.tables import read_table
from tests.builders import (
    NAN,
    get_physical_plan,
    make_raw_trips,
    collect_sorted_rows,
    make_trip,
)


@pytest.fixture
def records(spark):
    return make_raw_trips(
        spark,
        make_trip("a", trip_total=None),
        make_trip("a", company=" "),
        make_trip("a", pickup_census_tract=1.0),
        make_trip("A", pickup_longitude=3.0),
        make_trip("b", dropoff_location="", pickup_latitude=None),
        make_trip("c", pickup_latitude=NAN),
        make_trip("d", pickup_longitude=9.0),
        make_trip("d"),
        make_trip(None),
    )


def test_keeps_first_complete_record_regardless_of_partitioning(records):
    cleaned = clean_trips(records.orderBy(desc("ingest_seq")).repartition(5))
    assert collect_sorted_rows(cleaned, "unique_key", "ingest_seq") == [
        ("A", 4),
        ("a", 2),
        ("d", 7),
    ]
    assert collect_sorted_rows(clean_trips(cleaned)) == collect_sorted_rows(cleaned)


def test_partial_dedup_runs_before_shuffle(spark, tiny_data_dir):
    plan = get_physical_plan(
        clean_trips(read_table(spark, tiny_data_dir, "taxi_trips"))
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_duplicates_are_compared_by_value(spark, as_if_large):
    equal_trips = [make_trip(tips=0.0), make_trip(tips=-0.0)]
    conflicting_trips = [make_trip("b"), make_trip("b", tips=2.0, company="cabs")]
    records = make_raw_trips(spark, *equal_trips, *conflicting_trips, make_trip("c"))
    comparison = dedup.compare_duplicates(
        get_complete_records(records), "unique_key", "ingest_seq"
    )
    assert collect_sorted_rows(comparison) == [
        ("a", 2, 1, 1, 2, ""),
        ("b", 2, 2, 3, 4, "company,tips"),
    ]


def test_looks_up_trip_duplicates_by_default_or_given_key(records):
    assert collect_sorted_rows(
        get_trip_duplicates(records), "unique_key", "ingest_seq", "copy_no"
    ) == [("a", 2, 1), ("a", 3, 2)]
    assert collect_sorted_rows(
        get_trip_duplicates(records, "d"), "ingest_seq", "copy_no"
    ) == [(7, 1), (8, 2)]
    assert get_trip_duplicates(records.limit(1)).isEmpty()


def test_random_dedup_is_unbiased_and_deterministic_per_seed(spark):
    num_keys = 4000
    pairs = spark.range(2 * num_keys).withColumn("key", floor(col("id") / 2))

    def get_selected_ids(df, seed):
        return [
            row_id
            for (row_id,) in collect_sorted_rows(
                dedup.dedup_random(df, ["key"], "id", seed), "id"
            )
        ]

    selected_ids = get_selected_ids(pairs.coalesce(1), 42)
    assert len(selected_ids) == num_keys and abs(
        sum(row_id % 2 for row_id in selected_ids) - num_keys / 2
    ) < 2 * math.sqrt(num_keys)
    assert (
        selected_ids
        == get_selected_ids(pairs.repartition(7), 42)
        != get_selected_ids(pairs, 43)
    )


def test_random_dedup_returns_unmodified_complete_records(spark, data_dir):
    complete = get_complete_records(read_table(spark, data_dir, "taxi_trips"))
    deduplicated = dedup_random(spark, data_dir)
    assert deduplicated.drop("copies").exceptAll(complete).isEmpty()
    assert collect_sorted_rows(
        deduplicated, "unique_key", "copies"
    ) == collect_sorted_rows(complete.groupBy("unique_key").count())


def test_implausible_records_are_quarantined_with_failed_rules(spark, tmp_path):
    records = make_raw_trips(
        spark,
        make_trip(),
        make_trip(company="", trip_seconds=0.0, trip_total=-1.0),
        make_trip(company=None, pickup_latitude=0.0, pickup_longitude=0.0),
        make_trip(trip_total=NAN, pickup_latitude=NAN, pickup_longitude=500.0),
    )
    report = check_plausibility(records, str(tmp_path))
    assert collect_sorted_rows(report) == [
        (None, 2, 1, 1, 0, 1, 1, 2),
        ("Cabs", 2, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "ingest_seq", "broken_rules"
    ) == [
        (2, ["no_duration", "negative_total", "wrong_sum"]),
        (3, ["bad_pickup"]),
    ]
