"""Check that joins split a hot key holding a third of all rows across tasks when broadcasts are disabled."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sqrt, when

from cabcompass.operators.cleaning import get_complete_records, get_rejected_records
from cabcompass.operators.dedup import compare_duplicates
from cabcompass.operators.geocoding import reverse_geocode
from cabcompass.operators.spatial import join_point_in_polygon
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS
from cabcompass.session import temporary_settings
from tests.builders import (
    make_df,
    get_physical_plan,
    make_raw_trips,
    make_trip,
    make_two_zones,
)

NUM_ROWS = 30_000
NUM_HOT_KEY_ROWS = NUM_ROWS // 3


@pytest.fixture
def records(spark, as_if_large, tmp_path):
    """Yield trips skewed on one trip key and pickup point, with AQE partition size thresholds scaled down to match."""
    ingest_seq = col("ingest_seq")
    is_hot = ingest_seq % 3 == 0
    skewed_trips = (
        make_raw_trips(spark, make_trip())
        .withColumn(
            "ingest_seq", explode(sequence(lit(1).cast("bigint"), lit(NUM_ROWS)))
        )
        .withColumn(
            "unique_key", when(is_hot, "hot").otherwise(ingest_seq.cast("string"))
        )
        .withColumn(
            "pickup_latitude", when(is_hot, 1.0).otherwise(ingest_seq * 3.9 / NUM_ROWS)
        )
        .withColumn("trip_miles", sqrt(ingest_seq))
    )
    skewed_trips.repartition(8).write.parquet(str(tmp_path / "records"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_settings):
        yield spark.read.parquet(str(tmp_path / "records"))


def run_with_split_partitions(df):
    rows = df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(df)
    return rows


def test_zone_join_splits_skewed_pickup_location(spark, records):
    joined = join_point_in_polygon(
        records.select("ingest_seq", "trip_miles", *PICKUP_COORDINATE_COLUMNS),
        make_two_zones(spark),
        *PICKUP_COORDINATE_COLUMNS,
    )
    assert len(run_with_split_partitions(joined)) == NUM_ROWS


def test_reverse_geocode_splits_skewed_pickup_location(spark, records):
    places = make_df(
        spark,
        "place_id bigint, address string, longitude double, latitude double",
        [(1, "Stand", 1, 1)],
    )
    geocoded = reverse_geocode(
        records.select("ingest_seq", "trip_miles", *PICKUP_COORDINATE_COLUMNS),
        places,
        *PICKUP_COORDINATE_COLUMNS,
        0.001,
    )
    assert (
        sum(row.address == "Stand" for row in run_with_split_partitions(geocoded))
        == NUM_HOT_KEY_ROWS
    )


def test_get_rejected_records_splits_hot_key(spark, records):
    rejected = run_with_split_partitions(
        get_rejected_records(records, make_two_zones(spark))
    )
    assert [(row.reason, row.first_seq) for row in rejected] == [("duplicate", 3)] * (
        NUM_HOT_KEY_ROWS - 1
    )


def test_compare_duplicates_splits_hot_key_without_aqe_skew_join(spark, records):
    with temporary_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        comparison = compare_duplicates(
            get_complete_records(records), "unique_key", "ingest_seq"
        )
        assert comparison.collect() == [
            ("hot", NUM_HOT_KEY_ROWS, NUM_HOT_KEY_ROWS, 3, NUM_ROWS, "trip_miles")
        ]
    assert re.search(
        r"SortMergeJoin \[unique_key#\d+, _share#", get_physical_plan(comparison)
    )
