"""Exact and approximate data profiling of the trip tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    year,
)

from cabcompass.operators import profile
from cabcompass.operators.cleaning import (
    POSITION_CHECKS,
    get_complete_records,
    drop_missing,
)
from cabcompass.operators.trips import zone_pickups
from cabcompass.schemas import (
    AREA_COLUMNS,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
)
from cabcompass.scratch import create_scratch_dir
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table

CATEGORY_COLUMNS = ("unique_key", "taxi_id", "company", "payment_type")
BUSY_POINT_SHARE = 0.005


def store_taxi_sketches(pickups: DataFrame, output_path: str) -> DataFrame:
    """Write the trip count and a bounded-size HyperLogLog sketch of taxi IDs for each zone and month."""
    by_zone_month = pickups.groupBy(
        "name",
        year(START_TIME_COLUMN).alias("year"),
        month(START_TIME_COLUMN).alias("month"),
    )
    sketches = by_zone_month.agg(
        count("*").alias("trips"),
        profile.distinct_sketch(col("taxi_id")).alias("taxis"),
    )
    return sink_parquet(sketches, output_path)


def estimate_active_taxis(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into monthly, yearly and all-time trip counts and distinct taxi estimates per zone."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("name", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("taxis")).alias("taxis_estimate"),
        )
    )


def _load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw trips."""
    return profile.shape(_load_raw_trips(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each raw column."""
    return profile.column_summary(_load_raw_trips(spark, data_dir))


def profile_archive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each archive column."""
    return profile.column_summary(read_table(spark, data_dir, "zoned_trips"))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column."""
    return profile.missing_counts(_load_raw_trips(spark, data_dir))


def profile_missing_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values before cleaning and after each of the four cleaning steps."""
    raw_trips = _load_raw_trips(spark, data_dir)
    all_columns = raw_trips.columns
    retained_columns = raw_trips.drop(*AREA_COLUMNS).columns
    steps = [
        ([], all_columns),
        *(([column], all_columns) for column in POSITION_CHECKS),
        ([], retained_columns),
        (retained_columns, retained_columns),
    ]
    return profile.missing_by_step(raw_trips, steps)


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric trip column."""
    return profile.describe(_load_raw_trips(spark, data_dir).drop("ingest_seq"))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count for each column of the complete records."""
    return profile.distinct_counts(
        get_complete_records(_load_raw_trips(spark, data_dir)).drop("ingest_seq")
    )


def trip_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per trip key, most frequent first."""
    return profile.value_counts(_load_raw_trips(spark, data_dir), "unique_key")


def trip_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranked frequency tables of trip keys, taxis, companies and payment types."""
    return profile.ranked_value_counts(
        get_complete_records(_load_raw_trips(spark, data_dir)), CATEGORY_COLUMNS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every numeric trip column."""
    trips = _load_raw_trips(spark, data_dir).drop("ingest_seq")
    return profile.approx_quantiles(
        trips, profile.numeric_columns(trips), {**profile.QUARTILES, "q99": 0.99}
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count for each raw trip column."""
    return profile.approx_distinct_counts(
        _load_raw_trips(spark, data_dir).drop("ingest_seq")
    )


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active taxis in each zone per month, per year and overall."""
    pickups = zone_pickups(read_table(spark, data_dir, "zoned_trips"))
    return estimate_active_taxis(
        store_taxi_sketches(pickups, create_scratch_dir(spark, "sketches"))
    )


def approx_busiest_pickup_points(
    spark: SparkSession, data_dir: str, min_share: float = BUSY_POINT_SHARE
) -> DataFrame:
    """Find the exact coordinates that account for a large share of all pickups (heavy hitters)."""
    trips_with_coordinates = drop_missing(
        _load_raw_trips(spark, data_dir), PICKUP_COORDINATE_COLUMNS
    )
    return profile.frequent_values(
        trips_with_coordinates, PICKUP_COORDINATE_COLUMNS, min_share
    ).withColumnRenamed("frequency", "trips_estimate")
