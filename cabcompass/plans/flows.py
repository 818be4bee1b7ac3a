"""Origin-destination flows between zones, and Markov chain analysis of consecutive fares."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from cabcompass.functions.rates import trip_aggregates
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.graph import weighted_pagerank
from cabcompass.operators.quantiles import exact_quantiles, value_distribution
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.operators.travel import PAIR_KEYS, travel_times
from cabcompass.schemas import DROPOFF_COORDINATE_COLUMNS, PICKUP_COORDINATE_COLUMNS
from cabcompass.scratch import checkpoint
from cabcompass.sources.tables import read_table

# PageRank damping factor: the probability that a taxi's next pickup is in its last dropoff zone.
FOLLOW_PROBABILITY = 0.85
FARES_AHEAD = 5


def with_endpoint_zones(
    trips: DataFrame,
    zones: DataFrame,
    zone_column: str,
    keep_unzoned_dropoffs: bool = False,
) -> DataFrame:
    """Return one row per trip, pickup zone (`source`) and dropoff zone (`target`), identified by `zone_column`."""
    zone_index = ZoneIndex(zones.select(zone_column, "geometry"))
    with_pickup_zone = zone_index.join(
        trips, *PICKUP_COORDINATE_COLUMNS
    ).withColumnRenamed(zone_column, "source")
    join_type = "left" if keep_unzoned_dropoffs else "inner"
    return zone_index.join(
        with_pickup_zone, *DROPOFF_COORDINATE_COLUMNS, join_type
    ).withColumnRenamed(zone_column, "target")


def compute_flow_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per zone pair, with each pair's share of its pickup zone's trips."""
    flows = (
        with_endpoint_zones(trips, zones, "cartodb_id", keep_unzoned_dropoffs=True)
        .groupBy(
            col("source").alias("pickup_zone_id"),
            col("target").alias("dropoff_zone_id"),
        )
        .agg(count("*").alias("trips"), F.sum("trip_total").alias("total_paid"))
    )
    return flows.withColumn(
        "share",
        col("trips") / F.sum("trips").over(Window.partitionBy("pickup_zone_id")),
    )


def aggregate_zone_transitions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and duration per zone pair.

    Each trip is counted once, using the lowest zone ID where zones overlap.
    """
    deduplicated_trips = (
        with_endpoint_zones(trips, zones, "cartodb_id")
        .groupBy("unique_key", "trip_total", "trip_seconds")
        .agg(F.min("source").alias("source"), F.min("target").alias("target"))
    )
    return checkpoint(
        deduplicated_trips.groupBy("source", "target").agg(*trip_aggregates())
    )


def compare_driving_times(
    trips: DataFrame, zones: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare the median and 90th percentile of metered minutes between named zones with the routing estimate."""
    zoned_trips = with_endpoint_zones(
        trips.filter(col("trip_seconds") > 0),
        zones.filter(col("name").isNotNull()),
        "name",
    )
    durations = zoned_trips.select("unique_key", "trip_seconds", "source", "target")
    deduplicated_trips = durations.distinct().toDF("unique_key", "seconds", *PAIR_KEYS)
    duration_distribution = value_distribution(
        deduplicated_trips, PAIR_KEYS, col("seconds") / 60
    )
    observed_quantiles = exact_quantiles(
        duration_distribution, {"median_minutes": 0.5, "p90_minutes": 0.9}
    )
    return travel_times(observed_quantiles, responses).select(
        *PAIR_KEYS,
        col("value_count").alias("trips"),
        "median_minutes",
        "p90_minutes",
        col("travel_minutes").alias("routed_minutes"),
    )


def compute_steady_state_shares(
    transitions: DataFrame, damping_factor: float = FOLLOW_PROBABILITY
) -> DataFrame:
    """Compute each zone's pickups, dropoffs and steady-state fleet share from `aggregate_zone_transitions` output."""
    endpoints = transitions.unpivot("trips", ["source", "target"], "end", "cartodb_id")

    def count_trips_at(endpoint: str) -> Column:
        return F.sum(when(col("end") == endpoint, col("trips")).otherwise(0))

    counts = endpoints.groupBy("cartodb_id").agg(
        count_trips_at("source").alias("pickups"),
        count_trips_at("target").alias("dropoffs"),
    )
    shares = weighted_pagerank(
        transitions.withColumnRenamed("trips", "weight"), damping_factor
    )
    return counts.join(shares.withColumnRenamed("node", "cartodb_id"), "cartodb_id")


def compute_expected_fare_value(
    transitions: DataFrame, num_fares: int = FARES_AHEAD
) -> DataFrame:
    """Compute the expected revenue and minutes over `num_fares` consecutive fares, by first pickup zone.

    A sequence of fares ends early if it reaches a zone with no pickups.
    """
    with_future_values = transitions.withColumns(
        {"expected_paid": lit(0.0), "expected_minutes": lit(0.0)}
    )

    def compute_expectation(current_total: Column, future_column: str) -> Column:
        return (
            F.sum(current_total + col("trips") * coalesce(future_column, lit(0.0)))
            / F.sum("trips")
        ).alias(future_column)

    for _ in range(num_fares):
        zone_values = with_future_values.groupBy(col("source").alias("cartodb_id")).agg(
            F.sum("trips").alias("trips"),
            compute_expectation(col("paid"), "expected_paid"),
            compute_expectation(col("seconds") / 60, "expected_minutes"),
        )
        with_future_values = transitions.join(
            zone_values.drop("trips").withColumnRenamed("cartodb_id", "target"),
            "target",
            "left",
        )
    return zone_values.withColumn(
        "paid_per_minute", try_divide("expected_paid", "expected_minutes")
    )


def _load_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_trips(read_table(spark, data_dir, "taxi_trips")), read_table(
        spark, data_dir, "zones"
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by pickup and dropoff zone."""
    return compute_flow_shares(*_load_trips_and_zones(spark, data_dir))


def observed_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed travel times between zones with the routing service's estimates."""
    return compare_driving_times(
        *_load_trips_and_zones(spark, data_dir),
        read_table(spark, data_dir, "route_responses"),
    )


def fleet_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's steady-state distribution, assuming taxis usually pick up in their last dropoff zone."""
    return compute_steady_state_shares(
        aggregate_zone_transitions(*_load_trips_and_zones(spark, data_dir))
    )


def multi_fare_zone_value(
    spark: SparkSession, data_dir: str, num_fares: int = FARES_AHEAD
) -> DataFrame:
    """Estimate each zone's value over several fares, since a high-value fare may end in a low-value zone."""
    return compute_expected_fare_value(
        aggregate_zone_transitions(*_load_trips_and_zones(spark, data_dir)), num_fares
    )
