"""Zone centroids for routing, and travel times between zones."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, pmod, struct

from cabcompass.functions.durations import duration_minutes, route_duration_text
from cabcompass.functions.evaluation import evaluate_once
from cabcompass.functions.geo import format_coordinates
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.operators.joins import spread
from cabcompass.operators.trips import filter_named_zones

PAIR_KEYS = ["origin", "destination"]
_ORIGINS_PER_BUCKET = 128


def centroid_aggregates() -> list[Column]:
    return [
        avg("pickup_longitude").alias("average_longitude"),
        avg("pickup_latitude").alias("average_latitude"),
        count("*").alias("trips"),
    ]


def zone_centroids(prepared_trips: DataFrame) -> DataFrame:
    """Return each zone's mean pickup location over all its trips, rather than its geometric centroid."""
    return (
        filter_named_zones(prepared_trips).groupBy("name").agg(*centroid_aggregates())
    )


def _select_route_endpoints(centroids: DataFrame, role: str) -> DataFrame:
    latitude = col("average_latitude")
    longitude = col("average_longitude")
    return centroids.select(
        col("name").alias(role),
        latitude.alias(f"{role}_latitude"),
        longitude.alias(f"{role}_longitude"),
        format_coordinates(latitude, longitude).alias(f"{role}_text"),
    )


def pairs_from_origin(centroids: DataFrame, origin: str) -> DataFrame:
    """Build routing requests from `origin` to every zone, including itself. An unknown origin yields no rows."""
    origin_struct = (
        _select_route_endpoints(centroids.filter(col("name") == origin), "origin")
        .select(struct("*"))
        .scalar()
    )
    destinations = _select_route_endpoints(centroids, "destination")
    return (
        destinations.withColumn("_start", origin_struct)
        .filter(col("_start").isNotNull())
        .select("_start.*", *destinations.columns)
    )


def all_zone_pairs(centroids: DataFrame) -> DataFrame:
    """Build routing requests for the Cartesian product of zones, for jobs that output an origin-destination matrix.

    The size depends on the number of zones, not trips. Origins are hashed into buckets and the
    destinations are replicated to each bucket, so the join runs in parallel.
    """
    num_buckets = math.ceil(centroids.count() / _ORIGINS_PER_BUCKET) or 1
    origins = _select_route_endpoints(centroids, "origin").withColumn(
        "_strip", pmod(F.hash("origin"), num_buckets)
    )
    destinations = _select_route_endpoints(centroids, "destination").withColumn(
        "_strip", explode(lit(list(range(num_buckets))))
    )
    return (
        spread(origins, "_strip")
        .hint("shuffle_hash")
        .join(destinations, "_strip")
        .drop("_strip")
    )


def filter_named_zone_pairs(responses: DataFrame) -> DataFrame:
    return responses.filter(col("origin").isNotNull() & col("destination").isNotNull())


def with_duration_text(responses: DataFrame) -> DataFrame:
    """Replace the JSON `response` with its `duration_text`."""
    duration_text = evaluate_once(route_duration_text(col("response")))
    return responses.withColumn("duration_text", duration_text).drop("response")


def with_travel_minutes(
    responses: DataFrame, duration_mode: str = "units"
) -> DataFrame:
    """Replace the JSON `response` with its `travel_minutes`, or null if it has no duration."""
    minutes = evaluate_once(duration_minutes(col("duration_text"), duration_mode))
    return (
        with_duration_text(responses)
        .withColumn("travel_minutes", minutes)
        .drop("duration_text")
    )


def get_latest_travel_times(
    responses: DataFrame, duration_mode: str = "units"
) -> DataFrame:
    """Return the travel time from each pair's latest saved response, without falling back to older responses."""
    latest_responses = dedup_keep_first(
        filter_named_zone_pairs(responses), PAIR_KEYS, [desc("response_id")]
    )
    return with_travel_minutes(latest_responses, duration_mode).filter(
        col("travel_minutes").isNotNull()
    )


def travel_times(
    pairs: DataFrame, responses: DataFrame, duration_mode: str = "units"
) -> DataFrame:
    """Add `travel_minutes` and `response_id` to each pair; null for a pair that cannot be routed."""
    return pairs.join(
        get_latest_travel_times(responses, duration_mode), PAIR_KEYS, "left"
    )


def filter_successful_calls(
    route_log: DataFrame, duration_mode: str = "units"
) -> DataFrame:
    """Keep the logged calls that have a non-null origin and destination and returned a duration."""
    return with_travel_minutes(
        filter_named_zone_pairs(route_log), duration_mode
    ).filter(col("travel_minutes").isNotNull())
