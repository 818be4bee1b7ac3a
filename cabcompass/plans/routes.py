"""Travel times between zones: from saved responses, from the live log, or fetched from a service."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from cabcompass.functions.durations import duration_minutes
from cabcompass.functions.geo import EARTH_RADIUS_KM
from cabcompass.functions.times import seconds_between
from cabcompass.operators import travel
from cabcompass.operators.graph import shortest_paths
from cabcompass.operators.joins import broadcast_if_small, spread
from cabcompass.operators.routing import (
    CallPolicy,
    Router,
    StraightLineRouter,
    call_router,
)
from cabcompass.operators.timeline import asof_join
from cabcompass.operators.travel import PAIR_KEYS
from cabcompass.scratch import (
    checkpoint,
    checkpoint_and_measure,
    create_scratch_dir,
    stage,
)
from cabcompass.sources.batches import BatchLog
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table, read_table_for_parsing

log = logging.getLogger(__name__)

# Options included in every routing request.
REQUEST_OPTIONS = {"mode": "driving", "departure_time": "now"}


def store_travel_matrix(
    centroids: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the saved zone-to-zone travel times to `matrix` under `output_dir`, and unmatched pairs to `unrouted`."""
    travel_times = travel.get_latest_travel_times(responses)
    for join_key in PAIR_KEYS:
        travel_times = travel_times.join(
            centroids.select(col("name").alias(join_key)), join_key, "left_semi"
        )
    matrix = sink_parquet(
        travel_times.select(*PAIR_KEYS, "travel_minutes", "response_id"),
        f"{output_dir}/matrix",
    )
    unrouted = (
        travel.all_zone_pairs(centroids)
        .select(PAIR_KEYS)
        .join(matrix, PAIR_KEYS, "left_anti")
    )
    sink_parquet(unrouted, f"{output_dir}/unrouted")
    return matrix


def fill_missing_travel_times(
    pairs: DataFrame,
    responses: DataFrame,
    router: Router,
    cache_dir: str,
    policy: CallPolicy = CallPolicy(),
    duration_mode: str = "units",
) -> DataFrame:
    """Return `travel_minutes` and `source` for every pair, calling `router` only for pairs with no saved travel time.

    Responses are cached batch by batch in `cache_dir`, so later runs never refetch a cached pair.
    A pair with no definitive response has null values and is retried on the next run.
    """
    cache = BatchLog(
        pairs.sparkSession,
        cache_dir,
        "origin string, destination string, response string",
    )
    saved_times = checkpoint(travel.travel_times(pairs, responses, duration_mode))
    missing_pairs = saved_times.filter(col("travel_minutes").isNull()).join(
        cache.read(), PAIR_KEYS, "left_anti"
    )
    pending, metrics = checkpoint_and_measure(missing_pairs, pairs=count("*"))
    log.info("asking the routing service for %d pairs", metrics["pairs"])
    num_batches = math.ceil(metrics["pairs"] / policy.pairs_per_batch)
    pair_batch_id = pmod(xxhash64(*PAIR_KEYS), num_batches)
    for batch_id in range(num_batches):
        batch_responses = call_router(
            pending.filter(pair_batch_id == batch_id), router, policy
        )
        cache.append(batch_responses.filter(col("response").isNotNull()))

    fetched_times = travel.with_travel_minutes(cache.read(), duration_mode).select(
        *PAIR_KEYS,
        col("travel_minutes").alias("fetched_minutes"),
        lit("fetched").alias("source"),
    )
    return saved_times.join(fetched_times, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        coalesce("travel_minutes", "fetched_minutes").alias("travel_minutes"),
        when(col("travel_minutes").isNotNull(), "saved")
        .otherwise(col("source"))
        .alias("source"),
    )


def get_travel_times_as_of(requests: DataFrame, route_log: DataFrame) -> DataFrame:
    """As-of join each request to the latest successful routing call from its origin to each destination."""
    calls = stage(travel.filter_successful_calls(route_log), "calls")
    distinct_requests = spread(
        requests.select("request_id", "origin", "as_of").distinct(), "request_id"
    )
    request_pairs = distinct_requests.join(
        broadcast_if_small(calls.select(PAIR_KEYS).distinct()), "origin"
    )
    return asof_join(
        request_pairs, calls, PAIR_KEYS, "as_of", ["called_at", "call_id"]
    ).select(
        "request_id",
        "destination",
        "call_id",
        "travel_minutes",
        seconds_between(col("called_at"), col("as_of")).alias("age_seconds"),
    )


def compute_fastest_paths(route_log: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, weighting each edge by the travel time of its latest successful call."""
    latest_minutes = max_by("travel_minutes", struct("called_at", "call_id")).alias(
        "direct_minutes"
    )
    edges = checkpoint(
        travel.filter_successful_calls(route_log).groupBy(PAIR_KEYS).agg(latest_minutes)
    )
    paths = shortest_paths(edges.toDF("source", "target", "cost")).toDF(
        *PAIR_KEYS, "fastest_minutes", "legs"
    )
    return paths.join(edges, PAIR_KEYS, "left")


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's centroid (mean pickup position), which represents the zone in routing."""
    return travel.zone_centroids(read_table(spark, data_dir, "zoned_trips"))


def _load_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.all_zone_pairs(checkpoint(zone_centroids(spark, data_dir)))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a routing request for every pair of zone centroids."""
    coordinate_columns = [
        f"{endpoint}_{axis}"
        for endpoint in PAIR_KEYS
        for axis in ("latitude", "longitude")
    ]
    options = [lit(value).alias(option) for option, value in REQUEST_OPTIONS.items()]
    return _load_zone_pairs(spark, data_dir).select(
        *PAIR_KEYS, *coordinate_columns, "origin_text", "destination_text", *options
    )


def parse_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged call's duration into minutes, both in full and with the legacy first-token parser."""
    calls = travel.with_duration_text(
        read_table_for_parsing(spark, data_dir, "route_log")
    )
    text = col("duration_text")
    distinct_calls = calls.select("call_id", text).distinct()
    return distinct_calls.withColumns(
        {
            "travel_minutes": duration_minutes(text),
            "first_word_minutes": duration_minutes(text, "first_token"),
        }
    )


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of driving minutes between all zones with trips, from the saved responses."""
    centroids = checkpoint(zone_centroids(spark, data_dir))
    responses = read_table(spark, data_dir, "route_responses")
    return store_travel_matrix(
        centroids, responses, create_scratch_dir(spark, "travel-times")
    )


def fetch_missing_routes(
    spark: SparkSession, data_dir: str, router: Router | None = None
) -> DataFrame:
    """Return the full travel time matrix, filling missing pairs with `router` (straight-line estimates by default)."""
    return fill_missing_travel_times(
        _load_zone_pairs(spark, data_dir),
        read_table(spark, data_dir, "route_responses"),
        router or StraightLineRouter(EARTH_RADIUS_KM),
        create_scratch_dir(spark, "fetched-routes"),
    )


def request_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time travel times for each historical request."""
    requests = read_table(spark, data_dir, "driver_requests")
    return get_travel_times_as_of(
        requests, read_table_for_parsing(spark, data_dir, "route_log")
    )


def fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest paths over known routes, which fills missing pairs and improves on slower direct routes."""
    return compute_fastest_paths(read_table_for_parsing(spark, data_dir, "route_log"))
