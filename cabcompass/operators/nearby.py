"""Spatio-temporal range aggregation of the pickups near each request.

Pickups are pre-aggregated into small space-time clusters. A request uses the totals of clusters that
are fully within its range, and checks individual points only in clusters on the boundary. Taxi sets are
bitmaps of 64-bit words, so a cluster's output per request is bounded by fleet size, not trip volume.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    radians,
    sin,
    struct,
    xxhash64,
)

from cabcompass.functions.geo import EARTH_RADIUS_KM
from cabcompass.functions.times import time_bucket_index
from cabcompass.operators.globe_grid import CELL_COLUMNS, GlobeGrid
from cabcompass.operators.joins import broadcast_if_small, salted_join, spread
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS, START_TIME_COLUMN
from cabcompass.scratch import stage

_QUERY_COLUMNS = ["as_of", "longitude", "latitude"]
_BUCKET_KEYS = ["_slot", *CELL_COLUMNS]
_CLUSTER_KEYS = [*_BUCKET_KEYS, "_clump"]
_CLUSTERS_PER_RADIUS = 4
_PAIRS_PER_SALT_BUCKET = 1_000_000


def _unit_vector(
    prefix: str, longitude_col: str, latitude_col: str
) -> dict[str, Column]:
    lon_rad = radians(longitude_col)
    lat_rad = radians(latitude_col)
    components = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return {prefix + axis: value for axis, value in components.items()}


def _pickup_aggregates() -> list[Column]:
    return [
        bit_or("taxi_bits").alias("taxi_bits"),
        F.sum("trips").alias("trips"),
        F.sum("paid").alias("paid"),
    ]


def _aggregate_pickup_points(
    trips: DataFrame, radius_km: float, lookback: timedelta
) -> DataFrame:
    """Aggregate trip counts, payments and taxi bitmaps by cluster, position, start time and `taxi_word`."""
    trips = stage(
        trips.select(
            START_TIME_COLUMN,
            *PICKUP_COORDINATE_COLUMNS,
            "taxi_id",
            col("trip_total").alias("paid"),
        ),
        "pickups",
    )
    # The ids are consecutive within a partition, which keeps the bitmaps dense enough. They are materialized before use.
    taxis = (
        trips.select("taxi_id")
        .distinct()
        .withColumn("taxi_no", monotonically_increasing_id())
    )
    pickups = GlobeGrid(radius_km).with_own_cell(
        trips.join(broadcast_if_small(taxis), "taxi_id", "left"),
        *PICKUP_COORDINATE_COLUMNS,
    )

    position = _unit_vector("", *PICKUP_COORDINATE_COLUMNS)
    cluster_width = radius_km / EARTH_RADIUS_KM / _CLUSTERS_PER_RADIUS
    spatial_buckets = (
        floor(coordinate / cluster_width) for coordinate in position.values()
    )
    derived_columns = {
        "_slot": time_bucket_index(col(START_TIME_COLUMN), lookback),
        "_clump": xxhash64(
            time_bucket_index(col(START_TIME_COLUMN), lookback / _CLUSTERS_PER_RADIUS),
            *spatial_buckets,
        ),
        "taxi_word": F.expr("taxi_no div 64"),
        "taxi_bits": F.expr("shiftleft(1L, int(taxi_no % 64))"),
        "trips": lit(1),
    }
    by_point = pickups.withColumns(position | derived_columns).groupBy(
        *_CLUSTER_KEYS, START_TIME_COLUMN, *position, "taxi_word"
    )
    return stage(by_point.agg(*_pickup_aggregates()), "spots")


def _aggregate_clusters(points: DataFrame) -> DataFrame:
    """Return each cluster's totals per bitmap word (`tallies`) and its min and max times and coordinates."""
    bound_funcs = {"low": F.min, "high": F.max}
    bounds = [
        (name, f"{name}_{suffix}", agg_func)
        for name in (START_TIME_COLUMN, *"xyz")
        for suffix, agg_func in bound_funcs.items()
    ]
    word_totals = points.groupBy(*_CLUSTER_KEYS, "taxi_word").agg(
        *_pickup_aggregates(),
        *(agg_func(name).alias(bound_col) for name, bound_col, agg_func in bounds),
    )
    totals_array = collect_list(
        struct("taxi_word", "taxi_bits", "trips", "paid")
    ).alias("tallies")
    return word_totals.groupBy(_CLUSTER_KEYS).agg(
        totals_array,
        *(agg_func(bound_col).alias(bound_col) for _, bound_col, agg_func in bounds),
    )


def aggregate_nearby_pickups(
    queries: DataFrame, trips: DataFrame, radius_km: float, lookback: timedelta
) -> DataFrame:
    """Return partial aggregates (`taxi_word`, `taxi_bits`, `trips`, `paid`) of the pickups near each distinct query."""
    as_of = col("as_of")
    points = _aggregate_pickup_points(trips, radius_km, lookback)
    time_bucket = time_bucket_index(as_of, lookback)
    query_buckets = spread(queries, "as_of", "longitude").withColumns(
        _unit_vector("from_", "longitude", "latitude")
    )
    query_buckets = query_buckets.withColumn(
        "_slot", explode(array(time_bucket - 1, time_bucket))
    )
    query_buckets = GlobeGrid(radius_km).with_cells_in_reach(
        query_buckets, "longitude", "latitude", radius_km
    )

    def is_in_range(
        deltas: list[Column], end_check_col: str, start_check_col: str
    ) -> Column:
        # Chord length increases with great-circle distance, and comparing chords avoids per-pair trigonometry.
        within_radius = (
            sum(delta * delta for delta in deltas)
            <= (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)) ** 2
        )
        return (
            (col(start_check_col) > as_of - lookback)
            & (col(end_check_col) <= as_of)
            & within_radius
        )

    query_position = {axis: col(f"from_{axis}") for axis in "xyz"}
    bound_offsets = [
        (col(f"{axis}_low") - coordinate, coordinate - col(f"{axis}_high"))
        for axis, coordinate in query_position.items()
    ]
    cluster_overlaps = is_in_range(
        [greatest(*offsets, lit(0.0)) for offsets in bound_offsets],
        f"{START_TIME_COLUMN}_low",
        f"{START_TIME_COLUMN}_high",
    )
    cluster_contained = is_in_range(
        [least(*offsets) for offsets in bound_offsets],
        f"{START_TIME_COLUMN}_high",
        f"{START_TIME_COLUMN}_low",
    )
    point_in_range = is_in_range(
        [coordinate - col(axis) for axis, coordinate in query_position.items()],
        START_TIME_COLUMN,
        START_TIME_COLUMN,
    )

    candidates = salted_join(
        query_buckets,
        stage(_aggregate_clusters(points), "clumps"),
        _BUCKET_KEYS,
        _PAIRS_PER_SALT_BUCKET,
    )
    contained_totals = candidates.filter(cluster_contained).select(
        *_QUERY_COLUMNS, inline("tallies")
    )
    boundary_clusters = stage(
        candidates.filter(cluster_overlaps & ~cluster_contained).select(
            *query_buckets.columns, "_clump"
        ),
        "rim",
    )
    return contained_totals.union(
        salted_join(boundary_clusters, points, _CLUSTER_KEYS, _PAIRS_PER_SALT_BUCKET)
        .filter(point_in_range)
        .select(contained_totals.columns)
    )


def recent_pickups_nearby(
    requests: DataFrame, trips: DataFrame, radius_km: float, lookback: timedelta
) -> DataFrame:
    """Return `trips`, distinct `taxis` and `total_paid` for pickups within `radius_km` in the `lookback` up to each request.

    Requests with the same location and time are deduplicated before aggregation.
    """
    requests = requests.select("request_id", *_QUERY_COLUMNS).distinct()
    by_bitmap_word = aggregate_nearby_pickups(
        requests.select(_QUERY_COLUMNS).distinct(), trips, radius_km, lookback
    ).groupBy(*_QUERY_COLUMNS, "taxi_word")
    aggregates = {
        "trips": F.sum("trips"),
        "taxis": F.sum(bit_count("taxi_bits")),
        "total_paid": F.sum("paid"),
    }
    query_totals = (
        by_bitmap_word.agg(*_pickup_aggregates())
        .groupBy(_QUERY_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        requests.join(query_totals, _QUERY_COLUMNS, "left")
        .select("request_id", *aggregates)
        .na.fill(0, list(aggregates))
    )
