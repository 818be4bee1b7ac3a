"""Capacity-constrained assignment of top-ranked zones to concurrent taxi requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cabcompass.functions.times import time_bucket_start
from cabcompass.operators.history import ZoneRecommender
from cabcompass.operators.ordering import with_row_index

_QUEUE_KEYS = ["window_start", "origin"]


def _allocate_quotas(choices: DataFrame, num_zones: int) -> DataFrame:
    """Allocate each queue's `waiting` taxis across its ranked zone choices.

    In round n, each queue requests its nth choice for its unassigned taxis. A zone accepts queues in
    descending order of `final_potential` until it reaches capacity. A queue's last choice receives
    all remaining taxis. The cost scales with the number of queues, not the number of taxis.
    """
    time_bucket_window = Window.partitionBy("window_start")
    queue_window = Window.partitionBy(*_QUEUE_KEYS)
    zone_window = Window.partitionBy("window_start", "name")
    priority_window = zone_window.orderBy(
        desc("final_potential"), "origin"
    ).rowsBetween(Window.unboundedPreceding, 0)
    rank, requested = col("rank"), col("applying")

    capacity = ceil(
        F.sum(when(rank == 1, col("waiting"))).over(time_bucket_window) / num_zones
    )
    choices = choices.withColumn("capacity", capacity).withColumns(
        {"last": F.max(rank).over(queue_window), "quota": lit(0)}
    )
    for current_rank in range(1, num_zones + 1):
        choices = choices.withColumns(
            {
                "applying": when(
                    rank == current_rank,
                    col("waiting") - F.sum("quota").over(queue_window),
                ).otherwise(0),
                "room": col("capacity") - F.sum("quota").over(zone_window),
            }
        )
        remaining_capacity = greatest(
            col("room") - (F.sum(requested).over(priority_window) - requested), lit(0)
        )
        allocated = when(rank == col("last"), requested).otherwise(
            least(requested, remaining_capacity)
        )
        choices = choices.withColumn("quota", col("quota") + allocated)
    return choices.withColumn(
        "through", F.sum("quota").over(queue_window.orderBy(rank))
    ).filter(col("quota") > 0)


def assign_requests_to_zones(
    requests: DataFrame,
    recommender: ZoneRecommender,
    window_duration: timedelta,
    num_zones: int,
) -> DataFrame:
    """Assign each request a zone, capping each zone at 1/`num_zones` of a time window's taxis, rounded up.

    Zones are scored as of the window's start, and `choice` is the zone's rank for the request's
    origin. Among taxis from one origin, the earlier request gets the better zone. The cap is
    exceeded only for an origin that has fewer than `num_zones` zones with positive potential. A
    request with no recommendation keeps a row with nulls.
    """
    queued = requests.withColumn(
        "window_start", time_bucket_start(col("as_of"), window_duration)
    )
    queued = with_row_index(
        queued, ["as_of", "request_id"], "place", within=_QUEUE_KEYS
    )
    queues = (
        queued.groupBy(_QUEUE_KEYS)
        .agg(count("*").alias("waiting"))
        .withColumn("as_of", col("window_start"))
    )

    # The top `num_zones` choices are enough: their combined capacity covers every taxi in the window.
    choices = recommender.best_zones(queues, num_zones).filter(
        (col("rank") == 1) | (col("final_potential") > 0)
    )
    allocation = struct(
        "through",
        col("rank").alias("choice"),
        "name",
        "travel_minutes",
        "final_potential",
    )
    allocations = (
        _allocate_quotas(choices, num_zones)
        .groupBy(_QUEUE_KEYS)
        .agg(collect_list(allocation).alias("awards"))
    )

    request_allocation = array_min(
        F.filter("awards", lambda candidate: col("place") < candidate.through)
    )
    assigned = queued.join(allocations, _QUEUE_KEYS, "left").select(
        "request_id", *_QUEUE_KEYS, request_allocation.alias("award")
    )
    return assigned.select("request_id", *_QUEUE_KEYS, "award.*").drop("through")
