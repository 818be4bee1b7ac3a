"""Streaming aggregations that upsert changed rows into a table: rates, the scoreboard and routes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType

from cabcompass.functions.rates import (
    PAID_RATE,
    RIDE_RATE,
    rate_columns,
    trip_aggregates,
)
from cabcompass.functions.times import HOUR, time_bucket_start
from cabcompass.operators.cohorts import DEFAULT_SCORING, ScoringConfig, cohort_filters
from cabcompass.operators.scoring import (
    blended_columns,
    cohort_aggregates,
    cohort_rates,
)
from cabcompass.operators.travel import (
    PAIR_KEYS,
    filter_named_zone_pairs,
    centroid_aggregates,
    with_travel_minutes,
)
from cabcompass.operators.trips import cast_timestamps, filter_named_zones, zone_pickups
from cabcompass.plans.defaults import AS_OF
from cabcompass.schemas import (
    ROUTE_CALL_SCHEMA,
    START_TIME_COLUMN,
    TEXT,
    zoned_pickup_schema,
)
from cabcompass.scratch import create_scratch_dir
from cabcompass.sources.batches import UpsertTable
from cabcompass.streaming.job import StreamJob
from cabcompass.streaming.replay import replay


class LiveTable(StreamJob):
    """A streaming job that upserts each micro-batch into a single table."""

    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = UpsertTable(spark, f"{folder}/table", self.schema, self.keys)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self._table.write(batch_no, batch)

    def result(self) -> DataFrame:
        return self._table.read()


class ZoneHourRates(LiveTable):
    """Aggregates trip counts and rates per zone and clock hour. State is bounded by the number of zone-hours."""

    schema = f"name string, window_start timestamp_ntz, trips bigint, {PAID_RATE} double, {RIDE_RATE} double"
    keys = ["name", "window_start"]

    def __init__(self, spark: SparkSession, folder: str, start_type: DataType = TEXT):
        super().__init__(spark, folder)
        self.inputs = {"zoned_trips": zoned_pickup_schema(start_type)}

    def transform(self, trips: DataFrame) -> DataFrame:
        hourly = zone_pickups(trips).groupBy(
            "name",
            time_bucket_start(col(START_TIME_COLUMN), HOUR).alias("window_start"),
        )
        return hourly.agg(*trip_aggregates()).select(
            *self.keys, "trips", *rate_columns()
        )


class ZoneScoreboard(LiveTable):
    """Maintains each zone's centroid and its revenue potential at `as_of`. State is one row per zone."""

    schema = "name string, trips bigint, average_longitude double, average_latitude double, revenue_potential double"
    keys = ["name"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime,
        scoring: ScoringConfig = DEFAULT_SCORING,
        start_type: DataType = TEXT,
    ):
        super().__init__(spark, folder)
        self.inputs = {"zoned_trips": zoned_pickup_schema(start_type)}
        self.as_of = as_of
        self.scoring = scoring

    def transform(self, trips: DataFrame) -> DataFrame:
        by_zone = cast_timestamps(
            filter_named_zones(trips), [START_TIME_COLUMN]
        ).groupBy("name")
        metrics = by_zone.agg(
            *centroid_aggregates(),
            *cohort_aggregates(cohort_filters(self.as_of, self.scoring)),
        )
        return metrics.withColumns(cohort_rates()).withColumns(
            blended_columns(self.scoring.weights)
        )


class LatestRoutes(LiveTable):
    """Maintains the travel time from the latest successful call per zone pair, with call and failure counts."""

    inputs = {"route_log": ROUTE_CALL_SCHEMA}
    delivery_id = "call_id"
    schema = """
        origin string, destination string, calls bigint, failed_calls bigint,
        call_id bigint, called_at timestamp_ntz, travel_minutes int
    """
    keys = PAIR_KEYS

    def transform(self, calls: DataFrame) -> DataFrame:
        return with_travel_minutes(filter_named_zone_pairs(calls))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        is_failed = col("travel_minutes").isNull()
        calls = batch.withColumns(
            {"calls": lit(1), "failed_calls": is_failed.cast("int")}
        )
        by_pair = (
            self._table.lookup(batch.select(PAIR_KEYS))
            .unionByName(calls)
            .groupBy(PAIR_KEYS)
        )
        totals = by_pair.agg(
            F.sum("calls").alias("calls"),
            F.sum("failed_calls").alias("failed_calls"),
            F.max(
                when(~is_failed, struct("called_at", "call_id", "travel_minutes"))
            ).alias("latest"),
        )
        super().store(
            totals.select(*PAIR_KEYS, "calls", "failed_calls", "latest.*"), batch_no
        )


def stream_zone_hour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived trips as a stream and return hourly trip counts and rates per zone."""
    return replay(
        ZoneHourRates(spark, create_scratch_dir(spark, "zone-hour-rates")), data_dir
    )


def stream_zone_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived trips as a stream and return each zone's centroid and revenue potential."""
    return replay(
        ZoneScoreboard(spark, create_scratch_dir(spark, "scoreboard"), AS_OF), data_dir
    )


def stream_latest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay routing calls as a stream and return the latest travel time for each zone pair."""
    return replay(
        LatestRoutes(spark, create_scratch_dir(spark, "latest-routes")), data_dir
    )
