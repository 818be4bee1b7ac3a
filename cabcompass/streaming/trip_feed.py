"""Streaming jobs for incoming trips: CSV ingestion, trip preparation and late-arrival monitoring."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.types import StructType

from cabcompass.functions.times import DAY, seconds_between
from cabcompass.operators.cleaning import get_complete_records, get_incomplete_records
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.schemas import (
    CLEAN_TRIP_SCHEMA,
    CSV_LINE_SCHEMA,
    ID,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
    TEXT,
    TRIP_SCHEMA,
    TRIP_UPDATE_SCHEMA,
    fields,
)
from cabcompass.scratch import create_scratch_dir
from cabcompass.session import run_concurrently
from cabcompass.sources import csv_lines
from cabcompass.sources.batches import BatchLog, UpsertTable
from cabcompass.sources.tables import read_table
from cabcompass.streaming.job import StreamJob
from cabcompass.streaming.replay import replay


class CsvIngest(StreamJob):
    """Appends each incoming CSV line to one of three tables: loaded trips, quarantined lines or skipped lines."""

    inputs = {"trip_csv_lines": CSV_LINE_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {
            csv_lines.LOADED: StructType(fields(line_no=ID) + TRIP_SCHEMA.fields),
            csv_lines.QUARANTINED: CSV_LINE_SCHEMA,
            csv_lines.SKIPPED: StructType(fields(line_no=ID)),
        }
        self.tables = {
            status: BatchLog(spark, f"{folder}/{status}", schema)
            for status, schema in schemas.items()
        }

    def transform(self, lines: DataFrame) -> DataFrame:
        return csv_lines.parse_lines(lines)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        writes = [
            partial(table.write, batch_no, batch.filter(col("status") == status))
            for status, table in self.tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        """Return an audit log with one row per input line and its ingestion status."""
        status_dfs = [
            table.read().withColumn("status", lit(status))
            for status, table in self.tables.items()
        ]
        audit_log = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), status_dfs
        )
        return audit_log.select(
            "line_no", "status", "unique_key", START_TIME_COLUMN, "trip_total"
        )


class TripPreparation(StreamJob):
    """Keeps each trip's complete update with the lowest `update_id`, enriched with its pickup zones.

    The query is stateless: each micro-batch is deduplicated against the IDs in the target table.
    """

    inputs = {"trip_updates": TRIP_UPDATE_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        schema = StructType(
            fields(update_id=ID)
            + CLEAN_TRIP_SCHEMA.fields
            + fields(cartodb_id=ID, name=TEXT)
        )
        self._trips = UpsertTable(spark, f"{folder}/trips", schema, ["unique_key"])
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", TRIP_UPDATE_SCHEMA, ["update_id"]
        )
        self._zones = ZoneIndex(zones.select("cartodb_id", "name", "geometry"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        complete_updates = get_complete_records(batch)
        existing_by_key = self._trips.lookup(
            complete_updates.select("unique_key")
        ).groupBy("unique_key")
        upserts = (
            dedup_keep_first(complete_updates, ["unique_key"], ["update_id"])
            .join(
                existing_by_key.agg(F.min("update_id").alias("stored_id")),
                "unique_key",
                "left",
            )
            .filter(coalesce(col("update_id") < col("stored_id"), lit(True)))
        )
        # Keep trips with no matching zone, because they may replace a record that had zones.
        zoned_trips = self._zones.join(upserts, *PICKUP_COORDINATE_COLUMNS, "left")
        rejected_updates = dedup_keep_first(
            get_incomplete_records(batch), ["update_id"], ["arrived_at"]
        )
        run_concurrently(
            self.spark,
            lambda: self._trips.write(batch_no, zoned_trips),
            lambda: self.quarantine.write(batch_no, rejected_updates),
        )

    def result(self) -> DataFrame:
        return self._trips.read().filter(col("cartodb_id").isNotNull())


class LateDeliveryMonitor(StreamJob):
    """Counts total and late updates per trip start date and writes the late updates to a side table."""

    inputs = {"trip_updates": TRIP_UPDATE_SCHEMA}
    delivery_id = "update_id"

    def __init__(
        self, spark: SparkSession, folder: str, allowed_delay: timedelta = DAY
    ):
        super().__init__(spark, folder)
        self.allowed_delay = allowed_delay
        self.late_updates = BatchLog(spark, f"{folder}/late", TRIP_UPDATE_SCHEMA)
        schema = "start_date date, updates bigint, late_updates bigint, max_delay_seconds bigint"
        self._days = UpsertTable(spark, f"{folder}/days", schema, ["start_date"])

    def transform(self, updates: DataFrame) -> DataFrame:
        return updates.filter(col(START_TIME_COLUMN).isNotNull())

    def store(self, batch: DataFrame, batch_no: int) -> None:
        is_late = col("arrived_at") - col(START_TIME_COLUMN) > self.allowed_delay
        update_metrics = batch.select(
            to_date(START_TIME_COLUMN).alias("start_date"),
            lit(1).alias("updates"),
            is_late.cast("int").alias("late_updates"),
            seconds_between(col(START_TIME_COLUMN), col("arrived_at")).alias(
                "max_delay_seconds"
            ),
        )
        daily_metrics = (
            self._days.lookup(update_metrics.select("start_date"))
            .unionByName(update_metrics)
            .groupBy("start_date")
            .agg(
                F.sum("updates").alias("updates"),
                F.sum("late_updates").alias("late_updates"),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.late_updates.write(batch_no, batch.filter(is_late)),
            lambda: self._days.write(batch_no, daily_metrics),
        )

    def result(self) -> DataFrame:
        return self._days.read()


def stream_ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV staging file as a stream and return each line's ingestion status."""
    return replay(CsvIngest(spark, create_scratch_dir(spark, "csv-ingest")), data_dir)


def stream_prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trip feed and return cleaned, deduplicated trips with their pickup zones."""
    job = TripPreparation(
        spark,
        create_scratch_dir(spark, "trip-preparation"),
        read_table(spark, data_dir, "zones"),
    )
    return replay(job, data_dir)


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trip feed and count updates that arrived more than a day late, per trip start date."""
    return replay(
        LateDeliveryMonitor(spark, create_scratch_dir(spark, "late-deliveries")),
        data_dir,
    )
