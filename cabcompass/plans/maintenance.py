"""Incrementally maintain the clean trips table and its daily totals from the update feed."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DateType, StructType

from cabcompass.files import CompletionLog
from cabcompass.functions.times import month_start
from cabcompass.operators.cleaning import (
    clean_trips,
    get_complete_records,
    get_incomplete_records,
)
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.schemas import (
    CLEAN_TRIP_SCHEMA,
    ID,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
    TEXT,
    TIME,
    TRIP_UPDATE_SCHEMA,
    fields,
)
from cabcompass.scratch import create_scratch_dir, stage
from cabcompass.session import run_concurrently
from cabcompass.sources.batches import UpsertTable
from cabcompass.sources.tables import read_table

log = logging.getLogger(__name__)

# `outcome` is "kept", "updated" or "inserted", relative to the initial table. A null `outcome` marks a
# tombstone: it holds the trip's start time before a correction and deletes that version from its `period`.
STORED_TRIP_SCHEMA = StructType(
    CLEAN_TRIP_SCHEMA.fields + fields(update_id=ID, outcome=TEXT, period=DateType())
)
INDEX_SCHEMA = StructType(
    fields(unique_key=TEXT, trip_start_timestamp=TIME, update_id=ID, outcome=TEXT)
)
DAILY_TOTALS_SCHEMA = "start_date date, cartodb_id bigint, trips bigint, total_paid double, total_seconds double"
FEED_BATCHES = 3
PERIODS = {"month": month_start, "day": to_date}


def _is_trip() -> Column:
    return col("outcome").isNotNull()


class TripStore:
    """Clean trips, one row per `unique_key`, with a quarantine table for incomplete updates.

    Trips are partitioned by the `period` of their start time (month or day), which is fixed when the
    store is created. A merge reads only a narrow key index and writes only changed rows. Both merge
    modes are idempotent, so a job that fails at any point can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        self.period = period
        self._period_of = PERIODS[period]
        version_keys = ["unique_key", START_TIME_COLUMN, "period"]
        self.versions = UpsertTable(
            spark,
            f"{folder}/trips",
            STORED_TRIP_SCHEMA,
            version_keys,
            partition_by=["period"],
        )
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", TRIP_UPDATE_SCHEMA, ["update_id"]
        )
        self._index = UpsertTable(
            spark, f"{folder}/index", INDEX_SCHEMA, ["unique_key"]
        )
        self._applied = UpsertTable(
            spark, f"{folder}/applied", "update_id bigint", ["update_id"]
        )
        # Maps the batch that `follow` is merging to a callable that returns its index rows without an index scan.
        self._tracked: dict[DataFrame, Callable[[], DataFrame]] = {}
        layout_log = CompletionLog(spark, f"{folder}/layout")
        if set(layout_log.entries()) - {period}:
            raise ValueError(
                f"{folder} has a folder per {layout_log.entries()[0]}, not per {period}"
            )
        layout_log.record(period)

    def initialize(self, records: DataFrame) -> None:
        """Load each trip's first complete record, unless the store is already initialized."""
        self.versions.initialize(
            self._with_period(clean_trips(records).withColumn("outcome", lit("kept")))
        )
        self._update_index()

    def read(self, start_dates: Sequence[date] | None = None) -> DataFrame:
        """Return the current trips with their `update_id` and `outcome`, optionally filtered to `start_dates`."""
        date_filter = None
        if start_dates is not None:
            periods = {
                day if self.period == "day" else day.replace(day=1)
                for day in start_dates
            }
            date_filter = col("period").isin(*periods) & to_date(
                START_TIME_COLUMN
            ).isin(*start_dates)
        return self.versions.read(date_filter).filter(_is_trip()).drop("period")

    def insert_new(self, updates: DataFrame) -> None:
        """Insert each new trip's earliest complete update, even if it arrives out of order. Initial trips never change."""
        is_new_or_earlier = coalesce(
            col("update_id") < col("stored.update_id"), col("stored").isNull()
        )
        self._merge(updates, asc("update_id"), wins=is_new_or_earlier)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert each trip's latest complete update, unless a newer one is already stored."""
        is_newer = coalesce(col("update_id") > col("stored.update_id"), lit(True))
        self._merge(updates, desc("update_id"), wins=is_newer)

    def follow(
        self,
        feed: DataFrame,
        merge_fn: Callable[[DataFrame], None],
        batches: int = FEED_BATCHES,
    ) -> None:
        """Merge all unapplied updates, including late arrivals, in roughly equal batches ordered by `update_id`.

        The index is scanned once for the keys of all batches.
        """
        update_id = col("update_id")
        pending = stage(
            feed.join(self._applied.read(), "update_id", "left_anti"), "pending-updates"
        )
        percentiles = [(batch_no + 1) / batches for batch_no in range(batches)]
        boundaries, max_update_id = pending.agg(
            percentile_approx(update_id, percentiles), F.max(update_id)
        ).first()
        if max_update_id is None:
            return
        self._update_index()
        get_index_rows = self._index.track(
            get_complete_records(pending).select("unique_key")
        )
        for upper_bound in sorted(
            {boundary for boundary in boundaries if boundary < max_update_id}
            | {max_update_id}
        ):
            batch = pending.filter(update_id <= upper_bound)
            pending = pending.filter(update_id > upper_bound)
            self._tracked[batch] = get_index_rows
            try:
                merge_fn(batch)
            finally:
                del self._tracked[batch]
            self._applied.append(batch.select(update_id).distinct())
            log.info("applied the outstanding updates through %d", upper_bound)

    def _with_period(self, trips: DataFrame) -> DataFrame:
        return trips.withColumn("period", self._period_of(col(START_TIME_COLUMN)))

    def _update_index(self) -> None:
        """Sync the index from the trips table's committed batches, so a failure cannot leave the two inconsistent."""
        indexed_batch_no = self._index.last_batch_no()
        latest_batch_no = self.versions.last_batch_no()
        if indexed_batch_no is None and latest_batch_no is not None:
            self._index.initialize(self.read(), latest_batch_no)
        elif indexed_batch_no != latest_batch_no:
            self._index.write(
                latest_batch_no,
                self.versions.changes_after(indexed_batch_no).filter(_is_trip()),
            )

    def _merge(self, updates: DataFrame, dedup_order: Column, wins: Column) -> None:
        self._update_index()
        complete_updates = get_complete_records(updates)
        get_index_rows = self._tracked.get(updates)
        index_rows = (
            get_index_rows()
            if get_index_rows
            else self._index.lookup(complete_updates.select("unique_key"))
        )
        index_rows = index_rows.select(
            "unique_key",
            struct("update_id", "outcome", START_TIME_COLUMN).alias("stored"),
        )
        accepted_updates = (
            dedup_keep_first(complete_updates, ["unique_key"], [dedup_order])
            .join(index_rows, "unique_key", "left")
            .filter(wins)
        )

        outcome = when(col("stored.outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        start_times = array_distinct(
            array_compact(array(START_TIME_COLUMN, col("stored")[START_TIME_COLUMN]))
        )
        changes = accepted_updates.withColumn(
            "_start", explode(start_times)
        ).withColumns(
            {
                "outcome": when(col("_start") == col(START_TIME_COLUMN), outcome),
                START_TIME_COLUMN: col("_start"),
            }
        )
        incomplete_updates = dedup_keep_first(
            get_incomplete_records(updates), ["update_id"], ["arrived_at"]
        )
        run_concurrently(
            updates.sparkSession,
            lambda: self.versions.append(self._with_period(changes)),
            lambda: self.quarantine.append(incomplete_updates),
        )


class DailyZoneTotals:
    """Trip count, revenue and duration per day and zone, incrementally maintained from a `TripStore`."""

    def __init__(self, store: TripStore, zones: DataFrame, folder: str):
        self._store = store
        self._zones = ZoneIndex(zones.select("cartodb_id", "geometry"))
        self._table = UpsertTable(
            zones.sparkSession, folder, DAILY_TOTALS_SCHEMA, ["start_date"]
        )

    def refresh(self) -> None:
        """Build the totals on the first run, then recompute only the dates that changed since the last refresh."""
        processed_batch_no = self._table.last_batch_no()
        latest_batch_no = self._store.versions.last_batch_no()
        if processed_batch_no == latest_batch_no:
            return
        if processed_batch_no is None:
            self._table.initialize(self._totals(self._store.read()), latest_batch_no)
            return
        changed_dates = (
            self._store.versions.changes_after(processed_batch_no)
            .select(to_date(START_TIME_COLUMN).alias("start_date"))
            .distinct()
        )
        totals = self._totals(
            self._store.read([row.start_date for row in changed_dates.collect()])
        )
        # Add a placeholder row per changed date so that dates with no remaining trips are overwritten too.
        self._table.write(
            latest_batch_no, totals.unionByName(changed_dates, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(col("trips").isNotNull())

    def _totals(self, trips: DataFrame) -> DataFrame:
        return (
            self._zones.join(trips, *PICKUP_COORDINATE_COLUMNS)
            .groupBy(to_date(START_TIME_COLUMN).alias("start_date"), "cartodb_id")
            .agg(
                count("*").alias("trips"),
                F.sum("trip_total").alias("total_paid"),
                F.sum("trip_seconds").alias("total_seconds"),
            )
        )


def _initialize_store(spark: SparkSession, data_dir: str) -> TripStore:
    store = TripStore(spark, create_scratch_dir(spark, "trip-store"))
    store.initialize(read_table(spark, data_dir, "taxi_trips"))
    return store


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new trips and return all stored trips. The result matches a full rebuild."""
    store = _initialize_store(spark, data_dir)
    store.follow(read_table(spark, data_dir, "trip_updates"), store.insert_new)
    return store.read().drop("outcome")


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the store and return the latest complete record for each trip."""
    store = _initialize_store(spark, data_dir)
    store.follow(read_table(spark, data_dir, "trip_updates"), store.upsert)
    return store.read()


def refresh_daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals per zone from the raw trips, then refresh them incrementally from the feed."""
    store = _initialize_store(spark, data_dir)
    totals = DailyZoneTotals(
        store,
        read_table(spark, data_dir, "zones"),
        create_scratch_dir(spark, "daily-totals"),
    )
    totals.refresh()
    store.upsert(read_table(spark, data_dir, "trip_updates"))
    totals.refresh()
    return totals.read()
