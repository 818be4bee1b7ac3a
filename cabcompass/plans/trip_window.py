"""Incrementally maintain prepared trips over a sliding window of months, without rebuilding unchanged partitions."""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    first,
    flatten,
    least,
    lit,
    row_number,
    when,
)

from cabcompass.files import Folder, CompletionLog
from cabcompass.functions.times import month_start
from cabcompass.operators.cleaning import get_complete_records
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.plans.defaults import EXTRACT_END, EXTRACT_START
from cabcompass.schemas import PICKUP_COORDINATE_COLUMNS, START_TIME_COLUMN
from cabcompass.scratch import Workspace, create_scratch_dir
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table, scan_time_range

log = logging.getLogger(__name__)


def add_months(first_day: date, months: int) -> date:
    year, month = divmod(first_day.year * 12 + first_day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def _get_duplicate_min_seq(df: DataFrame) -> DataFrame:
    """Return the minimum `ingest_seq`, as `_seq`, for each trip with more than one distinct `ingest_seq`."""
    seq_range_df = df.groupBy("unique_key").agg(
        F.min("ingest_seq").alias("_seq"), F.max("ingest_seq").alias("_last")
    )
    return broadcast_if_small(
        seq_range_df.filter(col("_seq") < col("_last")).drop("_last")
    )


def _get_duplicates_and_changed_months(df: DataFrame) -> tuple[DataFrame, set[date]]:
    """Like `_get_duplicate_min_seq`, but also collect the months whose `_first` flags change, in the same scan.

    Only a trip's flagged record and its unflagged record with the lowest `ingest_seq` can change. Each
    task drops the rest before the shuffle, which limits skew from heavily duplicated trips.
    """
    seq = col("ingest_seq")
    is_flagged = col("_marked")
    rank = col("_place")
    trip_window = Window.partitionBy("unique_key").orderBy(is_flagged.desc(), seq)
    running_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "_place": dense_rank().over(running_window),
        "_is_copy": row_number().over(running_window) > F.rank().over(running_window),
        "_leading_seq": first(seq).over(running_window),
        "_months": collect_set(month_start(col(START_TIME_COLUMN))).over(
            running_window
        ),
    }
    ranked_df = df.withColumn("_marked", col("_first").eqNullSafe(True)).withColumns(
        window_columns
    )
    candidates_df = ranked_df.filter((rank <= 2) & ~is_flagged)

    # Promote a candidate if the flagged record has expired or has a higher `ingest_seq`. Both records' months change.
    is_promoted = (rank == 1) | (seq < col("_leading_seq"))
    observation = Observation()
    candidates_df = candidates_df.observe(
        observation,
        flatten(collect_set(when(is_promoted, col("_months")))).alias("months"),
    )
    second_ranked_df = candidates_df.filter((rank == 2) & ~col("_is_copy"))
    min_seq_df = broadcast_if_small(
        second_ranked_df.select("unique_key", least(seq, "_leading_seq").alias("_seq"))
    )
    return min_seq_df, set(observation.get["months"])


class TripWindow:
    """Prepared trips for a sliding window over the source, materialized in `folder`.

    All complete records in the window are stored, with each trip's first record flagged, so that a
    later duplicate can be promoted when the first expires. Each step writes its changed month
    partitions to its own directory and is committed once it appears in the completion log. Readers
    load each month of the current window from the latest step that wrote it. Records retain the
    zones assigned at ingestion, even if the zone map later changes.
    """

    def __init__(self, source: DataFrame, zones: DataFrame, folder: str):
        self._source = source
        self._folder = Folder(source.sparkSession, folder)
        self._zones = ZoneIndex(zones.withColumn("_zoned", lit(True)))
        self._ledger = CompletionLog(source.sparkSession, f"{folder}/finished")

    def bounds(self) -> tuple[date, date] | None:
        """Return the window bounds of the last committed step, or None if there is none."""
        steps = self._ledger.entries()
        return (
            tuple(map(date.fromisoformat, steps[-1].split("_")[1:])) if steps else None
        )

    def advance(self, start: date, end: date) -> None:
        """Advance the window to [`start`, `end`), reading only new source months. Both must be month starts."""
        if self.bounds() == (start, end):
            return
        old_start, old_end = self.bounds() or (start, start)
        if (
            (start.day, end.day) != (1, 1)
            or start > end
            or start < old_start
            or end < old_end
        ):
            raise ValueError(
                "a window consists of whole months, and moves only forward"
            )
        step_id = f"{len(self._ledger.entries()):06d}_{start}_{end}"
        with Workspace(self._source.sparkSession, "window") as workspace:
            new_df = workspace.stage(self._records_between(max(start, old_end), end))
            retained_partitions = {
                month: uri
                for month, uri in self._month_folders().items()
                if month >= start
            }
            if retained_partitions:
                min_seq_df, changed_months = _get_duplicates_and_changed_months(
                    self._with_stored(new_df, retained_partitions)
                )
            else:
                min_seq_df, changed_months = _get_duplicate_min_seq(new_df), set()

            is_first = coalesce(col("ingest_seq") == col("_seq"), lit(True))
            month = month_start(col(START_TIME_COLUMN))
            output_df = self._with_stored(
                new_df,
                {
                    key: uri
                    for key, uri in retained_partitions.items()
                    if key in changed_months
                },
            )
            flagged_df = output_df.join(min_seq_df, "unique_key", "left").withColumns(
                {"_first": is_first, "month": month}
            )
            sink_parquet(
                flagged_df.drop("_seq"), (self._folder / step_id).uri, ["month"]
            )
        self._ledger.record(step_id)
        log.info(
            "moved the window to %s until %s, rewriting %d months",
            start,
            end,
            len(changed_months & retained_partitions.keys()),
        )

    def read(self) -> DataFrame:
        """Return each trip's first complete record in the window, with one row per zone containing its pickup."""
        stored_df = self._with_stored(
            self._zoned(self._source.limit(0)), self._month_folders()
        )
        return stored_df.filter(col("_first") & col("_zoned")).drop("_first", "_zoned")

    def retired_folders(self) -> list[str]:
        """List expired and superseded partition directories. Readers no longer need them, so they can be deleted."""
        return sorted(
            {uri for _, uri in self._written()} - set(self._month_folders().values())
        )

    def _zoned(self, df: DataFrame) -> DataFrame:
        zoned_df = self._zones.join(
            get_complete_records(df), *PICKUP_COORDINATE_COLUMNS, "left"
        )
        return zoned_df.withColumn("_first", lit(None).cast("boolean"))

    def _records_between(self, start: date, end: date) -> DataFrame:
        time_bounds = (datetime.combine(day, time()) for day in (start, end))
        return self._zoned(
            scan_time_range(self._source, START_TIME_COLUMN, *time_bounds)
        )

    def _written(self) -> list[tuple[date, str]]:
        step_dirs = [self._folder / step_id for step_id in self._ledger.entries()]
        partitions = (
            (step, name)
            for step in step_dirs
            for name in step.names()
            if name.startswith("month=")
        )
        return [
            (date.fromisoformat(name.removeprefix("month=")), f"{step.uri}/{name}")
            for step, name in partitions
        ]

    def _month_folders(self) -> dict[date, str]:
        start, _ = self.bounds() or (date.min, None)
        return {month: uri for month, uri in self._written() if month >= start}

    @staticmethod
    def _with_stored(df: DataFrame, partition_paths: dict[date, str]) -> DataFrame:
        if not partition_paths:
            return df
        return df.unionByName(
            df.sparkSession.read.schema(df.schema).parquet(*partition_paths.values())
        )


def advance_trip_window(
    spark: SparkSession, data_dir: str, months: int = 2
) -> DataFrame:
    """Build a three-year window of prepared trips, advance it one month at a time and return its contents."""
    source_df, zones_df = (
        read_table(spark, data_dir, table) for table in ("taxi_trips", "zones")
    )
    window = TripWindow(source_df, zones_df, create_scratch_dir(spark, "trip-window"))
    for offset in range(months + 1):
        window.advance(
            add_months(EXTRACT_START.date(), offset),
            add_months(EXTRACT_END.date(), offset),
        )
    return window.read().drop("created_at", "updated_at")
