"""Extract: copy a time range of trips from the source to a CSV staging directory."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from cabcompass.errors import ReconciliationError
from cabcompass.files import Folder, CompletionLog
from cabcompass.functions.times import DAY, month_start, to_utc
from cabcompass.operators.ordering import head, get_ordered_page, with_row_index
from cabcompass.plans.defaults import (
    EXTRACT_END,
    EXTRACT_START,
    PAGE_ROWS,
    PREVIEW_ROWS,
)
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import create_scratch_dir
from cabcompass.sources.csv import read_export, sink_csv
from cabcompass.sources.tables import read_table, scan_time_range

log = logging.getLogger(__name__)

# Start times are rounded and often tie; the source row number is the tiebreaker that makes the sort deterministic.
START_ORDER = (START_TIME_COLUMN, "ingest_seq")

_LABEL_FORMAT = "%Y%m%dT%H%M%S%f"


def range_label(start: datetime, end: datetime) -> str:
    """Format a time range as a file name that sorts chronologically."""
    return f"{to_utc(start):{_LABEL_FORMAT}}-{to_utc(end):{_LABEL_FORMAT}}"


def export_time_range(
    source: DataFrame, start: datetime, end: datetime, destination: str
) -> DataFrame:
    """Overwrite `destination` with the trips in `[start, end)`, sorted by start time, and read them back."""
    trips = scan_time_range(source, START_TIME_COLUMN, start, end)
    sink_csv(
        trips.orderBy(*(name for name in START_ORDER if name in trips.columns)),
        destination,
    )
    return read_export(source.sparkSession, destination, source.schema)


class ResumableExport:
    """A batched export that can be interrupted at any point and resumed.

    Batches are split by start time rather than row offset, so rows that tie on a boundary are never
    skipped or duplicated. A batch is committed once it is recorded in the completion log.
    An uncommitted batch is never read, and the next run overwrites it.
    """

    def __init__(
        self, source: DataFrame, start: datetime, end: datetime, destination: str
    ):
        self.source = source
        self.start, self.end = to_utc(start), to_utc(end)
        self.destination = destination
        self._ledger = CompletionLog(
            source.sparkSession, f"{destination}/_finished/{range_label(start, end)}"
        )

    def exported_until(self) -> datetime:
        """Return the end time of the last committed batch, or `start` if there is none."""
        committed_batches = self._ledger.entries()
        return (
            datetime.strptime(committed_batches[-1].split("-")[1], _LABEL_FORMAT)
            if committed_batches
            else self.start
        )

    def run(
        self,
        batch_interval: timedelta = 30 * DAY,
        max_batches: int | None = None,
        fresh: bool = False,
    ) -> bool:
        """Export up to `max_batches` pending batches and return whether the export is complete.

        Existing output is overwritten if it covers a different time range, or if `fresh` is set.
        """
        if batch_interval <= timedelta():
            raise ValueError("batch_span must be positive")
        batch_start = self.start if fresh else self.exported_until()
        batches_written = 0
        while batch_start < self.end and batches_written != max_batches:
            batch_end = min(batch_start + batch_interval, self.end)
            self._export_batch(batch_start, batch_end)
            batch_start = batch_end
            batches_written = batches_written + 1
        if batch_start < self.end:
            return False
        self._check_row_count()
        return True

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        batch_dirs = [self._batch_folder(label) for label in self._ledger.entries()]
        return (
            read_export(self.source.sparkSession, batch_dirs, self.source.schema)
            if batch_dirs
            else self.source.limit(0)
        )

    def _export_batch(self, batch_start: datetime, batch_end: datetime) -> None:
        batch = scan_time_range(self.source, START_TIME_COLUMN, batch_start, batch_end)
        label = range_label(batch_start, batch_end)
        if batch_start == self.start:
            # Write the first batch as the dataset's only partition to overwrite any previous output.
            first_batch = batch.withColumn(
                "batch", lit(f"{batch_start:{_LABEL_FORMAT}}")
            )
            sink_csv(first_batch, self.destination, partition_by=("batch",))
            Folder(batch.sparkSession, self._batch_folder(label)).create()
        else:
            sink_csv(batch, self._batch_folder(label))
        self._ledger.record(label)
        log.info("exported trips from %s up to %s", batch_start, batch_end)

    def _batch_folder(self, label: str) -> str:
        return f"{self.destination}/batch={label.split('-')[0]}"

    def _check_row_count(self) -> None:
        expected = scan_time_range(
            self.source, START_TIME_COLUMN, self.start, self.end
        ).count()
        actual = self.read().count()
        if actual != expected:
            raise ReconciliationError(
                f"{self.destination} holds {actual} rows, but the source has {expected}"
            )


def trips_in_extract_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that start within the extract time range."""
    return scan_time_range(
        read_table(spark, data_dir, "taxi_trips"),
        START_TIME_COLUMN,
        EXTRACT_START,
        EXTRACT_END,
    )


def extract_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three years of raw trips to CSV and read them back."""
    source = read_table(spark, data_dir, "taxi_trips")
    return export_time_range(
        source, EXTRACT_START, EXTRACT_END, create_scratch_dir(spark, "extract")
    )


def extract_trips_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an export after its first batch, resume it, and return its monthly row counts."""
    source = read_table(spark, data_dir, "taxi_trips")
    output_dir = create_scratch_dir(spark, "extract")
    ResumableExport(source, EXTRACT_START, EXTRACT_END, output_dir).run(
        365 * DAY, max_batches=1
    )
    resumed_export = ResumableExport(source, EXTRACT_START, EXTRACT_END, output_dir)
    resumed_export.run(365 * DAY)
    return (
        resumed_export.read()
        .groupBy(month_start(col(START_TIME_COLUMN)).alias("start_month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingest_seq").alias("distinct_rows"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
    )


def ordered_trip_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Assign a row offset and page number to each trip in the extract range, ordered by start time."""
    trips = trips_in_extract_range(spark, data_dir).select(
        "ingest_seq", "unique_key", START_TIME_COLUMN
    )
    indexed_trips = with_row_index(trips, START_ORDER, "row_offset")
    return indexed_trips.withColumn("page_no", floor(col("row_offset") / page_size))


def trip_page(
    spark: SparkSession, data_dir: str, limit: int = 500, offset: int = 500
) -> DataFrame:
    """Return one page of the extract range with all columns. Defaults to the second page."""
    return get_ordered_page(
        trips_in_extract_range(spark, data_dir), START_ORDER, limit, offset
    )


def first_trips(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` raw trips in file order as a preview."""
    return head(read_table(spark, data_dir, "taxi_trips"), limit, ["ingest_seq"])
