"""Clean raw trip records and report rejection reasons."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cabcompass.functions.missing import all_present, is_present, named
from cabcompass.operators.dedup import dedup_keep_first, find_duplicate_keys
from cabcompass.operators.joins import lookup_join
from cabcompass.operators.spatial import ZoneIndex
from cabcompass.schemas import (
    AREA_COLUMNS,
    END,
    PICKUP_COORDINATE_COLUMNS,
    START_TIME_COLUMN,
)

# Columns checked first for missing values, in order, mapped to their rejection reasons.
POSITION_CHECKS = {"dropoff_location": "no_dropoff", "pickup_latitude": "no_pickup"}

# Totals have cent precision, so a sum is invalid if it differs by more than half a cent.
SUM_TOLERANCE = 0.005


def drop_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of `columns` (all columns by default)."""
    return df.filter(all_present(df, df.columns if columns is None else columns))


def is_complete(records: DataFrame) -> Column:
    """Check that a record has no missing values outside the tract and area columns. Unknown columns are checked too."""
    return all_present(
        records, (name for name in records.columns if name not in AREA_COLUMNS)
    )


def get_complete_records(records: DataFrame) -> DataFrame:
    """Return complete records without the tract and area columns. Duplicate keys are retained."""
    return drop_missing(records.drop(*AREA_COLUMNS))


def get_incomplete_records(records: DataFrame) -> DataFrame:
    """Return the records that `get_complete_records` filters out, with all of their columns."""
    return records.filter(~is_complete(records))


def clean_trips(records: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Return each trip's first complete record. Incomplete records are dropped before deduplication."""
    return dedup_keep_first(get_complete_records(records), ["unique_key"], [order_by])


def get_rejected_records(
    records: DataFrame, zones: DataFrame, order_by: str = "ingest_seq"
) -> DataFrame:
    """Return the records rejected during preparation, with the first `reason` that applies.

    For duplicates, `first_seq` identifies the record that was retained.
    """
    duplicate_keys = find_duplicate_keys(
        get_complete_records(records),
        ["unique_key"],
        F.min(order_by).alias("first_seq"),
    )
    reason = coalesce(
        *(
            when(~is_present(records, column), reason)
            for column, reason in POSITION_CHECKS.items()
        ),
        when(~is_complete(records), "incomplete"),
        when(col("first_seq") < col(order_by), "duplicate"),
    )
    labelled = lookup_join(
        records, duplicate_keys.drop("copies"), ["unique_key"], order_by, "left"
    )
    labelled = labelled.withColumn("reason", reason)
    rejected = ZoneIndex(zones.select("geometry")).join(
        labelled, *PICKUP_COORDINATE_COLUMNS, "left_anti", only=col("reason").isNull()
    )
    return rejected.select(
        *map(named, records.columns),
        coalesce("reason", lit("no_zone")).alias("reason"),
        when(col("reason") == "duplicate", col("first_seq")).alias("first_seq"),
    )


def plausibility_rules(records: DataFrame) -> dict[str, Column]:
    """Return a violation predicate for each rule, keyed by name. Missing values do not count as violations."""
    longitude, latitude = map(col, PICKUP_COORDINATE_COLUMNS)
    out_of_range = (F.abs(latitude) > 90) | (F.abs(longitude) > 180)
    expected_total = col("fare") + col("tips") + col("extras")
    rules = {
        "no_duration": (["trip_seconds"], col("trip_seconds") <= 0),
        "negative_total": (["trip_total"], col("trip_total") < 0),
        "ends_before_start": (
            [START_TIME_COLUMN, END],
            col(END) < col(START_TIME_COLUMN),
        ),
        "wrong_sum": (
            ["trip_total", "fare", "tips", "extras"],
            F.abs(col("trip_total") - expected_total) > SUM_TOLERANCE,
        ),
        "bad_pickup": (
            PICKUP_COORDINATE_COLUMNS,
            out_of_range | ((latitude == 0) & (longitude == 0)),
        ),
    }
    return {
        name: all_present(records, columns) & is_violated
        for name, (columns, is_violated) in rules.items()
    }
