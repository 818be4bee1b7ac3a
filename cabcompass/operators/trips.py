"""Views of the prepared, zone-tagged trips used as inputs to the analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, expr, unix_micros
from pyspark.sql.types import StringType, TimestampType

from cabcompass.functions.evaluation import evaluate_once
from cabcompass.functions.times import EPOCH, parse_time_text, time_literal
from cabcompass.operators.dedup import dedup_keep_first
from cabcompass.schemas import END, LEFTOVER_COLUMNS, START_TIME_COLUMN


def _to_utc_timestamp(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return parse_time_text(col(name))
    if isinstance(data_type, TimestampType):
        return time_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(name)
    return col(name)


def cast_timestamps(
    df: DataFrame, columns: Sequence[str] = (START_TIME_COLUMN, END)
) -> DataFrame:
    """Cast string or timezone-aware columns to naive UTC timestamps. Unparseable strings become null."""
    return df.withColumns({name: _to_utc_timestamp(df, name) for name in columns})


def cast_and_filter_timestamps(
    df: DataFrame, columns: Sequence[str] = (START_TIME_COLUMN,)
) -> DataFrame:
    """Like `cast_timestamps`, but drop rows where any of `columns` is null or unparseable."""
    for name in columns:
        timestamp = _to_utc_timestamp(df, name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        df = df.withColumn(
            name, evaluate_once(timestamp) if is_string else timestamp
        ).filter(col(name).isNotNull())
    return df


def prepare_for_analysis(prepared_trips: DataFrame) -> DataFrame:
    """Cast timestamps, drop `LEFTOVER_COLUMNS` and add `day_of_week` (1 = Sunday, 7 = Saturday)."""
    return (
        cast_timestamps(prepared_trips)
        .drop(*LEFTOVER_COLUMNS)
        .withColumn("day_of_week", dayofweek(START_TIME_COLUMN))
    )


def filter_named_zones(prepared_trips: DataFrame) -> DataFrame:
    return prepared_trips.filter(col("name").isNotNull())


def zone_pickups(prepared_trips: DataFrame) -> DataFrame:
    """Return the rows used to compute zone rates: those with a zone name and a valid start timestamp."""
    return cast_and_filter_timestamps(filter_named_zones(prepared_trips))


def deduplicate_zoned_trips(zoned_trips: DataFrame) -> DataFrame:
    """Deduplicate trips that match overlapping zones, keeping the row with the lowest zone index."""
    return dedup_keep_first(zoned_trips, ["unique_key"], ["index_right"])
