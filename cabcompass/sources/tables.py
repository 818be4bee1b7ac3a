"""Helpers for reading and validating input tables and writing managed catalog tables."""

import hashlib
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from cabcompass.errors import SchemaMismatch
from cabcompass.files import Folder
from cabcompass.functions.missing import named
from cabcompass.functions.times import to_utc
from cabcompass.scratch import create_scratch_dir
from cabcompass.session import run_concurrently

_MIN_BYTES_PER_TASK = 64 << 10
_BYTES_PER_SPLIT = 16 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its source files at `path` are too small to provide one input split per core.

    Text compresses so well that a single split can take minutes to parse. Larger tables are not shuffled.
    """
    size_bytes = Folder(df.sparkSession, path).size_in_bytes()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _BYTES_PER_SPLIT
        else df
    )


def read_table_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of text that is expensive to parse, repartitioning small inputs for parallelism."""
    return repartition_small_input(
        read_table(spark, data_dir, table), table_path(data_dir, table)
    )


def scan_time_range(
    df: DataFrame, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows with `start <= time < end` from any Spark data source.

    The bounds are cast to the column's type to allow predicate pushdown.
    """
    time_type = df.schema[time_column].dataType
    lower, upper = (
        lit(f"{to_utc(bound).isoformat(' ')}+00:00").cast(time_type)
        for bound in (start, end)
    )
    return df.filter((col(time_column) >= lower) & (col(time_column) < upper))


def fingerprint(df: DataFrame) -> str:
    """Return a short hash of a table's schema and contents, independent of row order."""
    columns = [named(name) for name in df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    totals = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((df.dtypes, *totals)).encode()).hexdigest()[:16]


def require_column_names(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `SchemaMismatch` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaMismatch(f"the input lacks {', '.join(missing)}")


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatch` listing any expected columns that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database for one run in the shared scratch space."""
    database = f"cabcompass_{uuid.uuid4().hex}"
    location = (
        create_scratch_dir(spark, "tables").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return database


def sink_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite a managed table, even if `df` is empty, and read it back from the catalog."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def overwrite_tables(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several managed tables in one database concurrently."""
    writes = [
        partial(sink_table, df, f"{database}.{table}") for table, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))
