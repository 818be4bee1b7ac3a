"""Helpers for writing Parquet datasets and publishing validated copies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabcompass.errors import ReconciliationError
from cabcompass.files import Folder
from cabcompass.sources.tables import require_columns


def sink_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    gather: bool = True,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the dataset at `path` and return a DataFrame that reads it back.

    With `gather`, rows are first rebalanced by the partition columns. This avoids writing many
    small files per partition and splits skewed partitions across tasks. With
    `keep_other_partitions`, only partitions present in `df` are replaced (dynamic partition overwrite).
    """
    Folder(df.sparkSession, path).require_replaceable()
    output_df = df.hint("rebalance", *partition_by) if partition_by and gather else df
    (
        output_df.write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_dataset(
    df: DataFrame, destination: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Copy a dataset to any URI, validate the copy's schema and row count, and return the copy.

    Executors write directly to the destination. Credentials come from the cluster's Hadoop
    configuration.
    """
    published_df = sink_parquet(df, destination, partition_by)
    expected_count = df.count()
    actual_count = published_df.count()
    if actual_count != expected_count:
        raise ReconciliationError(
            f"{destination} holds {actual_count} rows, but its source has {expected_count}"
        )
    if actual_count:
        require_columns(
            df.sparkSession.read.parquet(destination), df.drop(*partition_by).schema
        )
    return published_df
