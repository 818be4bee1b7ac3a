"""Data quality: duplicates, rejected records and implausible values in the raw trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from cabcompass.functions.missing import value_or_null
from cabcompass.operators import dedup
from cabcompass.operators.cleaning import (
    clean_trips,
    get_complete_records,
    plausibility_rules,
    get_rejected_records,
)
from cabcompass.operators.ordering import with_row_index
from cabcompass.operators.profile import value_counts
from cabcompass.plans.defaults import SEED
from cabcompass.schemas import TRIP_SCHEMA
from cabcompass.scratch import create_scratch_dir, stage
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)


def quarantine_rejects(
    records: DataFrame, zones: DataFrame, output_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the records rejected during preparation to Parquet; return them and their count per reason."""
    quarantined = sink_parquet(get_rejected_records(records, zones), output_path)
    counts_by_reason = dict(quarantined.groupBy("reason").count().collect())
    log.info("rejected records per reason: %s", counts_by_reason)
    return quarantined, counts_by_reason


def check_plausibility(records: DataFrame, invalid_records_path: str) -> DataFrame:
    """Count violations of each rule per company, and write the invalid records with their `broken_rules`."""
    require_columns(records, TRIP_SCHEMA)
    rules = plausibility_rules(records)
    is_invalid = greatest(*rules.values())
    broken_rules = array_compact(
        array([when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    sink_parquet(
        records.filter(is_invalid).withColumn("broken_rules", broken_rules),
        invalid_records_path,
    )
    return records.groupBy(value_or_null(records, "company").alias("company")).agg(
        count("*").alias("row_count"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
        count_if(is_invalid).alias("failing_rows"),
    )


def get_trip_duplicates(records: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Return one trip's complete records, numbered in ingestion order. Defaults to the most duplicated trip."""
    complete_records = get_complete_records(records)
    if unique_key is None:
        most_frequent = value_counts(complete_records, "unique_key").first()
        unique_key = most_frequent.unique_key if most_frequent else None
    duplicates = with_row_index(
        complete_records.filter(col("unique_key") == lit(unique_key)),
        ["ingest_seq"],
        "copy_no",
    )
    copy_no = (col("copy_no") + 1).cast("int").alias("copy_no")
    return duplicates.select(
        "ingest_seq", copy_no, *complete_records.drop("ingest_seq").columns
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected during preparation and return them with the rejection reason."""
    records, zones = (
        read_table(spark, data_dir, table) for table in ("taxi_trips", "zones")
    )
    rejected, _ = quarantine_rejects(
        records, zones, create_scratch_dir(spark, "rejected")
    )
    return rejected.select("ingest_seq", "unique_key", "reason", "first_seq")


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausibility rule violations per company. Cleaning does not enforce these rules."""
    return check_plausibility(
        read_table(spark, data_dir, "taxi_trips"),
        create_scratch_dir(spark, "implausible"),
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys with multiple complete records, and the columns in which those records differ."""
    return dedup.compare_duplicates(
        get_complete_records(read_table(spark, data_dir, "taxi_trips")),
        "unique_key",
        "ingest_seq",
    )


def most_repeated_trip_copies(
    spark: SparkSession, data_dir: str, unique_key: str | None = None
) -> DataFrame:
    """Return all complete records for `unique_key`, or for the most duplicated trip by default."""
    return get_trip_duplicates(read_table(spark, data_dir, "taxi_trips"), unique_key)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each trip's first complete record, and verify that no key is lost or still duplicated."""
    records = read_table(spark, data_dir, "taxi_trips")
    trips = stage(clean_trips(records), "deduplicated")
    dedup.check_one_row_per_key(get_complete_records(records), trips, ["unique_key"])
    return trips


def dedup_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Keep one random complete record per trip. The result is deterministic for a given seed."""
    complete_records = get_complete_records(read_table(spark, data_dir, "taxi_trips"))
    return dedup.dedup_random(complete_records, ["unique_key"], "ingest_seq", seed)
