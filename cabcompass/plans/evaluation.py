"""Hourly zone scores, and evaluation of their accuracy and stability."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from cabcompass.functions.times import HOUR, time_bucket_start, time_literal
from cabcompass.models.bootstrap import paid_rate_intervals
from cabcompass.models.cohort_weights import fit_weights, hourly_observations
from cabcompass.operators.cohorts import (
    COHORTS,
    ScoringConfig,
    cohort_filters,
    filter_cohort_trips,
    label_cohorts,
)
from cabcompass.operators.history import ZoneHistory
from cabcompass.operators.ordering import top_k_per_group
from cabcompass.operators.scoring import (
    ranking_order,
    blended_columns,
    cohort_aggregates,
    cohort_rates,
)
from cabcompass.operators.trips import filter_named_zones, cast_and_filter_timestamps
from cabcompass.plans.defaults import AS_OF, SEED
from cabcompass.scratch import checkpoint_and_measure, create_scratch_dir
from cabcompass.sources.parquet import sink_parquet
from cabcompass.sources.tables import read_table

LOOKUP_WEEK = (date(2023, 10, 16), date(2023, 10, 22))
BACKTEST_HOURS = (datetime(2023, 1, 1), datetime(2023, 10, 31, 23))
LOOKBACKS_IN_WEEKS = (4, 10)


def generate_hourly_timestamps(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Generate hourly `as_of` timestamps from `start` to `end`, inclusive."""
    hour_offsets = spark.range((end - start) // HOUR + 1)
    return hour_offsets.select(
        (time_literal(start) + lit(HOUR) * col("id")).alias("as_of")
    )


def store_potential_lookup(
    history: ZoneHistory, start_date: date, end_date: date, destination: str
) -> DataFrame:
    """Write each zone's revenue potential at half past every hour, overwriting only the given date partitions."""
    spark = history.totals.sparkSession
    timestamps = generate_hourly_timestamps(
        spark,
        datetime.combine(start_date, time(0, 30)),
        datetime.combine(end_date, time(23, 30)),
    )
    scores = history.potential_at(timestamps).withColumn("date", to_date("as_of"))
    scores, metrics = checkpoint_and_measure(
        scores, days=array_join(collect_set(col("date").cast("string")), " ")
    )
    sink_parquet(scores, destination, ["date"], keep_other_partitions=True)
    # Clear stale partitions for dates that no longer have any scores.
    for day in (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        if day.isoformat() not in metrics["days"]:
            sink_parquet(scores.drop("date").limit(0), f"{destination}/date={day}")
    lookup = spark.read.schema(scores.schema).parquet(destination)
    return lookup.filter(col("date").between(start_date, end_date)).drop("date")


def backtest(history: ZoneHistory, start: datetime, end: datetime) -> DataFrame:
    """For each hour, compare the top-ranked zone's revenue in the next hour with the highest revenue of any zone."""
    scores = history.potential_at(
        generate_hourly_timestamps(history.totals.sparkSession, start, end)
    )
    valid_scores = scores.filter(col("revenue_potential").isNotNull())
    top_zones = top_k_per_group(
        valid_scores, ["as_of"], ranking_order("revenue_potential"), 1
    )

    hour_start = time_bucket_start(col("as_of") - timedelta(microseconds=1), HOUR)
    by_zone_hour = history.totals.groupBy(
        hour_start.alias("as_of"), col("name").alias("zone")
    )
    hourly_revenue = by_zone_hour.agg(F.sum("paid").alias("paid"))
    realised_revenue = F.max(when(col("zone") == col("name"), col("paid")))
    return (
        top_zones.join(hourly_revenue, "as_of", "left")
        .groupBy("as_of", "name", "revenue_potential")
        .agg(
            realised_revenue.alias("realised_total"), F.max("paid").alias("best_total")
        )
        .na.fill(0.0, ["realised_total", "best_total"])
    )


def best_zone_by_setting(
    pickups: DataFrame, as_of: datetime, lookbacks: tuple[int, ...]
) -> DataFrame:
    """Return the top zone for each lookback and set of cohort weights (positive multiples of 0.1 that sum to 1)."""
    filters = {
        weeks: cohort_filters(as_of, ScoringConfig(lookback_weeks=weeks))
        for weeks in lookbacks
    }
    max_lookback_filters = filters[max(lookbacks)]
    is_recent = coalesce(
        *(
            when(col("lookback_weeks") == weeks, filters[weeks]["recent"])
            for weeks in lookbacks
        )
    )
    cohort_metrics = (
        filter_cohort_trips(
            pickups, as_of, ScoringConfig(lookback_weeks=max(lookbacks))
        )
        .withColumn("lookback_weeks", explode(lit(list(lookbacks))))
        .groupBy("lookback_weeks", "name")
        .agg(*cohort_aggregates({**max_lookback_filters, "recent": is_recent}))
        .withColumns(cohort_rates())
    )
    weight_columns = [f"{cohort}_tenths" for cohort in COHORTS]
    grid_scores = (
        cohort_metrics.withColumn("recent_tenths", explode(sequence(lit(1), lit(8))))
        .withColumn(
            "weekday_tenths", explode(sequence(lit(1), 9 - col("recent_tenths")))
        )
        .withColumn("date_tenths", 10 - col("recent_tenths") - col("weekday_tenths"))
        .withColumns(blended_columns([col(name) / 10 for name in weight_columns]))
        .filter(col("revenue_potential").isNotNull())
        .select("lookback_weeks", *weight_columns, "name", "revenue_potential")
    )
    return top_k_per_group(
        grid_scores,
        ["lookback_weeks", *weight_columns],
        ranking_order("revenue_potential"),
        1,
    ).drop("rank")


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_named_zones(read_table(spark, data_dir, "zoned_trips"))


def hourly_zone_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of each zone's hourly revenue potential for one week and read it back."""
    return store_potential_lookup(
        ZoneHistory(_pickups(spark, data_dir)),
        *LOOKUP_WEEK,
        create_scratch_dir(spark, "lookup"),
    )


def backtest_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly zone scores against the revenue earned in the following hour."""
    return backtest(ZoneHistory(_pickups(spark, data_dir)), *BACKTEST_HOURS)


def weight_sensitivity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how the top-ranked zone varies with the cohort weights and the lookback window."""
    return best_zone_by_setting(_pickups(spark, data_dir), as_of, LOOKBACKS_IN_WEEKS)


def cohort_rate_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bootstrap 90% confidence intervals for cohort paid rates to expose zones that rank high on a few outliers."""
    valid_pickups = _pickups(spark, data_dir).filter(col("trip_seconds") > 0)
    return paid_rate_intervals(
        label_cohorts(valid_pickups, as_of),
        ["cohort", "name"],
        ["unique_key", "index_right"],
        SEED,
    )


def fit_cohort_weights(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Fit the cohort weights that best predict the hourly paid rates in `year`."""
    return fit_weights(
        hourly_observations(cast_and_filter_timestamps(_pickups(spark, data_dir)), year)
    )
