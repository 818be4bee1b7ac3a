"""Reports on earnings, demand and working time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    dayofweek,
    explode,
    greatest,
    grouping,
    hour,
    inline,
    lit,
    month,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from cabcompass.functions.rates import (
    MEASURES,
    PAID_RATE,
    per_minute,
    rate_columns,
    trip_aggregates,
)
from cabcompass.functions.times import epoch_day, minutes_between, month_start
from cabcompass.operators.cleaning import clean_trips
from cabcompass.operators.cohorts import DEFAULT_SCORING
from cabcompass.operators.quantiles import exact_quantiles, value_distribution
from cabcompass.operators.timeline import sessionize, with_lag
from cabcompass.operators.trips import (
    filter_named_zones,
    deduplicate_zoned_trips,
    cast_and_filter_timestamps,
    zone_pickups,
)
from cabcompass.schemas import END, START_TIME_COLUMN
from cabcompass.scratch import checkpoint_and_measure
from cabcompass.sources.tables import read_table

# A taxi that is idle for longer than this is considered off duty.
OFF_DUTY_GAP = timedelta(minutes=120)


def compute_trailing_rates(pickups: DataFrame, lookback_days: int) -> DataFrame:
    """Compute rolling rates per zone and hour of day, over each date with trips and the preceding `lookback_days`."""
    hourly = pickups.groupBy(
        "name",
        to_date(START_TIME_COLUMN).alias("start_date"),
        hour(START_TIME_COLUMN).alias("start_hour"),
    )
    window = (
        Window.partitionBy("name", "start_hour")
        .orderBy(epoch_day(col("start_date")))
        .rangeBetween(-lookback_days, 0)
    )
    rolling_totals = hourly.agg(*trip_aggregates()).withColumns(
        {measure: F.sum(measure).over(window) for measure in MEASURES}
    )
    return rolling_totals.select(
        "name", "start_date", "start_hour", "trips", *rate_columns()
    )


def compute_weekly_profile(pickups: DataFrame) -> DataFrame:
    """Compute each zone's mean trips and earnings for all 168 hours of the week, over the input's date range."""
    hour_of_week = (
        (dayofweek(START_TIME_COLUMN) - 1) * 24 + hour(START_TIME_COLUMN)
    ).alias("slot")
    start_date = to_date(START_TIME_COLUMN)
    slot_totals = pickups.groupBy("name", hour_of_week).agg(
        *trip_aggregates(),
        F.min(start_date).alias("first"),
        F.max(start_date).alias("last")
    )
    slot_totals, period = checkpoint_and_measure(
        slot_totals,
        first_weekday=dayofweek(F.min("first")),
        days=datediff(F.max("last"), F.min("first")) + 1,
    )
    slot_spine = (
        slot_totals.select("name")
        .distinct()
        .withColumn("slot", explode(sequence(lit(0), lit(7 * 24 - 1))))
    )
    dense_totals = slot_spine.join(slot_totals, ["name", "slot"], "left").na.fill(
        0, ["trips", "paid"]
    )

    weekday = (col("slot") / 24).cast("int") + 1
    weekday_offset = pmod(weekday - lit(period["first_weekday"]), 7)
    weekday_count = greatest(ceil((lit(period["days"]) - weekday_offset) / 7), lit(1))
    return dense_totals.select(
        "name",
        weekday.alias("day_of_week"),
        (col("slot") % 24).alias("start_hour"),
        "trips",
        (col("trips") / weekday_count).alias("trips_per_hour"),
        (col("paid") / weekday_count).alias("paid_per_hour"),
    )


def compute_earnings_rollup(pickups: DataFrame) -> DataFrame:
    """Roll up row count, distinct trips and taxis, earnings and paid rate by zone, year and month, and citywide."""
    with_year_month = pickups.withColumns(
        {"start_year": year(START_TIME_COLUMN), "start_month": month(START_TIME_COLUMN)}
    )
    level = (
        when(grouping("name") == 1, "all")
        .when(grouping("start_year") == 1, "zone")
        .when(grouping("start_month") == 1, "year")
        .otherwise("month")
    )
    rollup = with_year_month.rollup("name", "start_year", "start_month").agg(
        level.alias("level"),
        count("*").alias("row_count"),
        count_distinct("unique_key").alias("trip_count"),
        count_distinct("taxi_id").alias("taxi_count"),
        F.sum("trip_total").alias("total_paid"),
        per_minute(F.sum("trip_total"), F.sum("trip_seconds")).alias(PAID_RATE),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def compare_year_over_year(pickups: DataFrame) -> DataFrame:
    """Compare each zone's monthly trips and paid rate with the same month exactly one year earlier."""
    monthly = pickups.groupBy(
        "name", month_start(col(START_TIME_COLUMN)).alias("start_month")
    ).agg(*trip_aggregates())
    prior_year_window = (
        Window.partitionBy("name", month("start_month"))
        .orderBy(year("start_month"))
        .rangeBetween(-1, -1)
    )
    paid_rate = per_minute("paid", "seconds")
    return monthly.select(
        "name",
        "start_month",
        "trips",
        paid_rate.alias(PAID_RATE),
        coalesce(F.max("trips").over(prior_year_window), lit(0)).alias("prior_trips"),
        F.max(paid_rate).over(prior_year_window).alias("prior_paid_per_minute"),
    ).withColumn("trips_ratio", try_divide("trips", "prior_trips"))


def sessionize_shifts(trips: DataFrame, max_gap: timedelta = OFF_DUTY_GAP) -> DataFrame:
    """Sessionize each taxi's trips into shifts, with earnings per hour from the first pickup to the last dropoff."""
    intervals = trips.filter(col(END) >= col(START_TIME_COLUMN)).select(
        "taxi_id",
        col(START_TIME_COLUMN).alias("shift_start"),
        col(END).alias("shift_end"),
        lit(1).alias("trips"),
        col("trip_total").alias("total_paid"),
        col("trip_seconds").alias("busy_seconds"),
    )
    shifts = sessionize(
        intervals,
        "taxi_id",
        "shift_start",
        "shift_end",
        max_gap,
        ["trips", "total_paid", "busy_seconds"],
    )
    shift_hours = minutes_between(col("shift_start"), col("shift_end")) / 60
    return shifts.withColumn("paid_per_hour", try_divide("total_paid", shift_hours))


def compute_pickup_wait_times(
    zoned_trips: DataFrame, max_wait: timedelta = OFF_DUTY_GAP
) -> DataFrame:
    """Compute the mean and median minutes from a taxi's previous dropoff to its pickup, per zone and hour of day."""
    trips = cast_and_filter_timestamps(
        deduplicate_zoned_trips(zoned_trips), [START_TIME_COLUMN, END]
    )
    trip_groups = trips.groupBy("taxi_id", START_TIME_COLUMN, END, "name").agg(
        F.min("unique_key").alias("key"), count("*").alias("rows")
    )
    with_previous_end = with_lag(
        trip_groups, "taxi_id", [START_TIME_COLUMN, END, "key"], END, "previous_end"
    )

    # When a taxi's trips share timestamps, the previous dropoff for all but the first equals their own end time.
    first_trip = struct(col("previous_end").alias("idle_since"), lit(1).alias("trips"))
    remaining_trips = struct(
        col(END).alias("idle_since"), (col("rows") - 1).alias("trips")
    )
    gaps = filter_named_zones(with_previous_end).select(
        "name", START_TIME_COLUMN, inline(array(first_trip, remaining_trips))
    )
    is_valid_wait = (col(START_TIME_COLUMN) - col("idle_since")).between(
        timedelta(), max_wait
    ) & (col("trips") > 0)
    valid_waits = gaps.filter(is_valid_wait).withColumn(
        "start_hour", hour(START_TIME_COLUMN)
    )
    wait_minutes = minutes_between(col("idle_since"), col(START_TIME_COLUMN))
    distribution = value_distribution(
        valid_waits, ["name", "start_hour"], wait_minutes, frequency=col("trips")
    )
    wait_stats = exact_quantiles(distribution, {"median_wait_minutes": 0.5})
    return wait_stats.withColumnsRenamed(
        {"value_count": "waits", "mean_value": "mean_wait_minutes"}
    )


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pickups(read_table(spark, data_dir, "zoned_trips"))


def rolling_recent_rates(
    spark: SparkSession, data_dir: str, weeks: int = DEFAULT_SCORING.lookback_weeks
) -> DataFrame:
    """Compute the recent cohort's rates over time as rolling rates per zone, date and hour."""
    return compute_trailing_rates(_pickups(spark, data_dir), 7 * weeks)


def zone_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per clock hour by zone, weekday and hour, which rides per trip minute does not measure."""
    return compute_weekly_profile(_pickups(spark, data_dir))


def zone_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate earnings by zone, year and month, with subtotals and a citywide total."""
    return compute_earnings_rollup(_pickups(spark, data_dir))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly metrics year over year."""
    return compare_year_over_year(_pickups(spark, data_dir))


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the cleaned trips into shifts to compute earnings per hour, including idle time."""
    return sessionize_shifts(clean_trips(read_table(spark, data_dir, "taxi_trips")))


def wait_for_next_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi idle time before a pickup, by zone and hour of day."""
    return compute_pickup_wait_times(read_table(spark, data_dir, "zoned_trips"))
