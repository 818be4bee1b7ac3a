"""Forecast daily pickups per zone.

    pickups = zone share * recent citywide level * weekday factor * seasonal factor

Most zones have few trips per day, so only the share is estimated per zone. The factors are estimated
citywide, so annual events are also reflected in low-volume zones.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    weekday,
    when,
)

from cabcompass.functions.times import DAY
from cabcompass.models.evaluated import EvaluationResult
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

# Window length for the level (mean daily trips). Whole weeks give every weekday equal weight.
LEVEL_DAYS = 26 * 7

# Pseudocount added to both observed and expected trips to shrink each factor towards 1.
PRIOR_TRIPS = 10.0


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (coalesce(observed, lit(0)) + PRIOR_TRIPS) / (
        coalesce(expected, lit(0)) + PRIOR_TRIPS
    )


def _forecast_city_trips(
    city_daily: DataFrame,
    history_start: date,
    total_trips: int,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Forecast `city_trips` for each `forecast_date` from citywide `trips` per `day` since `history_start`."""
    spark = city_daily.sparkSession
    day = col("day")
    years_back = col("years_back")

    weekday_totals = city_daily.groupBy(weekday(day).alias("weekday")).agg(
        F.sum("trips").alias("trips")
    )
    weekday_occurrences = ceil(
        (
            (start_date - history_start).days
            - pmod(col("weekday") - history_start.weekday(), 7)
        )
        / 7
    )
    weekdays = (
        spark.range(7, numPartitions=1)
        .toDF("weekday")
        .join(weekday_totals, "weekday", "left")
    )
    uniform_trips = (
        weekday_occurrences * total_trips / (start_date - history_start).days
    )
    weekdays = weekdays.select(
        "weekday", _smoothed_ratio(col("trips"), uniform_trips).alias("factor")
    )

    shifted_start = add_months(lit(start_date), -12 * years_back)
    covered_days = least(datediff(shifted_start, lit(history_start)), lit(LEVEL_DAYS))
    in_level_window = datediff(shifted_start, day).between(1, LEVEL_DAYS)
    levels = (
        city_daily.withColumn(
            "years_back",
            explode(sequence(lit(0), lit(start_date.year - history_start.year))),
        )
        .filter(covered_days > 0)
        .groupBy(years_back)
        .agg(
            (
                F.sum(when(in_level_window, col("trips")).otherwise(0)) / covered_days
            ).alias("level")
        )
    )

    # Compare each date with the same date in prior years and, at half weight, with the adjacent days.
    reference_days = (
        levels.withColumn(
            "forecast_date", explode(sequence(lit(start_date), lit(end_date)))
        )
        .withColumn("beside", explode(lit([-1, 0, 1])))
        .withColumn(
            "day",
            date_add(add_months("forecast_date", -12 * years_back), col("beside")),
        )
        .join(weekdays, weekday(day) == col("weekday"))
        .join(city_daily, "day", "left")
    )
    expected_trips = col("level") * col("factor")
    weight = when(
        (day < lit(start_date)) & (years_back > 0) & (expected_trips > 0),
        1 - F.abs("beside") / 2,
    )
    seasonal_factor = _smoothed_ratio(
        F.sum(weight * col("trips")), F.sum(weight * expected_trips)
    )
    base_forecast = F.max(
        when((years_back == 0) & (col("beside") == 0), expected_trips)
    )
    return reference_days.groupBy("forecast_date").agg(
        (base_forecast * seasonal_factor).alias("city_trips")
    )


def forecast_pickups(
    pickups: DataFrame, start_date: date, end_date: date
) -> EvaluationResult:
    """Forecast daily pickups from `start_date` through `end_date` using earlier data, and evaluate against actuals.

    Errors are mean squared errors. The baseline predicts each zone's historical daily mean.
    """
    day = col("day")
    is_history = day < lit(start_date)
    daily = pickups.groupBy("name", to_date(START_TIME_COLUMN).alias("day")).agg(
        count("*").alias("trips")
    )
    daily, metrics = checkpoint_and_measure(
        daily,
        began=F.min(when(is_history, day)),
        total=F.sum(when(is_history, col("trips"))),
    )
    history_start = metrics["began"] or start_date - DAY
    total_trips = metrics["total"] or 1

    city_daily = checkpoint(
        daily.filter(is_history).groupBy(day).agg(F.sum("trips").alias("trips"))
    )
    zone_totals = (
        daily.filter(is_history).groupBy("name").agg(F.sum("trips").alias("zone_trips"))
    )
    predictions = (
        zone_totals.withColumn(
            "forecast_date", explode(sequence(lit(start_date), lit(end_date)))
        )
        .join(
            _forecast_city_trips(
                city_daily, history_start, total_trips, start_date, end_date
            ),
            "forecast_date",
        )
        .join(
            daily.withColumnRenamed("day", "forecast_date"),
            ["name", "forecast_date"],
            "left",
        )
        .select(
            "name",
            "forecast_date",
            coalesce("trips", lit(0)).alias("actual_trips"),
            (col("city_trips") * col("zone_trips") / total_trips).alias(
                "predicted_trips"
            ),
            (col("zone_trips") / (start_date - history_start).days).alias("baseline"),
        )
    )

    def mean_squared_error(prediction_column: str) -> Column:
        return avg(F.pow(col(prediction_column) - col("actual_trips"), 2))

    predictions, errors = checkpoint_and_measure(
        predictions,
        model=mean_squared_error("predicted_trips"),
        baseline=mean_squared_error("baseline"),
    )
    log.info(
        "mean squared error of daily pickups: model %s, baseline %s",
        errors["model"],
        errors["baseline"],
    )
    return EvaluationResult(
        predictions.drop("baseline"), errors["model"], errors["baseline"]
    )
