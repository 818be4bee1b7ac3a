"""Fit cohort weights to historical data by constrained least squares (non-negative weights that sum to 1)."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    greatest,
    hour,
    lit,
    month,
    to_date,
    transform,
    weekday,
)

from cabcompass.functions.rates import per_minute, trip_aggregates
from cabcompass.functions.times import epoch_day
from cabcompass.operators.cohorts import COHORTS, DEFAULT_SCORING, ScoringConfig
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import checkpoint

_COHORT_INDICES = range(len(COHORTS))


def hourly_observations(
    pickups: DataFrame, year: int, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return the paid rate (`target`) and each cohort's prior rate (0 if missing) per zone and hour of `year`."""
    day = col("day")
    by_hour = pickups.groupBy(
        "name",
        to_date(START_TIME_COLUMN).alias("day"),
        hour(START_TIME_COLUMN).alias("hour"),
    )
    date_parts = {
        "month": month(day),
        "day_of_week": weekday(day),
        "day_of_month": dayofmonth(day),
    }
    hourly = checkpoint(by_hour.agg(*trip_aggregates())).withColumns(date_parts)

    lookback_days = 7 * scoring.lookback_weeks
    lookback_window = (
        Window.partitionBy("name", "hour")
        .orderBy(epoch_day(day))
        .rangeBetween(-lookback_days, -1)
    )
    recent_rate = per_minute(
        F.sum("paid").over(lookback_window), F.sum("seconds").over(lookback_window)
    )
    observations = (
        hourly.filter(F.year(date_add(day, lookback_days)) >= year)
        .withColumns({"target": per_minute("paid", "seconds"), "recent": recent_rate})
        .filter((F.year(day) == year) & col("target").isNotNull())
    )
    for cohort, day_column in (("weekday", "day_of_week"), ("date", "day_of_month")):
        join_keys = ["name", "month", day_column]
        rate = per_minute(F.sum("paid"), F.sum("seconds"))
        historical_rates = (
            hourly.filter(F.year(day) < year).groupBy(join_keys).agg(rate.alias(cohort))
        )
        observations = observations.join(historical_rates, join_keys, "left")
    return observations.select(
        "target", *(coalesce(cohort, lit(0.0)).alias(cohort) for cohort in COHORTS)
    )


def _moment(i: int, j: int) -> Column:
    return col(f"moment_{min(i, j)}{max(i, j)}")


def _mean_squared_error(weights: Sequence[float] | Column) -> Column:
    return sum(
        _moment(i, j) * weights[i] * weights[j]
        for i, j in product(_COHORT_INDICES, repeat=2)
    )


def _candidate_weights() -> Column:
    """Return all unnormalised candidate optima: the simplex vertices and the minimum on each edge and in its plane."""
    zero = lit(0.0)
    vertices = [[lit(float(i == j)) for j in _COHORT_INDICES] for i in _COHORT_INDICES]
    edges = [
        [
            {i: _moment(j, j) - _moment(i, j), j: _moment(i, i) - _moment(i, j)}.get(
                k, zero
            )
            for k in _COHORT_INDICES
        ]
        for i, j in combinations(_COHORT_INDICES, 2)
    ]

    def cofactor(i: int, j: int) -> Column:
        (a, b), (c, d) = (((k + 1) % 3, (k + 2) % 3) for k in (i, j))
        return _moment(a, c) * _moment(b, d) - _moment(a, d) * _moment(b, c)

    plane = [sum(cofactor(i, j) for j in _COHORT_INDICES) for i in _COHORT_INDICES]
    return array(
        [
            array([greatest(weight, zero) for weight in weights])
            for weights in [*vertices, *edges, plane]
        ]
    )


def fit_weights(
    observations: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return one row with the optimal weights, their mean squared error, and the error of the configured weights.

    Because the weights sum to 1, the error is a quadratic form in the second moments of the cohort
    residuals. A single aggregation computes those moments, and the minimum then has a closed form.
    """
    residuals = [col(cohort) - col("target") for cohort in COHORTS]
    moments = observations.agg(
        count("*").alias("observations"),
        *(
            avg(residuals[i] * residuals[j]).alias(f"moment_{i}{j}")
            for i, j in combinations_with_replacement(_COHORT_INDICES, 2)
        ),
    )
    unscaled = col("unscaled")
    total = col("total")
    candidates = (
        moments.filter(col("observations") > 0)
        .withColumn("unscaled", explode(_candidate_weights()))
        .withColumn("total", sum(unscaled[i] for i in _COHORT_INDICES))
        .filter(total > 0)
        .withColumn("weights", transform(unscaled, lambda weight: weight / total))
    )
    weights = col("weights")
    scored_candidates = candidates.select(
        "observations",
        *(weights[i].alias(f"{cohort}_weight") for i, cohort in enumerate(COHORTS)),
        greatest(_mean_squared_error(weights), lit(0.0)).alias("fitted_error"),
        _mean_squared_error(scoring.weights).alias("default_error"),
    )
    return scored_candidates.orderBy(
        "fitted_error", *(f"{cohort}_weight" for cohort in COHORTS)
    ).limit(1)
