"""Rates per trip minute, and the scores derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, format_number, lit, replace, try_divide

PAID_RATE = "avg_paid_per_minute"
RIDE_RATE = "avg_rides_per_minute"

# Additive measures from which all rates are derived.
MEASURES = ("trips", "paid", "seconds")


def trip_aggregates() -> list[Column]:
    """Return expressions that aggregate trips into `MEASURES`."""
    return [
        count("*").alias("trips"),
        F.sum("trip_total").alias("paid"),
        F.sum("trip_seconds").alias("seconds"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up `MEASURES` to a coarser grain."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def per_minute(amount: Column | str, seconds: Column | str) -> Column:
    """Compute the amount per trip minute, or null if the duration is zero."""
    return try_divide(amount, try_divide(seconds, lit(60)))


def rate_columns() -> list[Column]:
    """Compute the paid and ride rates from `MEASURES` as ratios of sums, not means of ratios.

    The ride rate divides by time spent in trips, so it is the reciprocal of the mean trip duration.
    It favours zones with short trips and does not measure demand.
    """
    return [
        per_minute("paid", "seconds").alias(PAID_RATE),
        per_minute("trips", "seconds").alias(RIDE_RATE),
    ]


def format_recommendation(zone_name: Column, score: Column) -> Column:
    """Format the message shown in the taxi, with the score to two decimal places."""
    amount = replace(format_number(score, 2), lit(","))
    return concat(
        lit("Head for "),
        zone_name,
        lit(": its potential of $"),
        amount,
        lit(" is the best from here."),
    )
