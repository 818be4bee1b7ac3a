"""Filters and weights for the three cohorts of historical trips that are comparable with a given time."""

import operator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    dayofweek,
    explode,
    hour,
    lit,
    when,
)
from pyspark.sql.types import StringType

from cabcompass.functions.durations import DURATION_MODES
from cabcompass.functions.times import DAY, time_literal, to_utc
from cabcompass.operators.trips import cast_timestamps, cast_and_filter_timestamps
from cabcompass.schemas import MONTH_PARTITIONS, START_TIME_COLUMN

WEEKDAY_MODES = ("aligned", "legacy")

# Older years are still included, but are scanned in full.
_YEARS_WITH_OWN_RANGE = 6


class CohortWeights(NamedTuple):
    """The weight of each cohort in a zone's blended rates."""

    recent: float = 0.2
    weekday: float = 0.4
    date: float = 0.4


COHORTS = CohortWeights._fields


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for zone scoring.

    The last three options restore legacy behaviours, for comparing old and new results:
    `weekday_mode="legacy"`, `cap_at_as_of=False` and `duration_mode="first_token"`.
    """

    lookback_weeks: int = 10
    weights: CohortWeights = CohortWeights()
    horizon_minutes: int = 60
    weekday_mode: str = "aligned"
    cap_at_as_of: bool = True
    duration_mode: str = "units"

    def __post_init__(self) -> None:
        if self.lookback_weeks < 1:
            raise ValueError("lookback_weeks must be at least 1")
        if len(self.weights) != len(COHORTS):
            raise ValueError(f"weights must be given for {COHORTS}")
        if self.weekday_mode not in WEEKDAY_MODES:
            raise ValueError(f"weekday_mode must be one of {WEEKDAY_MODES}")
        if self.duration_mode not in DURATION_MODES:
            raise ValueError(f"duration_mode must be one of {DURATION_MODES}")


DEFAULT_SCORING = ScoringConfig()
LEGACY_SCORING = ScoringConfig(
    weekday_mode="legacy", cap_at_as_of=False, duration_mode="first_token"
)


def in_recent_hour(
    start: Column, as_of: datetime, weeks: int = 10, cap_at_as_of: bool = True
) -> Column:
    """Match start times in the same hour of day, from `weeks` before `as_of` through `as_of`.

    Without `cap_at_as_of`, later trips also match, which leaks future data into backtests.
    """
    is_recent = (start >= time_literal(as_of - timedelta(weeks=weeks))) & (
        hour(start) == as_of.hour
    )
    return (start <= time_literal(as_of)) & is_recent if cap_at_as_of else is_recent


def _same_month_in_earlier_year(start: Column, as_of: datetime) -> Column:
    return (start < time_literal(datetime(as_of.year, 1, 1))) & (
        F.month(start) == as_of.month
    )


def trip_weekday(start: Column, weekday_mode: str = "aligned") -> Column:
    """Return the trip's weekday number for comparison with the request's weekday (Monday = 0).

    Legacy mode numbers the trip's weekday from Sunday = 1 instead. It therefore selects the
    weekday two days earlier, and matches no trips for a Monday request.
    """
    return F.weekday(start) if weekday_mode == "aligned" else dayofweek(start)


def in_weekday_and_month(
    start: Column, as_of: datetime, weekday_mode: str = "aligned"
) -> Column:
    """Match start times on the same weekday in the same month of an earlier year, at any hour."""
    return _same_month_in_earlier_year(start, as_of) & (
        trip_weekday(start, weekday_mode) == as_of.weekday()
    )


def on_same_date(start: Column, as_of: datetime) -> Column:
    """Match start times on the same month and day of an earlier year, at any hour."""
    return _same_month_in_earlier_year(start, as_of) & (dayofmonth(start) == as_of.day)


def cohort_filters(
    as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> dict[str, Column]:
    """Return a membership predicate for each cohort, keyed by name. A trip can belong to several cohorts."""
    start = col(START_TIME_COLUMN)
    as_of = to_utc(as_of)
    return {
        "recent": in_recent_hour(
            start, as_of, scoring.lookback_weeks, scoring.cap_at_as_of
        ),
        "weekday": in_weekday_and_month(start, as_of, scoring.weekday_mode),
        "date": on_same_date(start, as_of),
    }


def _in_cohort_periods(
    trips: DataFrame, as_of: datetime, scoring: ScoringConfig
) -> Column:
    """Build a range predicate covering all cohorts. Unlike hour and weekday filters, it allows file and page skipping.

    Timestamp strings sort by local date, so their ranges are widened to allow for UTC offsets. Strings with
    a leading space sort before all dates, so they fall in the open-ended range for the oldest years.
    """
    start = col(START_TIME_COLUMN)
    lookback_start = as_of - timedelta(weeks=scoring.lookback_weeks)
    is_string = isinstance(trips.schema[START_TIME_COLUMN].dataType, StringType)

    def since(bound: datetime) -> Column:
        return start >= (
            lit((bound - DAY).date().isoformat()) if is_string else time_literal(bound)
        )

    def until(bound: datetime) -> Column:
        return start < (
            lit((bound + DAY).date().isoformat()) if is_string else time_literal(bound)
        )

    month_starts = [
        datetime(year, as_of.month, 1)
        for year in range(as_of.year - _YEARS_WITH_OWN_RANGE, as_of.year)
    ]
    ranges = [
        since(month_start) & until(month_start + 31 * DAY)
        for month_start in month_starts
    ]
    predicate = reduce(
        operator.or_, ranges, since(lookback_start) | until(month_starts[0])
    )
    if set(MONTH_PARTITIONS) <= set(trips.columns):
        year, month = map(col, MONTH_PARTITIONS)
        predicate &= (month == as_of.month) | (
            year * 12 + month >= lookback_start.year * 12 + lookback_start.month
        )
    return predicate


def filter_cohort_trips(
    trips: DataFrame, as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return trips in any cohort, with start times cast to timestamps. Strings are range-filtered before parsing."""
    if not isinstance(trips.schema[START_TIME_COLUMN].dataType, StringType):
        trips = cast_timestamps(trips, [START_TIME_COLUMN])
    candidates = trips.filter(_in_cohort_periods(trips, to_utc(as_of), scoring))
    if isinstance(trips.schema[START_TIME_COLUMN].dataType, StringType):
        candidates = cast_and_filter_timestamps(candidates)
    return candidates.filter(
        reduce(operator.or_, cohort_filters(as_of, scoring).values())
    )


def label_cohorts(
    trips: DataFrame, as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return one row per trip and matching `cohort`, using a single scan."""
    labels = array(
        [
            when(is_member, cohort)
            for cohort, is_member in cohort_filters(as_of, scoring).items()
        ]
    )
    labelled = filter_cohort_trips(trips, as_of, scoring).withColumn(
        "cohort", explode(labels)
    )
    return labelled.filter(col("cohort").isNotNull())
