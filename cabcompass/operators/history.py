"""Point-in-time zone scoring for many timestamps in one batch.

Trips are read once and pre-aggregated by zone and start time. Each cohort is then a lookup in
those aggregates, so the cost scales with the number of trips plus the number of queries, not with
their product.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    inline,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
)

from cabcompass.functions.rates import MEASURES, rollup_aggregates, trip_aggregates
from cabcompass.functions.times import EPOCH, HOUR, time_bucket_index, time_literal
from cabcompass.operators.cohorts import DEFAULT_SCORING, ScoringConfig, trip_weekday
from cabcompass.operators.joins import broadcast_if_small, spread
from cabcompass.operators.ordering import top_k_per_group
from cabcompass.operators.scoring import (
    travel_adjusted_potential,
    ranking_order,
    blended_columns,
    cohort_rates,
)
from cabcompass.operators.timeline import get_latest_change_times, trailing_sums
from cabcompass.operators.trips import cast_and_filter_timestamps
from cabcompass.schemas import START_TIME_COLUMN
from cabcompass.scratch import checkpoint, checkpoint_and_measure

_EARLIER_YEAR_COHORTS = ("weekday", "date")


def _explode_cohort_periods(
    day: Column, weekday: Column, lookback_buckets: list[Column]
) -> Column:
    """Explode a day into the `cohort` and `period` keys used to join trips to queries.

    The earlier-year cohorts are keyed by month and weekday, and by month and day of month. The
    recent cohort is aggregated separately; its `lookback_buckets`, each one lookback long, only
    restrict scoring to zones with trips in the query's bucket or the previous one.
    """
    month_prefix = month(day) * 100
    periods = [
        ("weekday", month_prefix + weekday),
        ("date", month_prefix + dayofmonth(day)),
        *(("recent", b) for b in lookback_buckets),
    ]
    rows = [
        struct(lit(name).alias("cohort"), period.cast("bigint").alias("period"))
        for name, period in periods
    ]
    return inline(array(rows))


class ZoneHistory:
    """Pre-aggregated pickup history for computing each zone's revenue potential at any point in time."""

    def __init__(self, pickups: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING):
        if not scoring.cap_at_as_of:
            raise ValueError(
                "scores over time need cap_at_as_of, or they would see later trips"
            )
        self.scoring = scoring
        self._lookback = timedelta(weeks=scoring.lookback_weeks)
        by_zone_and_time = cast_and_filter_timestamps(pickups).groupBy(
            "name", col(START_TIME_COLUMN).alias("as_of")
        )
        self.totals = checkpoint(by_zone_and_time.agg(*trip_aggregates()))

        day = col("day")
        daily_totals = self.totals.groupBy("name", to_date("as_of").alias("day")).agg(
            *rollup_aggregates()
        )
        periods = _explode_cohort_periods(
            day,
            trip_weekday(day, scoring.weekday_mode),
            [self._block(day), self._block(day) + 1],
        )
        by_period = daily_totals.select(
            "name", year(day).alias("year"), *MEASURES, periods
        )
        by_period = by_period.groupBy("cohort", "period", "name", "year").agg(
            *rollup_aggregates()
        )
        self._by_period = broadcast_if_small(by_period)

    def potential_at(self, times: DataFrame) -> DataFrame:
        """Return `revenue_potential` and `cohort_rows` for each distinct `as_of` and each zone with cohort trips."""
        times = times.select("as_of", to_date("as_of").alias("day")).distinct()
        times, time_range = checkpoint_and_measure(
            times, first=F.min("as_of"), last=F.max("as_of")
        )
        min_time = time_range["first"] or EPOCH
        max_time = time_range["last"] or EPOCH
        times = spread(times, "day")
        zones_by_day = self._earlier_years(times.select("day").distinct())
        zone_queries = times.join(zones_by_day.hint("shuffle_hash"), "day").drop("day")

        recent_columns = {measure: f"recent_{measure}" for measure in MEASURES}
        in_time_range = col("as_of").between(
            time_literal(min_time - self._lookback), time_literal(max_time)
        )
        hour = F.hour("as_of")
        measures = trailing_sums(
            zone_queries.withColumn("hour", hour),
            self.totals.filter(in_time_range)
            .withColumnsRenamed(recent_columns)
            .withColumn("hour", hour),
            keys=["name", "hour"],
            time="as_of",
            span=self._lookback,
            sums=list(recent_columns.values()),
        )
        cohort_rows = col("recent_trips") + col("earlier_trips")
        potential = blended_columns(self.scoring.weights)["revenue_potential"]
        return (
            measures.filter(cohort_rows > 0)
            .withColumns(cohort_rates(["recent"]))
            .select(
                "as_of",
                "name",
                potential.alias("revenue_potential"),
                cohort_rows.alias("cohort_rows"),
            )
        )

    def scoring_moments(self, times: DataFrame) -> DataFrame:
        """Map each distinct `as_of` to the earliest timestamp (`_moment`) with the same cohorts.

        Within a clock hour, cohorts change only when a trip starts or leaves the lookback window.
        """
        start_time = col("as_of")
        change_times = explode(
            array(start_time, start_time + (self._lookback + timedelta(microseconds=1)))
        )
        return get_latest_change_times(
            times,
            self.totals.select(change_times.alias("as_of")),
            "as_of",
            HOUR,
            "_moment",
        )

    def _block(self, day: Column) -> Column:
        return time_bucket_index(day.cast("timestamp_ntz"), self._lookback)

    def _earlier_years(self, days: DataFrame) -> DataFrame:
        """Return the rates and trip count of the two earlier-year cohorts for each day and candidate zone."""
        day, cohort = col("day"), col("cohort")
        query_periods = days.select(
            day, _explode_cohort_periods(day, F.weekday(day), [self._block(day)])
        )
        is_eligible = (cohort == "recent") | (col("year") < year(day))
        matched = query_periods.join(self._by_period, ["cohort", "period"]).filter(
            is_eligible
        )
        measures = matched.groupBy(day, "name").agg(
            F.sum(when(cohort == "recent", 0).otherwise(col("trips"))).alias(
                "earlier_trips"
            ),
            *(
                F.sum(when(cohort == cohort_name, col(measure))).alias(
                    f"{cohort_name}_{measure}"
                )
                for cohort_name in _EARLIER_YEAR_COHORTS
                for measure in MEASURES
            ),
        )
        rates = cohort_rates(_EARLIER_YEAR_COHORTS)
        return measures.withColumns(rates).select(day, "name", "earlier_trips", *rates)


class ZoneRecommender:
    """Ranks destination zones by travel-adjusted revenue potential for a given `origin` and `as_of` time."""

    def __init__(self, history: ZoneHistory, travel_times: DataFrame):
        self._history = history
        self._travel = broadcast_if_small(
            travel_times.select(
                "origin", col("destination").alias("name"), "travel_minutes"
            )
        )

    def best_zones(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Add `rank`, `name`, `travel_minutes` and `final_potential` of each query's top `k` zones.

        A query with no recommendation keeps one row with nulls. Queries with the same origin and
        cohorts are deduplicated before scoring, so a burst of them adds no scoring work.
        """
        scoring_times = broadcast_if_small(self._history.scoring_moments(queries))
        keyed_queries = queries.join(scoring_times, "as_of", "left")
        distinct_queries = keyed_queries.select("_moment", "origin").distinct()
        scores = (
            self._history.potential_at(
                distinct_queries.select(col("_moment").alias("as_of"))
            )
            .select(col("as_of").alias("_moment"), "name", "revenue_potential")
            .filter(col("revenue_potential").isNotNull())
        )
        candidates = (
            scores.join(distinct_queries.hint("merge"), "_moment")
            .join(self._travel, ["origin", "name"])
            .withColumn(
                "final_potential",
                travel_adjusted_potential(self._history.scoring.horizon_minutes),
            )
            .drop("revenue_potential")
        )
        recommendations = top_k_per_group(
            candidates, ["_moment", "origin"], ranking_order(), k
        )
        return keyed_queries.join(recommendations, ["_moment", "origin"], "left").drop(
            "_moment"
        )
