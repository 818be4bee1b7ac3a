"""Score and rank zones from trip cohorts.

    revenue_potential = (weighted rides per minute) * (weighted paid per minute)
    final_potential   = revenue_potential * (horizon - travel minutes)

Weights are not renormalized when a zone is absent from a cohort. A zone whose cohorts contain only
zero-duration trips has a paid total of 0, but a null ride total and therefore a null potential.

The same potential can be computed in two ways. `zone_potential` makes a single pass over the trips.
`paid_per_minute` through `revenue_potential` build intermediate tables, for runs that persist each step.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from cabcompass.functions.rates import (
    PAID_RATE,
    RIDE_RATE,
    per_minute,
    rate_columns,
    trip_aggregates,
)
from cabcompass.operators.cohorts import (
    COHORTS,
    DEFAULT_SCORING,
    ScoringConfig,
    CohortWeights,
    cohort_filters,
    filter_cohort_trips,
    label_cohorts,
)

TOTAL_PAID = "total_weighted_paid_per_minute"
TOTAL_RIDES = "total_weighted_rides_per_minute"


def cohort_aggregates(filters: Mapping[str, Column]) -> list[Column]:
    """Aggregate trips into `<cohort>_trips`, `<cohort>_paid` and `<cohort>_seconds` for each filter."""
    return [
        aggregate
        for cohort, in_cohort in filters.items()
        for aggregate in (
            count_if(in_cohort).alias(f"{cohort}_trips"),
            F.sum(when(in_cohort, col("trip_total"))).alias(f"{cohort}_paid"),
            F.sum(when(in_cohort, col("trip_seconds"))).alias(f"{cohort}_seconds"),
        )
    ]


def cohort_rates(cohorts: Iterable[str] = COHORTS) -> dict[str, Column]:
    """Derive `<cohort>_paid_rate` and `<cohort>_ride_rate` from the `cohort_aggregates` columns."""
    return {
        f"{cohort}_{rate}": per_minute(f"{cohort}_{measure}", f"{cohort}_seconds")
        for cohort in cohorts
        for rate, measure in (("paid_rate", "paid"), ("ride_rate", "trips"))
    }


def blended_columns(weights: Sequence[float | Column]) -> dict[str, Column]:
    """Derive both weighted totals and the revenue potential from the `cohort_rates` columns."""

    def weighted_sum(rate: str) -> Column:
        terms = (
            coalesce(f"{cohort}_{rate}", lit(0.0)) * weight
            for cohort, weight in zip(COHORTS, weights)
        )
        return reduce(operator.add, terms)

    has_ride_rate = coalesce(*(f"{cohort}_ride_rate" for cohort in COHORTS)).isNotNull()
    total_paid = weighted_sum("paid_rate")
    total_rides = when(has_ride_rate, weighted_sum("ride_rate"))
    return {
        TOTAL_PAID: total_paid,
        TOTAL_RIDES: total_rides,
        "revenue_potential": total_rides * total_paid,
    }


def zone_potential(
    pickups: DataFrame, as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute the weighted totals and revenue potential of each zone in any cohort, in one aggregation."""
    by_zone = filter_cohort_trips(pickups, as_of, scoring).groupBy("name")
    aggregated = by_zone.agg(*cohort_aggregates(cohort_filters(as_of, scoring)))
    blended = blended_columns(scoring.weights)
    return (
        aggregated.withColumns(cohort_rates())
        .withColumns(blended)
        .select("name", *blended)
    )


def paid_per_minute(pickups: DataFrame) -> DataFrame:
    """Return the total amount paid divided by total trip minutes for each zone."""
    return (
        pickups.groupBy("name")
        .agg(*trip_aggregates())
        .select("name", *rate_columns())
        .drop(RIDE_RATE)
    )


def rides_per_minute(pickups: DataFrame) -> DataFrame:
    """Return the trip count divided by total trip minutes for each zone."""
    return (
        pickups.groupBy("name")
        .agg(*trip_aggregates())
        .select("name", *rate_columns())
        .drop(PAID_RATE)
    )


def rates_by_cohort(
    pickups: DataFrame, as_of: datetime, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute the paid and ride rates for each `cohort` and zone, in one aggregation."""
    aggregated = (
        label_cohorts(pickups, as_of, scoring)
        .groupBy("cohort", "name")
        .agg(*trip_aggregates())
    )
    return aggregated.select("cohort", "name", *rate_columns())


def apply_weight(
    zone_rates: DataFrame, rate_col: str, weight: float, output_col: str
) -> DataFrame:
    return zone_rates.withColumn(output_col, col(rate_col) * weight)


def pivot_weighted_paid_rates(
    rate_tables: Mapping[str, DataFrame], weights: CohortWeights
) -> DataFrame:
    """Pivot paid rates into one `weighted_<cohort>` column per cohort, filling missing rates with 0."""
    weighted = [
        apply_weight(
            rate_tables[cohort], PAID_RATE, weight, f"weighted_{cohort}"
        ).select("name", f"weighted_{cohort}")
        for cohort, weight in zip(COHORTS, weights)
    ]
    return reduce(
        lambda left, right: left.join(right, "name", "full"), weighted
    ).na.fill(0.0)


def blend_paid(
    rate_tables: Mapping[str, DataFrame], weights: CohortWeights
) -> DataFrame:
    """Return the weighted sum of the cohorts' paid rates for each zone."""
    total = reduce(operator.add, (col(f"weighted_{cohort}") for cohort in COHORTS))
    return pivot_weighted_paid_rates(rate_tables, weights).select(
        "name", total.alias(TOTAL_PAID)
    )


def split_cohorts(df: DataFrame) -> dict[str, DataFrame]:
    """Split `df` into one DataFrame per `cohort`. Materialize it first, or each output will recompute it."""
    return {
        cohort: df.filter(col("cohort") == cohort).drop("cohort") for cohort in COHORTS
    }


def union_cohorts(cohort_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-cohort DataFrames, adding a `cohort` column and keeping duplicates."""
    labelled: Iterable[DataFrame] = (
        df.select(lit(cohort).alias("cohort"), "*") for cohort, df in cohort_dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def blend_rides(
    rate_tables: Mapping[str, DataFrame], weights: CohortWeights
) -> DataFrame:
    """Return the weighted sum of the cohorts' ride rates for each zone, or null if all rates are null."""
    weighted = {
        cohort: apply_weight(rate_tables[cohort], RIDE_RATE, weight, "weighted")
        for cohort, weight in zip(COHORTS, weights)
    }
    return (
        union_cohorts(weighted)
        .groupBy("name")
        .agg(F.sum("weighted").alias(TOTAL_RIDES))
    )


def revenue_potential(rides: DataFrame, paid: DataFrame) -> DataFrame:
    """Multiply each zone's weighted ride rate by its weighted paid rate."""
    return rides.join(paid, "name").select(
        "name", (col(TOTAL_RIDES) * col(TOTAL_PAID)).alias("revenue_potential")
    )


def travel_adjusted_potential(horizon_minutes: int) -> Column:
    """Return `final_potential`: revenue potential times the horizon minutes left on arrival. May be negative."""
    return col("revenue_potential") * (
        lit(horizon_minutes).cast("double") - col("travel_minutes")
    )


def final_potential(
    revenue: DataFrame, travel_times: DataFrame, horizon_minutes: int = 60
) -> DataFrame:
    """Score each zone from each origin in `travel_times`. Zones without a travel time are dropped."""
    reachable = revenue.join(
        travel_times.withColumnRenamed("destination", "name"), "name"
    )
    score = travel_adjusted_potential(horizon_minutes).alias("final_potential")
    return reachable.select(
        "origin", "name", "revenue_potential", "travel_minutes", score
    )


def ranking_order(score_col: str = "final_potential") -> list[Column]:
    """Return the sort order for rankings: score descending, nulls last, ties broken by name."""
    return [desc_nulls_last(score_col), asc("name")]


def rank_zones(scores: DataFrame) -> DataFrame:
    """Add a `rank` column that ranks the zones for each origin."""
    return scores.withColumn(
        "rank",
        row_number().over(Window.partitionBy("origin").orderBy(*ranking_order())),
    )


def get_top_zones(scores: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` zones from the scores of a single origin."""
    return scores.orderBy(*ranking_order()).limit(k)
