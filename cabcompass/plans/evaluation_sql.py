"""Plain SQL equivalents of the `evaluation` queries that have exact results."""

from cabcompass.plans.shared_sql import (
    AS_OF,
    PAID_RATE,
    PICKUPS,
    RIDE_RATE,
    ranking_order,
    potentials,
    build_query,
)


def _hourly_timestamps_sql(start: str, end: str) -> str:
    return f"SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)) AS as_of"


HOURLY_ZONE_POTENTIAL = build_query(
    PICKUPS,
    potentials(_hourly_timestamps_sql("2023-10-16 00:30:00", "2023-10-22 23:30:00")),
    "SELECT as_of, name, revenue_potential, cohort_rows FROM potentials",
)

BACKTEST_ZONE_SCORES = build_query(
    PICKUPS,
    potentials(_hourly_timestamps_sql("2023-01-01 00:00:00", "2023-10-31 23:00:00")),
    f"""chosen AS (
        SELECT as_of, name, revenue_potential FROM potentials WHERE revenue_potential IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY {ranking_order("revenue_potential")}) = 1)""",
    """takings AS (
        SELECT as_of, name, sum(trip_total) AS total
        FROM times JOIN pickups ON began > as_of AND began <= as_of + INTERVAL 1 HOUR GROUP BY ALL)""",
    """SELECT as_of, name, revenue_potential, coalesce(total, 0) AS realised_total, coalesce(best, 0) AS best_total
    FROM chosen LEFT JOIN takings USING (as_of, name)
    LEFT JOIN (SELECT as_of, max(total) AS best FROM takings GROUP BY as_of) USING (as_of)""",
)

WEIGHT_SENSITIVITY = build_query(
    PICKUPS,
    potentials(),
    "lookbacks AS (SELECT unnest([4, 10]) AS lookback_weeks)",
    f"""by_lookback AS (
        SELECT lookback_weeks, name, cohort, paid, rides FROM lookbacks, rates WHERE cohort <> 'recent'
        UNION ALL
        SELECT lookback_weeks, name, 'recent', {PAID_RATE}, {RIDE_RATE} FROM lookbacks, pickups
        WHERE began BETWEEN {AS_OF} - to_weeks(lookback_weeks) AND {AS_OF} AND hour(began) = 14 GROUP BY 1, 2)""",
    """splits AS (
        SELECT r::INT AS recent_tenths, w::INT AS weekday_tenths, (10 - r - w)::INT AS date_tenths
        FROM range(1, 9) AS a(r), range(1, 9) AS b(w) WHERE r + w < 10)""",
    """weighted AS (
        SELECT *, CASE cohort WHEN 'recent' THEN recent_tenths WHEN 'weekday' THEN weekday_tenths
            ELSE date_tenths END / 10 AS weight
        FROM by_lookback, splits)""",
    """blended AS (
        SELECT lookback_weeks, recent_tenths, weekday_tenths, date_tenths, name,
            sum(weight * paid) * sum(weight * rides) AS revenue_potential
        FROM weighted GROUP BY ALL)""",
    f"""SELECT * FROM blended WHERE revenue_potential IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY lookback_weeks, recent_tenths, weekday_tenths ORDER BY {ranking_order("revenue_potential")}) = 1""",
)
