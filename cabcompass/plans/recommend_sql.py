"""Reference SQL for the `recommend` queries."""

from cabcompass.plans.shared_sql import (
    ANSWERS,
    ARCHIVE,
    AS_OF,
    PICKUPS,
    RANKING,
    ROUTES,
    SCORES,
    ranking_order,
    cohort_predicates,
    potentials,
    saved_routes,
    build_query,
)

MESSAGE = "printf('Head for %s: its potential of $%.2f is the best from here.', name, final_potential)"

RECOMMEND_ZONE = build_query(PICKUPS, potentials(), ROUTES, SCORES, RANKING)

RECOMMEND_ZONE_LEGACY = build_query(
    PICKUPS,
    potentials(legacy=True),
    saved_routes("first_word_minutes"),
    SCORES,
    RANKING,
)

BUILD_COHORT_TABLES = build_query(
    ARCHIVE,
    f"dated AS (SELECT *, trip_start_timestamp AS began, {AS_OF} AS as_of FROM archive)",
    " UNION ALL ".join(
        f"""SELECT '{cohort}' AS cohort, unique_key, name, trip_start_timestamp,
            (dayofweek(began) + 1)::INT AS day_of_week, trip_seconds, trip_total FROM dated WHERE {predicate}"""
        for cohort, predicate in cohort_predicates().items()
    ),
)

BUILD_RATE_TABLES = build_query(
    PICKUPS,
    potentials(),
    "SELECT cohort, name, paid AS avg_paid_per_minute, rides AS avg_rides_per_minute FROM rates",
)

ZONE_REVENUE_POTENTIAL = build_query(
    PICKUPS,
    potentials(),
    """SELECT name, paid AS total_weighted_paid_per_minute, rides AS total_weighted_rides_per_minute, revenue_potential
    FROM potentials""",
)

RECOMMEND_ALL_ORIGINS = build_query(
    PICKUPS,
    potentials(),
    ROUTES,
    SCORES,
    f"""SELECT origin, name, travel_minutes, final_potential, {MESSAGE} AS message
    FROM scores WHERE final_potential IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY {ranking_order("final_potential")}) = 1""",
)

RECOMMEND_FOR_REQUESTS = build_query(
    ANSWERS,
    """SELECT request_id, name, travel_minutes, final_potential
    FROM requests LEFT JOIN (FROM answers WHERE rank = 1) USING (request_id)""",
)
