"""Plain SQL equivalent of the `end_to_end` query."""

from cabcompass.plans.shared_sql import (
    AT_PICKUP,
    COMPLETE,
    FIRST_PER_KEY,
    IN_EXTRACT_RANGE,
    RANKING,
    ROUTES,
    SCORES,
    pickup_containment,
    potentials,
    build_query,
)

EXTRACT_TO_RECOMMENDATION = build_query(
    COMPLETE,
    f"kept AS (SELECT * FROM complete WHERE {IN_EXTRACT_RANGE} {FIRST_PER_KEY})",
    pickup_containment("kept"),
    f"""pickups AS (
        SELECT name, trip_start_timestamp AS began, trip_total, trip_seconds
        FROM kept JOIN holds ON {AT_PICKUP} JOIN zones ON cartodb_id = zone_id WHERE name IS NOT NULL)""",
    potentials(),
    ROUTES,
    SCORES,
    RANKING,
)
