"""Reference SQL for `trip_window`, computed as a full rebuild of the final window."""

from cabcompass.plans.shared_sql import (
    AT_PICKUP,
    COMPLETE,
    FIRST_PER_KEY,
    pickup_containment,
    build_query,
)

ADVANCE_TRIP_WINDOW = build_query(
    COMPLETE,
    f"kept AS (SELECT * FROM complete WHERE year(trip_start_timestamp) BETWEEN 2021 AND 2023 {FIRST_PER_KEY})",
    pickup_containment("kept"),
    f"SELECT kept.*, cartodb_id, name FROM kept JOIN holds ON {AT_PICKUP} JOIN zones ON cartodb_id = zone_id",
)
