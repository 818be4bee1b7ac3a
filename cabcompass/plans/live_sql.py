"""SQL equivalent of the `live` plan."""

from cabcompass.plans.routes_sql import PAIR_KM, PAIRS
from cabcompass.plans.shared_sql import (
    ORIGIN,
    PICKUPS,
    ranking_order,
    potentials,
    build_query,
    timed,
)

_TIMES = [
    f"TIMESTAMP '2023-10-18 {time_of_day}:00'"
    for time_of_day in ("14:30", "14:40", "17:30")
]


def _run(run_no: int, as_of: str) -> str:
    """Build the CTEs for one run: the routing responses it uses and the updated response store."""
    return f"""fresh_{run_no} AS (
        SELECT destination, travel_minutes, called_at, call_id FROM store_{run_no} SEMI JOIN wanted USING (destination)
        WHERE called_at BETWEEN {as_of} - INTERVAL 15 MINUTE AND {as_of}
        QUALIFY row_number() OVER (PARTITION BY destination ORDER BY called_at DESC, call_id DESC) = 1),
    asked_{run_no} AS (
        SELECT destination, (minutes * if(hour({as_of}) >= 17, 2, 1))::INT, {as_of}, NULL
        FROM wanted ANTI JOIN fresh_{run_no} USING (destination)),
    store_{run_no + 1} AS MATERIALIZED (FROM store_{run_no} UNION ALL FROM asked_{run_no}),
    used_{run_no} AS (SELECT {as_of} AS as_of, * FROM (FROM fresh_{run_no} UNION ALL FROM asked_{run_no}))"""


RECOMMEND_ZONE_LIVE = build_query(
    PICKUPS,
    potentials(f"SELECT unnest([{', '.join(_TIMES)}]) AS as_of"),
    PAIRS,
    timed("route_log"),
    f"wanted AS (SELECT destination, 1 + floor(2 * {PAIR_KM}) AS minutes FROM pairs WHERE origin = {ORIGIN})",
    f"""store_0 AS MATERIALIZED (
        SELECT destination, travel_minutes, called_at, call_id FROM timed
        WHERE origin = {ORIGIN} AND travel_minutes IS NOT NULL)""",
    *(_run(*run) for run in enumerate(_TIMES)),
    """scores AS (
        SELECT potentials.as_of, name, revenue_potential, travel_minutes, called_at,
            revenue_potential * (60 - travel_minutes) AS final_potential
        FROM potentials JOIN (FROM used_0 UNION ALL FROM used_1 UNION ALL FROM used_2) AS used
            ON used.as_of = potentials.as_of AND destination = name)""",
    f"""SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY {ranking_order("final_potential")})::INT AS rank,
        * EXCLUDE (as_of)
    FROM scores""",
)
