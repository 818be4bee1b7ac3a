"""Shared SQL fragments for the reference queries.

The statements use the DuckDB dialect and run against views named after the tables. Tests use them as
an independent reference, so they use brute force and share no algorithms with the Spark code.
"""

TEXT_COLUMNS = ["unique_key", "taxi_id", "payment_type", "company", "dropoff_location"]
TIME_COLUMNS = ["trip_start_timestamp", "trip_end_timestamp"]
AREA_COLUMNS = [
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
]
TRIP_COLUMNS = [
    *(
        "unique_key",
        "taxi_id",
        *TIME_COLUMNS,
        "trip_seconds",
        "trip_miles",
        *AREA_COLUMNS,
    ),
    *("fare", "tips", "extras", "trip_total", "payment_type", "company"),
    *(
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        "dropoff_location",
    ),
]
NUMBER_COLUMNS = [
    name for name in TRIP_COLUMNS if name not in TEXT_COLUMNS + TIME_COLUMNS
]
CLEAN_COLUMNS = [name for name in TRIP_COLUMNS if name not in AREA_COLUMNS]
CLEAN_LIST = ", ".join(CLEAN_COLUMNS)

AS_OF = "TIMESTAMP '2023-10-18 14:30:00'"
ORIGIN = "'Gallery Green'"
IN_EXTRACT_RANGE = "trip_start_timestamp >= TIMESTAMP '2020-11-01' AND trip_start_timestamp < TIMESTAMP '2023-11-01'"


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def is_present(column: str) -> str:
    if column in TEXT_COLUMNS:
        return f"coalesce({column} <> '', false)"
    if column in NUMBER_COLUMNS:
        return f"coalesce(NOT isnan({column}), false)"
    return f"({column} IS NOT NULL)"


def value_or_null(column: str) -> str:
    return f"CASE WHEN {is_present(column)} THEN {column} END"


def parse_utc_timestamp(text: str) -> str:
    offset = f"substr(trim({text}), 20)"
    offset_minutes = f"try_cast(substr({offset}, 2, 2) AS INT) * 60 + try_cast(substr({offset}, 5, 2) AS INT)"
    return rf"""
        CASE WHEN regexp_full_match(trim({text}), '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?')
        THEN try_strptime(left(trim({text}), 19), '%Y-%m-%d %H:%M:%S')
             - to_minutes(coalesce(({offset_minutes}) * CASE WHEN {offset} LIKE '-%' THEN -1 ELSE 1 END, 0)) END"""


def haversine_km_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    return f"""2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


IS_COMPLETE = " AND ".join(is_present(name) for name in CLEAN_COLUMNS)
COMPLETE = (
    f"complete AS (SELECT ingest_seq, {CLEAN_LIST} FROM taxi_trips WHERE {IS_COMPLETE})"
)
FIRST_PER_KEY = (
    "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1"
)
CLEAN = f"{COMPLETE}, clean AS (SELECT * FROM complete {FIRST_PER_KEY})"
COMPLETE_UPDATES = f"""complete_updates AS (
    SELECT DISTINCT update_id, {CLEAN_LIST} FROM trip_updates WHERE {IS_COMPLETE})"""

ARCHIVE = f"""archive AS (
    SELECT * REPLACE ({parse_utc_timestamp("trip_start_timestamp")} AS trip_start_timestamp,
                      {parse_utc_timestamp("trip_end_timestamp")} AS trip_end_timestamp)
    FROM zoned_trips)"""
ARCHIVED_TRIPS = f"""{ARCHIVE}, archived_trips AS (
    SELECT * FROM archive QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY index_right) = 1)"""
PICKUPS = f"""{ARCHIVE}, pickups AS MATERIALIZED (
    SELECT name, unique_key, taxi_id, trip_start_timestamp AS began, trip_total, trip_seconds
    FROM archive WHERE name IS NOT NULL AND trip_start_timestamp IS NOT NULL)"""

PAID_RATE = "sum(trip_total) / nullif(sum(trip_seconds) / 60, 0)"
RIDE_RATE = "count(*) / nullif(sum(trip_seconds) / 60, 0)"


def edges(zones: str = "zones", zone_id: str = "cartodb_id") -> str:
    """Build the `edges` CTE, with one row per polygon ring edge and its `zone_id`."""
    return f"""
    rings AS (SELECT {zone_id} AS zone_id, unnest(flatten(geometry)) AS ring FROM {zones}),
    edges AS MATERIALIZED (
        SELECT zone_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT zone_id, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b FROM rings))"""


def containment(
    points_query: str, zones: str = "zones", zone_id: str = "cartodb_id"
) -> str:
    """Build point-in-polygon CTEs: `holds` has strictly interior matches; `relations` also flags boundary points."""
    return f"""{edges(zones, zone_id)},
    points AS (SELECT DISTINCT x, y FROM ({points_query}) AS given(x, y) WHERE NOT isnan(x) AND NOT isnan(y)),
    relations AS (
        SELECT x, y, zone_id,
            count_if((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS odd,
            bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                    AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border
        FROM points JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL),
    holds AS MATERIALIZED (SELECT x, y, zone_id FROM relations WHERE odd AND NOT on_border)"""


def pickup_containment(
    trips: str, zones: str = "zones", zone_id: str = "cartodb_id"
) -> str:
    return containment(
        f"SELECT pickup_longitude, pickup_latitude FROM {trips}", zones, zone_id
    )


AT_PICKUP = "x = pickup_longitude AND y = pickup_latitude"


def timed(responses_table: str) -> str:
    """Build the `timed` CTE, which extracts `duration_text` and parses it in both full and first-word modes."""
    total_minutes = " + ".join(
        rf"coalesce(list_sum(regexp_extract_all(duration_text, '(\d+) *{unit}s?\b', 1)::BIGINT[]), 0) * {minutes}"
        for unit, minutes in (("day", 1440), ("hour", 60), ("min", 1))
    )
    return rf"""timed AS (
        SELECT *,
            CASE WHEN regexp_matches(duration_text, '\d+ *(day|hour|min)s?\b')
                THEN ({total_minutes})::INT END AS travel_minutes,
            try_cast(regexp_extract(duration_text, '^(\d+)( |$)', 1) AS INT) AS first_word_minutes
        FROM (
            SELECT *, CASE WHEN json_valid(response)
                THEN json_extract_string(response, '$.rows[0].elements[0].duration.text') END AS duration_text
            FROM (SELECT DISTINCT * FROM {responses_table})))"""


def saved_routes(minutes: str = "travel_minutes") -> str:
    """Build the `routes` CTE, with the travel time from each origin-destination pair's latest saved response."""
    return f"""{timed("route_responses")}, routes AS (
        SELECT origin, destination, response_id, {minutes} AS travel_minutes
        FROM timed WHERE origin IS NOT NULL AND destination IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY response_id DESC) = 1
            AND timed.{minutes} IS NOT NULL)"""


ROUTES = saved_routes()
ONE_TIME = f"SELECT {AS_OF} AS as_of"


def cohort_predicates(legacy: bool = False) -> dict[str, str]:
    """Return each cohort's predicate on the trip start time (`began`) relative to `as_of`."""
    same_month_prior_years = "month(began) = month(as_of) AND year(began) < year(as_of)"
    recent = "hour(began) = hour(as_of) AND began >= as_of - INTERVAL 70 DAY"
    return {
        "recent": recent if legacy else f"{recent} AND began <= as_of",
        "weekday": f"{same_month_prior_years} AND isodow(began) = isodow(as_of) - {2 if legacy else 0}",
        "date": f"{same_month_prior_years} AND day(began) = day(as_of)",
    }


def potentials(as_of_query: str = ONE_TIME, legacy: bool = False) -> str:
    """Build the `rates` and `potentials` CTEs for each zone in `pickups` and each `as_of` in `as_of_query`."""
    rates_query = " UNION ALL ".join(
        f"""SELECT as_of, name, '{cohort}' AS cohort, {weight}::DOUBLE AS weight, count(*) AS trips,
                {PAID_RATE} AS paid, {RIDE_RATE} AS rides
            FROM times JOIN pickups ON {predicate} GROUP BY as_of, name"""
        for (cohort, predicate), weight in zip(
            cohort_predicates(legacy).items(), (0.2, 0.4, 0.4)
        )
    )
    return f"""times AS (SELECT DISTINCT as_of FROM ({as_of_query})), rates AS ({rates_query}), potentials AS (
        SELECT as_of, name, coalesce(sum(weight * paid), 0) AS paid, sum(weight * rides) AS rides,
            sum(weight * paid) * sum(weight * rides) AS revenue_potential, sum(trips)::BIGINT AS cohort_rows
        FROM rates GROUP BY as_of, name)"""


# Floating-point sums depend on summation order, so compare scores to 12 significant digits.
def ranking_order(score: str) -> str:
    return f"printf('%.11e', {score})::DOUBLE DESC NULLS LAST, name"


SCORES = """scores AS (
    SELECT as_of, origin, name, revenue_potential, travel_minutes,
        revenue_potential * (60 - travel_minutes) AS final_potential
    FROM potentials JOIN routes ON destination = name)"""
RANKING = f"""
    SELECT row_number() OVER (ORDER BY {ranking_order("final_potential")})::INT AS rank,
        name, revenue_potential, travel_minutes, final_potential
    FROM scores WHERE origin = {ORIGIN}"""

REQUESTS = "requests AS (SELECT DISTINCT * FROM driver_requests)"
ANSWERS = f"""{PICKUPS}, {ROUTES}, {REQUESTS}, {potentials("SELECT as_of FROM requests")}, answers AS (
    SELECT request_id, name, travel_minutes, revenue_potential * (60 - travel_minutes) AS final_potential,
        row_number() OVER (PARTITION BY request_id ORDER BY {ranking_order("final_potential")})::INT AS rank
    FROM requests JOIN routes USING (origin) JOIN potentials ON potentials.as_of = requests.as_of AND name = destination
    WHERE revenue_potential IS NOT NULL)"""
