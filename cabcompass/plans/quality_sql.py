"""Reference SQL for the `quality` queries."""

from cabcompass.plans.shared_sql import (
    CLEAN,
    CLEAN_COLUMNS,
    CLEAN_LIST,
    COMPLETE,
    IS_COMPLETE,
    NUMBER_COLUMNS,
    pickup_containment,
    is_present,
    build_query,
    value_or_null,
)

QUARANTINE_REJECTED_TRIPS = build_query(
    CLEAN,
    pickup_containment("clean"),
    "firsts AS (SELECT unique_key, ingest_seq AS kept_seq FROM clean)",
    f"""judged AS (
        SELECT ingest_seq, unique_key, kept_seq, CASE
            WHEN NOT {is_present("dropoff_location")} THEN 'no_dropoff'
            WHEN NOT {is_present("pickup_latitude")} THEN 'no_pickup'
            WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
            WHEN kept_seq < ingest_seq THEN 'duplicate'
            WHEN NOT EXISTS (FROM holds WHERE x = pickup_longitude AND y = pickup_latitude) THEN 'no_zone' END AS reason
        FROM taxi_trips LEFT JOIN firsts USING (unique_key))""",
    """SELECT ingest_seq, unique_key, reason, CASE WHEN reason = 'duplicate' THEN kept_seq END AS first_seq
    FROM judged WHERE reason IS NOT NULL""",
)

VALIDATE_TRIPS = build_query(
    f"""readings AS (
        SELECT * REPLACE ({", ".join(f"{value_or_null(name)} AS {name}" for name in NUMBER_COLUMNS)})
        FROM taxi_trips)""",
    """rules AS (
        SELECT nullif(company, '') AS company, trip_seconds <= 0 AS a, trip_total < 0 AS b,
            trip_end_timestamp < trip_start_timestamp AS c, abs(trip_total - (fare + tips + extras)) > 0.005 AS d,
            pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL AND (abs(pickup_latitude) > 90
                OR abs(pickup_longitude) > 180 OR (pickup_latitude = 0 AND pickup_longitude = 0)) AS e
        FROM readings)""",
    """SELECT company, count(*) AS row_count, count(*) FILTER (a) AS no_duration, count(*) FILTER (b) AS negative_total,
        count(*) FILTER (c) AS ends_before_start, count(*) FILTER (d) AS wrong_sum, count(*) FILTER (e) AS bad_pickup,
        count(*) FILTER (a OR b OR c OR d OR e) AS failing_rows
    FROM rules GROUP BY company""",
)

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in sorted(CLEAN_COLUMNS)
)

DUPLICATE_TRIP_KEYS = build_query(
    COMPLETE,
    f"""SELECT unique_key, count(*) AS copies, count(DISTINCT ({CLEAN_LIST})) AS versions,
        min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
    FROM complete GROUP BY unique_key HAVING count(*) > 1""",
)

MOST_REPEATED_TRIP_COPIES = build_query(
    COMPLETE,
    f"""SELECT ingest_seq, row_number() OVER (ORDER BY ingest_seq)::INT AS copy_no, {CLEAN_LIST} FROM complete
    WHERE unique_key = (
        SELECT unique_key FROM complete GROUP BY unique_key ORDER BY count(*) DESC, unique_key LIMIT 1)""",
)

DEDUP_KEEP_FIRST = build_query(CLEAN, "SELECT * FROM clean")
