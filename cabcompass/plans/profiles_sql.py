"""Reference SQL for the exact results of the `profiles` queries."""

from cabcompass.plans.shared_sql import (
    CLEAN_COLUMNS,
    COMPLETE,
    IS_COMPLETE,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    is_present,
    build_query,
)

_RAW_COLUMNS = ["ingest_seq", *TRIP_COLUMNS]
_KEPT_COLUMNS = ["ingest_seq", *CLEAN_COLUMNS]
_TYPES = {
    "ingest_seq": "bigint",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(TIME_COLUMNS, "timestamp"),
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
}
_HAS_POSITIONS = f"{is_present('dropoff_location')} AND {is_present('pickup_latitude')}"
_STEPS = [
    ("true", _RAW_COLUMNS),
    (is_present("dropoff_location"), _RAW_COLUMNS),
    (_HAS_POSITIONS, _RAW_COLUMNS),
    (_HAS_POSITIONS, _KEPT_COLUMNS),
    (IS_COMPLETE, _KEPT_COLUMNS),
]

_ARCHIVE_TYPES = {
    **{
        name: "string" if name in TIME_COLUMNS else _TYPES[name]
        for name in CLEAN_COLUMNS
    },
    "geometry": "binary",
    "index_right": "bigint",
    "name": "string",
    "cartodb_id": "bigint",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "__index_level_0__": "bigint",
}


def _column_summary(table: str, column_types: dict[str, str]) -> str:
    non_missing_predicates = {"string": "{} <> ''", "double": "NOT isnan({})"}
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
            count(*) FILTER ({non_missing_predicates.get(data_type, "{} IS NOT NULL").format(name)}) AS filled_count,
            count(*) AS row_count, {len(column_types)} AS column_count FROM {table}"""
        for position, (name, data_type) in enumerate(column_types.items())
    )


PROFILE_SHAPE = "SELECT count(*) AS row_count, 22 AS column_count FROM taxi_trips"

PROFILE_COLUMNS = _column_summary(
    "taxi_trips", {name: _TYPES[name] for name in _RAW_COLUMNS}
)

PROFILE_ARCHIVE_COLUMNS = _column_summary("zoned_trips", _ARCHIVE_TYPES)

PROFILE_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (NOT {is_present(name)}) AS missing_count FROM taxi_trips"
    for name in _RAW_COLUMNS
)

PROFILE_MISSING_BY_STEP = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (NOT {is_present(name)}) AS missing_count FROM taxi_trips WHERE {predicate}"""
    for step, (predicate, columns) in enumerate(_STEPS)
    for name in columns
)

PROFILE_DESCRIBE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_dev, min({name}) AS min_value, quantile_cont({name}, 0.25) AS q25,
        quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75, max({name}) AS max_value
    FROM taxi_trips WHERE {is_present(name)}"""
    for name in NUMBER_COLUMNS
)

PROFILE_DISTINCT_COUNTS = build_query(
    COMPLETE,
    " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count, count(*) AS row_count FROM complete"
        for name in CLEAN_COLUMNS
    ),
)

TRIP_KEY_COUNTS = "SELECT unique_key, count(*) AS frequency FROM taxi_trips WHERE unique_key <> '' GROUP BY unique_key"

TRIP_VALUE_COUNTS = build_query(
    COMPLETE,
    """counts AS (
        SELECT column_name, value, count(*) AS frequency
        FROM complete UNPIVOT (value FOR column_name IN (unique_key, taxi_id, company, payment_type)) GROUP BY ALL)""",
    "SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS rank FROM counts",
)

APPROX_BUSIEST_PICKUP_POINTS = f"""
    SELECT pickup_longitude, pickup_latitude, count(*) AS trips_estimate, (sum(count(*)) OVER ())::BIGINT AS row_count
    FROM taxi_trips WHERE {is_present("pickup_longitude")} AND {is_present("pickup_latitude")}
    GROUP BY pickup_longitude, pickup_latitude QUALIFY trips_estimate * 200 >= row_count"""
