"""SQL equivalents of the `ingest` plans."""

from cabcompass.plans.shared_sql import (
    NUMBER_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    build_query,
    parse_utc_timestamp,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'nan', 'NaN')"
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def _cast_field(position: int, name: str) -> str:
    field_sql = f"fields[{position + 1}]"
    if name in TIME_COLUMNS:
        return f"{parse_utc_timestamp(field_sql)} AS {name}"
    if name in NUMBER_COLUMNS:
        return f"CASE WHEN regexp_full_match({field_sql}, {_DECIMAL_PATTERN}) THEN try_cast({field_sql} AS DOUBLE) END AS {name}"
    return f"CASE WHEN {field_sql} NOT IN {_NULL_TOKENS} THEN {field_sql} END AS {name}"


CSV_RECORDS = f"""
    split AS (
        SELECT line_no, line, regexp_full_match(line || ',', '(?:{_FIELD_PATTERN})*') AS quotes_closed,
            [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1)] AS fields
        FROM trip_csv_lines),
    lines AS (
        SELECT line_no, fields, CASE
            WHEN line IS NULL OR line IN ('', '{",".join(TRIP_COLUMNS)}') THEN 'skipped'
            WHEN quotes_closed AND len(fields) = 21 THEN 'loaded' ELSE 'quarantined' END AS status
        FROM split),
    records AS MATERIALIZED (
        SELECT line_no, {", ".join(_cast_field(*column) for column in enumerate(TRIP_COLUMNS))}
        FROM lines WHERE status = 'loaded')"""

FEATURES = """
    listed AS (
        SELECT file_name, unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INT AS feature_no
        FROM (SELECT file_name, CASE WHEN json_valid(body) THEN json_extract(body, '$.features[*]') END AS features
              FROM zone_files)),
    features AS MATERIALIZED (
        SELECT file_name, feature_no, feature->>'$.properties.name' AS name,
            try_cast(feature->>'$.properties.cartodb_id' AS BIGINT) AS cartodb_id,
            try_strptime(feature->>'$.properties.created_at', '%Y-%m-%dT%H:%M:%SZ') AS created_at,
            try_strptime(feature->>'$.properties.updated_at', '%Y-%m-%dT%H:%M:%SZ') AS updated_at,
            feature->>'$.geometry.type' AS kind, feature->'$.geometry.coordinates' AS coordinates,
            CASE kind WHEN 'Polygon' THEN [try_cast(coordinates AS DOUBLE[][][])]
                WHEN 'MultiPolygon' THEN try_cast(coordinates AS DOUBLE[][][][]) END AS geometry,
            list_bool_or([len(ring) < 4 FOR ring IN flatten(geometry)]) AS has_short_ring,
            list_bool_or([ring[1] <> ring[-1] FOR ring IN flatten(geometry)]) AS has_open_ring
        FROM listed),
    usable AS (
        SELECT *, {'file': file_name, 'feature': feature_no} AS feature_id FROM features
        WHERE len(flatten(geometry)) > 0 AND NOT has_short_ring AND NOT has_open_ring)"""

INGEST_TRIP_CSV = build_query(CSV_RECORDS, "SELECT * FROM records")

INFER_CSV_TYPES = build_query(
    CSV_RECORDS,
    rf"""kinds AS (
        SELECT position, CASE WHEN field IN {_NULL_TOKENS} THEN 'missing'
            WHEN regexp_full_match(field, '[+-]?\d+') THEN 'whole'
            WHEN regexp_full_match(field, {_DECIMAL_PATTERN}) THEN 'decimal' ELSE 'text' END AS kind
        FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS position
              FROM lines WHERE status = 'loaded'))""",
    f"""SELECT {TRIP_COLUMNS}[position + 1] AS column_name, position::INT AS position,
        count(*) FILTER (kind = 'missing') AS missing_values, count(*) FILTER (kind = 'whole') AS whole_values,
        count(*) FILTER (kind = 'decimal') AS decimal_values, count(*) FILTER (kind = 'text') AS text_values,
        CASE WHEN text_values > 0 THEN 'string' WHEN whole_values = count(kind) THEN 'bigint'
            ELSE 'double' END AS inferred_type
    FROM range(21) AS header(position) LEFT JOIN kinds USING (position) GROUP BY header.position""",
)

LOAD_ZONE_GEOJSON = build_query(
    FEATURES,
    """SELECT file_name, feature_no, name, cartodb_id, created_at, updated_at,
        len(geometry)::INT AS polygons, len(flatten(geometry))::INT AS rings, len(corners)::INT AS vertices,
        list_min([v[1] FOR v IN corners]) AS min_longitude, list_max([v[1] FOR v IN corners]) AS max_longitude,
        list_min([v[2] FOR v IN corners]) AS min_latitude, list_max([v[2] FOR v IN corners]) AS max_latitude
    FROM (SELECT *, flatten(flatten(geometry)) AS corners FROM usable)""",
)

VALIDATE_ZONE_SHAPES = build_query(
    FEATURES,
    """rings AS (
        SELECT file_name, feature_no, unnest(flatten(geometry)) AS ring,
            generate_subscripts(flatten(geometry), 1) AS ring_no FROM usable)""",
    """sides AS MATERIALIZED (
        SELECT file_name, feature_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT * EXCLUDE (ring), unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b FROM rings))""",
    """crossing AS (
        SELECT DISTINCT file_name, feature_no, true AS crosses
        FROM sides AS p JOIN sides AS q USING (file_name, feature_no, ring_no)
        WHERE sign((p.x2 - p.x1) * (q.y1 - p.y1) - (p.y2 - p.y1) * (q.x1 - p.x1))
            * sign((p.x2 - p.x1) * (q.y2 - p.y1) - (p.y2 - p.y1) * (q.x2 - p.x1)) < 0
          AND sign((q.x2 - q.x1) * (p.y1 - q.y1) - (q.y2 - q.y1) * (p.x1 - q.x1))
            * sign((q.x2 - q.x1) * (p.y2 - q.y1) - (q.y2 - q.y1) * (p.x2 - q.x1)) < 0)""",
    r"""SELECT file_name, feature_no, name, CASE
        WHEN NOT coalesce(regexp_matches(coordinates::VARCHAR, '\d'), false) THEN 'no_geometry'
        WHEN kind NOT IN ('Polygon', 'MultiPolygon') THEN 'not_polygon'
        WHEN has_short_ring THEN 'short_ring' WHEN has_open_ring THEN 'open_ring'
        WHEN list_bool_or([abs(v[1]) > 180 OR abs(v[2]) > 90 FOR v IN flatten(flatten(geometry))]) THEN 'out_of_range'
        WHEN crosses THEN 'self_crossing' ELSE 'ok' END AS verdict
    FROM features LEFT JOIN crossing USING (file_name, feature_no)
    UNION ALL
    SELECT file_name, -1, NULL, 'unreadable_file' FROM zone_files WHERE NOT coalesce(json_valid(body), false)""",
)
