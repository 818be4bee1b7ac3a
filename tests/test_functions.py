from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from cabcompass.functions.durations import duration_minutes, route_duration_text
from cabcompass.functions.geo import format_coordinates, great_circle_km
from cabcompass.functions.missing import is_present
from cabcompass.functions.rates import format_recommendation
from cabcompass.functions.times import (
    minutes_between,
    parse_iso_time,
    parse_time_text,
    time_bucket_start,
    time_literal,
)
from cabcompass.operators.trips import cast_timestamps
from tests.builders import (
    NAN,
    at,
    apply_column_function,
    make_df,
    response,
    collect_sorted_rows,
)


def check(spark, data_type, column_fn, expected: dict):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, data_type, list(expected), column_fn),
            )
        )
        == expected
    )


def test_parse_time_text_returns_utc_or_null(spark):
    valid_cases = {
        "2023-01-01 00:15:00+00:00": at("2023-01-01 00:15"),
        "  2023-01-01 00:15:00 ": at("2023-01-01 00:15"),
        "2022-12-31 22:00:00-05:00": at("2023-01-01 03:00"),
        "2023-01-01 03:00:00+05:30": at("2022-12-31 21:30"),
        "2023-01-01 03:00:00-00:30": at("2023-01-01 03:30"),
        "2023-03-12 02:30:00": at("2023-03-12 02:30"),
        "2024-02-29 12:00:00": at("2024-02-29 12:00"),
    }
    invalid_inputs = [
        None,
        "",
        "x",
        "2023",
        "2023-01-01",
        "2023-01-01T00:15:00",
        "2023-02-29 12:00:00",
    ]
    invalid_inputs += [
        "2023-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01 00:15:00+25:00",
        "2023-01-01 00:15:00\n",
    ]
    check(spark, "string", parse_time_text, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_iso_time_normalizes_to_utc(spark):
    expected = {
        "2021-06-02T08:00:00Z": at("2021-06-02 08:00"),
        "2021-06-02T08:00:00+02:00": at("2021-06-02 06:00"),
    }
    check(spark, "string", parse_iso_time, expected | {"soon": None, None: None})


def test_timezone_aware_timestamps_are_cast_to_utc_ntz(spark):
    df = spark.sql("SELECT TIMESTAMP '2023-03-12 02:30:00.000001+00:00' AS time")
    assert collect_sorted_rows(cast_timestamps(df, ["time"])) == [
        (at("2023-03-12 02:30:00.000001"),)
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = at("2023-03-12 02:59:59.5")
    check(
        spark,
        "timestamp_ntz",
        lambda time: time_bucket_start(time, timedelta(hours=1)),
        {dst_gap_time: at("2023-03-12 02:00")},
    )
    start = time_literal(at("2023-03-12 02:00+01:00"))
    check(
        spark,
        "timestamp_ntz",
        lambda time: minutes_between(start, time),
        {at("2023-03-12 04:00:07.5"): 180.125},
    )


def test_duration_minutes_sums_all_units(spark):
    valid_cases = {
        "1 min": 1,
        "59 mins": 59,
        "0 mins": 0,
        "1 hour 5 mins": 65,
        "2 hours": 120,
        "1 day 2 hours": 1560,
    }
    invalid_inputs = [
        None,
        "",
        "unknown",
        "12",
        "3 miles",
        "1.5 hours",
        "99999999999 mins",
        "9999999 days",
    ]
    check(
        spark,
        "string",
        duration_minutes,
        valid_cases | {"2 mins 3 mins": 5} | dict.fromkeys(invalid_inputs),
    )


def test_legacy_duration_mode_parses_only_first_token(spark):
    expected = {
        "59 mins": 59,
        "1 hour 5 mins": 1,
        "2 hours": 2,
        "12": 12,
        "": None,
        "1.5 hours": None,
        "5mins": None,
    }
    check(spark, "string", lambda text: duration_minutes(text, "first_token"), expected)
    with pytest.raises(ValueError, match="duration_mode"):
        duration_minutes(lit(""), "guess")


def test_route_duration_requires_valid_json(spark):
    valid_json = response("5 mins")
    # The malformed responses are synthetic.
    malformed = [
        None,
        "",
        valid_json[:-1],
        valid_json + "}",
        valid_json + " <html>",
        valid_json.replace('"', "'"),
        '{"rows":[]}',
        "[]",
    ]
    malformed += [
        valid_json + suffix
        for suffix in (",1", f",{valid_json}", "]}]] <html>", "]", ',"x"]', ",", ',"')
    ]
    malformed += [
        valid_json.replace('"OK"', value)
        for value in ("NaN", "01", '"\\x"', '"\n"', "[1,]")
    ]
    duplicate_key_json = valid_json.replace('"status"', '"status": 1, "status"')
    expected = {valid_json: "5 mins", f"\n {valid_json}\n": "5 mins", response(""): ""}
    expected |= {duplicate_key_json: "5 mins", response(None): None}
    check(spark, "string", route_duration_text, expected | dict.fromkeys(malformed))


def test_coordinates_are_formatted_as_lossless_plain_decimals(spark):
    latitudes = {43.25: "43.25", 0.0: "0.0", 1e-7: "0.0000001", 1 / 3: str(1 / 3)}
    expected = {latitude: f"{text},-140.0" for latitude, text in latitudes.items()} | {
        None: None
    }
    check(
        spark,
        "double",
        lambda latitude: format_coordinates(latitude, lit(-140.0)),
        expected,
    )


def test_great_circle_distance_across_antimeridian(spark):
    zero = lit(0.0)
    [km] = apply_column_function(
        spark,
        "double",
        [179.5],
        lambda longitude: great_circle_km(longitude, zero, -longitude, zero),
    )
    assert km == pytest.approx(111.195, abs=1e-3)


def test_recommendation_formats_score_with_two_decimals(spark):
    messages = apply_column_function(
        spark,
        "double",
        [1234.5, -0.126, None],
        lambda score: format_recommendation(lit("A"), score),
    )
    assert (
        "A" in messages[0]
        and "$1234.50" in messages[0]
        and "$-0.13" in messages[1]
        and messages[2] is None
    )


def test_null_nan_and_empty_string_are_treated_as_missing(spark):
    df = make_df(
        spark,
        "id int, `a.b` string, n double",
        [(1, None, None), (2, "", NAN), (3, " ", 0.0)],
    )
    result = df.select("id", is_present(df, "a.b"), is_present(df, "n"))
    assert collect_sorted_rows(result) == [
        (1, False, False),
        (2, False, False),
        (3, True, True),
    ]
