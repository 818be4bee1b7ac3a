import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cabcompass.operators import profile
from cabcompass.plans import profiles
from cabcompass.plans.shared_sql import PICKUPS, build_query, value_or_null
from tests.builders import NAN, make_df, collect_sorted_rows
from tests.comparison import connect_duckdb

SCHEMA = "number double, `a.text` string, unused double"
ROWS = [
    (1.0, "a", None),
    (2.0, "A", NAN),
    (3.0, "a", None),
    (10.0, " ", None),
    (NAN, "", None),
    (None, None, None),
]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def get_column_values(connection, column):
    return connection.sql(
        f"SELECT {value_or_null(column)} AS v FROM taxi_trips WHERE v IS NOT NULL ORDER BY v"
    ).df()["v"]


def test_profiles_exclude_missing_values(spark):
    df = make_df(spark, SCHEMA, ROWS)
    assert collect_sorted_rows(profile.describe(df)) == [
        (
            "number",
            4,
            4.0,
            pytest.approx(np.std([1, 2, 3, 10], ddof=1)),
            1.0,
            1.75,
            2.5,
            4.75,
            10.0,
        ),
        ("unused", 0, *[None] * 7),
    ]
    assert collect_sorted_rows(profile.missing_counts(df)) == [
        ("a.text", 2),
        ("number", 2),
        ("unused", 6),
    ]
    ranked = profile.ranked_value_counts(df, ["a.text"])
    assert collect_sorted_rows(ranked, "rank", "value", "frequency") == [
        (1, "a", 2),
        (2, " ", 1),
        (3, "A", 1),
    ]


def test_std_dev_is_numerically_stable_for_large_values(spark, as_if_large):
    values = (1e9 + np.random.default_rng(0).integers(40, size=500) / 8).tolist()
    [stats] = profile.describe(
        make_df(spark, "code double", [(value,) for value in values])
    ).collect()
    assert stats.std_dev == pytest.approx(np.std(values, ddof=1), rel=1e-11)


def test_distinct_counts_compare_numbers_by_value(spark):
    df = make_df(spark, SCHEMA, [*ROWS, (0.0, "a ", None), (-0.0, None, None)])
    expected = [("a.text", 4), ("number", 5), ("unused", 0)]
    assert (
        collect_sorted_rows(
            profile.distinct_counts(df), "column_name", "distinct_count"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            profile.approx_distinct_counts(df), "column_name", "distinct_estimate"
        )
        == expected
    )


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = make_df(spark, "time timestamp_ntz", [])
    assert collect_sorted_rows(profile.column_summary(empty_df)) == [
        ("time", 0, "timestamp", 0, 0, 1)
    ]
    steps = [([], ["time"]), (["time"], ["time"])]
    assert collect_sorted_rows(profile.missing_by_step(empty_df, steps)) == [
        (0, "time", 0, 0),
        (1, "time", 0, 0),
    ]


def test_frequent_values_are_found_in_high_cardinality_column(spark):
    value = (
        when(col("id") % 200 == 0, -1)
        .when(col("id") % 260 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(100_000).select(value.alias("v"))
    assert collect_sorted_rows(profile.frequent_values(df, ["v"], 0.005)) == [
        (-1, 500, 100_000)
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        for column, count, *estimates in profiles.approx_quartiles(
            spark, data_dir
        ).collect():
            values = get_column_values(connection, column)
            assert count == len(values)
            for probability, estimate in zip(
                (0.25, 0.5, 0.75, 0.99), estimates, strict=True
            ):
                assert (
                    np.abs(
                        np.flatnonzero(values == estimate) + 1 - probability * count
                    ).min()
                    <= 0.001 * count + 1
                )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        for column, count, estimate in profiles.approx_distinct_counts(
            spark, data_dir
        ).collect():
            values = get_column_values(connection, column)
            assert count == len(values) and is_close_count(estimate, values.nunique())


def test_merged_sketches_do_not_double_count_taxis(spark, data_dir):
    periods = (
        "unnest([strftime(began, '%Y-%m'), strftime(began, '%Y'), 'all']) AS period"
    )
    sql = f"SELECT name, period, count(*), count(DISTINCT taxi_id) FROM (SELECT *, {periods} FROM pickups) GROUP BY ALL"
    with connect_duckdb(data_dir) as connection:
        exact = sorted(connection.sql(build_query(PICKUPS, sql)).fetchall())
    for actual, expected in zip(
        collect_sorted_rows(profiles.approx_active_taxis(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and is_close_count(actual[3], expected[3])
