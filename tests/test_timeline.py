"""Test time-series operators against brute-force results on data with many ties, long gaps and one hot key."""

import random
from datetime import timedelta
from itertools import groupby

from cabcompass.operators import timeline
from tests.builders import (
    at,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
PROBE_SCHEMA = "key string, asked timestamp_ntz, probe int"
FACT_SCHEMA = "key string, time timestamp_ntz, fact int"


def random_events(seed, count):
    rng = random.Random(seed)

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))
        return (
            at("2023-03-11")
            + QUARTER * (rng.randrange(40) + rng.choice([0, 0, 90, 3000]))
            + jitter
        )

    return [
        (rng.choice(["busy"] * 6 + ["b", "c", f"only {seed}"]), random_timestamp(), i)
        for i in range(count)
    ]


PROBES = random_events(1, 200)
FACTS = random_events(2, 200)


def test_asof_join_matches_latest_fact_with_unbounded_lookback(spark):
    probes = make_df(spark, PROBE_SCHEMA, PROBES)
    facts = make_df(spark, FACT_SCHEMA, FACTS * 2)
    joined = timeline.asof_join(
        probes, facts, ["key"], "asked", ["time", "fact"], slice_width=HOUR
    )
    candidates = [
        (
            probe,
            [fact[1:] for fact in FACTS if fact[0] == probe[0] and fact[1] <= probe[1]],
        )
        for probe in PROBES
    ]
    assert collect_sorted_rows(joined) == sort_rows(
        probe + max(prior_facts) for probe, prior_facts in candidates if prior_facts
    )


def test_next_within_excludes_window_start_and_includes_window_end(spark):
    null_key_probes = [(None, at("2023-03-11"), -1)]
    facts = make_df(
        spark,
        FACT_SCHEMA,
        [*FACTS, (None, at("2023-03-11 00:15"), -1), ("busy", None, -2)],
    )
    probes = make_df(spark, PROBE_SCHEMA, PROBES + null_key_probes)
    joined = timeline.next_within(probes, facts, "key", "asked", ["time", "fact"], HOUR)

    def find_next_fact(key, probe_time):
        candidates = [
            fact[1:]
            for fact in FACTS
            if fact[0] == key and probe_time < fact[1] <= probe_time + HOUR
        ]
        return min(candidates, default=(None, None))

    assert collect_sorted_rows(joined) == sort_rows(
        probe + find_next_fact(*probe[:2]) for probe in PROBES + null_key_probes
    )


def test_trailing_sums_include_both_window_bounds(spark):
    probes = make_df(spark, PROBE_SCHEMA, PROBES).withColumnRenamed("asked", "time")
    facts = make_df(spark, FACT_SCHEMA, FACTS)
    summed = timeline.trailing_sums(probes, facts, ["key"], "time", 2 * HOUR, ["fact"])

    def compute_expected_sum(key, probe_time):
        return sum(
            fact
            for fact_key, time, fact in FACTS
            if fact_key == key and probe_time - 2 * HOUR <= time <= probe_time
        )

    assert collect_sorted_rows(summed) == sort_rows(
        (*probe, compute_expected_sum(*probe[:2])) for probe in PROBES
    )


def test_trailing_sums_derive_window_columns_after_single_shuffle(spark):
    probes = make_df(spark, PROBE_SCHEMA, PROBES).withColumnRenamed("asked", "time")
    summed = timeline.trailing_sums(
        probes, make_df(spark, FACT_SCHEMA, FACTS), ["key"], "time", HOUR, ["fact"]
    )
    after_shuffle, before_shuffle = get_physical_plan(summed).split("Exchange")
    for expression in ("xxhash64", "CASE WHEN"):
        assert expression in after_shuffle and expression not in before_shuffle


def test_trailing_sums_preserve_null_keys_null_timestamps_and_duplicates(spark):
    noon = at("2023-01-01 12:00")
    probes = make_df(
        spark,
        "key string, time timestamp_ntz",
        [(None, noon), ("", noon), ("a", None), *[("a", noon)] * 2],
    )
    facts = make_df(
        spark, FACT_SCHEMA, [(None, noon, 1), ("a", noon, None), *[("a", noon, 2)] * 2]
    )
    summed = timeline.trailing_sums(probes, facts, ["key"], "time", HOUR, ["fact"])
    assert collect_sorted_rows(summed) == [
        (None, noon, 1),
        ("", noon, 0),
        ("a", None, 0),
        *[("a", noon, 4)] * 2,
    ]


def test_trailing_sums_keep_precision_after_large_value_leaves_window(spark):
    schema = "key string, time timestamp_ntz, paid double"
    facts = make_df(
        spark,
        schema,
        [("a", at("2023-01-01 00:10"), 1e300), ("a", at("2023-01-01 00:50"), 0.1)],
    )
    probes = make_df(spark, schema, [("a", at("2023-01-01 01:20"), None)]).drop("paid")
    assert collect_sorted_rows(
        timeline.trailing_sums(probes, facts, ["key"], "time", HOUR, ["paid"]), "paid"
    ) == [(0.1,)]


def test_with_lag_finds_previous_row_across_empty_time_buckets(spark):
    result = timeline.with_lag(
        make_df(spark, FACT_SCHEMA, FACTS),
        "key",
        ["time", "fact"],
        "fact",
        "previous",
        HOUR,
    )
    sorted_facts = sorted(FACTS)
    expected = [
        (*row, prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None,), *sorted_facts], sorted_facts)
    ]
    assert collect_sorted_rows(result) == expected


def test_sessionize_splits_only_when_gap_exceeds_threshold(spark):
    rng = random.Random(3)
    intervals = [
        (key, start, start + QUARTER * rng.choice([0, 1, 1, 9]), 1)
        for key, start, _ in FACTS[:90]
    ]
    expected = []
    for key, key_intervals in groupby(sorted(intervals), lambda interval: interval[0]):
        sessions = []
        for _, start, end, _ in key_intervals:
            if sessions and start <= sessions[-1][2] + 2 * QUARTER:
                sessions[-1] = (
                    key,
                    sessions[-1][1],
                    max(sessions[-1][2], end),
                    sessions[-1][3] + 1,
                )
            else:
                sessions.append((key, start, end, 1))
        expected += sessions
    df = make_df(
        spark,
        "key string, began timestamp_ntz, ended timestamp_ntz, trips int",
        intervals,
    )
    assert (
        collect_sorted_rows(
            timeline.sessionize(df, "key", "began", "ended", 2 * QUARTER, ["trips"])
        )
        == expected
    )


def test_timestamp_maps_to_latest_change_in_bucket_or_bucket_start(spark):
    def make_timestamps_df(*times):
        return make_df(
            spark, "time timestamp_ntz", [(at(f"2023-01-01 {time}"),) for time in times]
        )

    probes = make_timestamps_df("10:05", "10:10", "10:59", "10:59", "11:20")
    changes = make_timestamps_df("09:50", "10:10", "10:10", "11:21")
    actual = collect_sorted_rows(
        timeline.get_latest_change_times(probes, changes, "time", HOUR, "since")
    )
    assert [f"{change_time:%H:%M}" for _, change_time in actual] == [
        "10:00",
        "10:10",
        "10:10",
        "11:00",
    ]
