"""Per-key time series operators: as-of joins, lags, sessionization and rolling sums.

None of them sorts a key's full history in one task or compares rows pairwise: a hot key is split
into time slices, and only a summary of each slice is carried over to the next.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from cabcompass.functions.times import DAY, time_bucket_index, time_bucket_start


def _cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    # Spark sorts fastest on the first sort column, so lead with a hash that distinguishes the groups.
    window = Window.partitionBy(xxhash64(*keys), *keys)
    return window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    fact_order: Sequence[str],
    slice_width: timedelta = 14 * DAY,
) -> DataFrame:
    """Join each probe row to its key's latest fact at or before `probe_time`. Unmatched rows are dropped.

    `fact_order` is the fact's timestamp column followed by tie-breakers; the highest values win. Join
    keys must not be null.
    """
    payload_cols = [
        *fact_order,
        *(name for name in facts.columns if name not in (*keys, *fact_order)),
    ]
    slice_keys = [*keys, "_slice"]
    probes = probes.withColumn(
        "_slice", time_bucket_index(col(probe_time), slice_width)
    )
    facts = (
        facts.groupBy(*keys, col(fact_order[0]).alias("_time"))
        .agg(F.max(struct(*payload_cols)).alias("_fact"))
        .withColumn("_slice", time_bucket_index(col("_time"), slice_width))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    probed_slices = (
        probes.select(slice_keys).distinct().withColumn("_probed", lit(True))
    )
    carryover_facts = (
        facts.unionByName(probed_slices, allowMissingColumns=True)
        .groupBy(slice_keys)
        .agg(F.max("_fact").alias("_closing"), F.max("_probed").alias("_probed"))
        .withColumn("_fact", last("_closing", ignorenulls=True).over(preceding_window))
        .filter(col("_probed") & col("_fact").isNotNull())
        .select(*slice_keys, "_fact", col("_fact")[fact_order[0]].alias("_time"))
    )
    events = probes.withColumn("_time", col(probe_time)).unionByName(
        facts.unionByName(carryover_facts), allowMissingColumns=True
    )
    latest_fact = last("_fact", ignorenulls=True).over(
        _cumulative_window(slice_keys, "_time", col("_fact").isNull())
    )
    matched = events.withColumn("_known", latest_fact).filter(
        col("_fact").isNull() & col("_known").isNotNull()
    )
    return matched.select(*probes.drop("_slice").columns, "_known.*")


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Add `input_col` lagged by one row per key. `order_by` must be a total order starting with a timestamp."""
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    flagged = df.withColumn(
        "_slice", time_bucket_index(col(order_by[0]), slice_width)
    ).withColumns(
        {
            output_col: lag(input_col).over(slice_window),
            "_opens": lag("_slice").over(slice_window).isNull(),
            "_closes": lead("_slice").over(slice_window).isNull(),
        }
    )
    boundary_rows = flagged.filter(col("_opens") | col("_closes")).withColumn(
        output_col, lag(input_col).over(Window.partitionBy(key).orderBy(*order_by))
    )
    return (
        flagged.filter(~col("_opens"))
        .unionByName(boundary_rows.filter("_opens"))
        .drop("_slice", "_opens", "_closes")
    )


def sessionize(
    df: DataFrame, key: str, start: str, end: str, gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals into sessions, summing the `sums` columns.

    An interval starts a new session if it begins more than `gap` after all earlier intervals end.
    Intervals that begin in the same time bucket of width `gap` share a session, so they are merged before
    the shuffle, leaving at most one row per key and bucket. No interval may end before it starts.
    """
    aggregates = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sums),
    ]
    buckets = df.groupBy(key, time_bucket_index(col(start), gap).alias("_slot")).agg(
        *aggregates
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn("_opens", col(start) > prev_max_end + gap)
    sessionized = flagged.withColumn("_session", count_if("_opens").over(key_window))
    return sessionized.groupBy(key, "_session").agg(*aggregates).drop("_session")


def trailing_sums(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    sums: Sequence[str],
    open_start: bool = False,
) -> DataFrame:
    """Add to each probe row the rolling sums of its key's facts over the closed interval `[time - span, time]`.

    With `open_start`, the lower bound is exclusive.

    Time is split into blocks of length `span`. A probe's window is then a prefix of its own block
    plus a suffix of the previous one, both running sums. Nothing is subtracted, so one huge value
    cannot cause precision loss in later windows, and identical windows give identical sums.
    """
    timestamp = col(time)
    prefix_role, probe_role, suffix_role = 0, 1, 2
    fact_events = array(
        struct(timestamp.alias(time), lit(prefix_role).alias("_role")),
        struct((timestamp + span).alias(time), lit(suffix_role).alias("_role")),
    )
    events = (
        probes.withColumn("_role", lit(probe_role))
        .unionByName(
            facts.select(*keys, *sums, inline(fact_events)), allowMissingColumns=True
        )
        .withColumn("_block", time_bucket_index(timestamp, span))
        # Repartition early: the windows' own shuffle would include the sort hash and two copies of each summed column.
        .repartition(*keys, "_block")
    )
    asc_window = _cumulative_window([*keys, "_block"], time, "_role")
    desc_window = _cumulative_window(
        [*keys, "_block"], desc(time), asc("_role") if open_start else desc("_role")
    )

    def running_sum(name: str, role: int, window: WindowSpec) -> Column:
        return F.sum(when(col("_role") == role, col(name)).otherwise(0)).over(window)

    totals = {
        name: running_sum(name, prefix_role, asc_window)
        + running_sum(name, suffix_role, desc_window)
        for name in sums
    }
    return (
        events.withColumns(totals)
        .filter(col("_role") == probe_role)
        .drop("_role", "_block")
    )


def get_latest_change_times(
    times: DataFrame,
    changes: DataFrame,
    time: str,
    bucket_width: timedelta,
    output_col: str,
) -> DataFrame:
    """Map each distinct `time` to the latest change at or before it in its time bucket, or else the bucket start."""
    events = (
        times.select(time, lit(False).alias("_changes"))
        .union(changes.select(time, lit(True)))
        .distinct()
    )
    bucketed = events.withColumn("_slot", time_bucket_start(col(time), bucket_width))
    latest_change = F.max(when(col("_changes"), col(time))).over(
        _cumulative_window(["_slot"], time, desc("_changes"))
    )
    return (
        bucketed.withColumn(output_col, coalesce(latest_change, "_slot"))
        .filter(~col("_changes"))
        .select(time, output_col)
    )


def next_within(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_order: Sequence[str],
    span: timedelta,
) -> DataFrame:
    """Left join each probe row to its key's earliest fact strictly after `probe_time` and at most `span` later.

    `fact_order` is the fact's timestamp column followed by tie-breakers; the lowest values win. Null
    join keys never match.
    """
    payload_cols = [
        *fact_order,
        *(name for name in facts.columns if name not in (key, *fact_order)),
    ]
    bucket = time_bucket_index(col("_time"), span)
    candidate_facts = (
        facts.filter(col(key).isNotNull() & col(fact_order[0]).isNotNull())
        .groupBy(key, col(fact_order[0]).alias("_time"))
        .agg(F.min(struct(*payload_cols)).alias("_fact"))
        .withColumn("_slot", explode(array(bucket - 1, bucket)))
    )
    events = probes.withColumn("_time", col(probe_time)).withColumn("_slot", bucket)
    events = events.unionByName(candidate_facts, allowMissingColumns=True)
    desc_window = _cumulative_window(
        [key, "_slot"], desc("_time"), col("_fact").isNotNull()
    )
    next_fact = last("_fact", ignorenulls=True).over(desc_window)
    joined = events.withColumn("_next", next_fact).filter(col("_fact").isNull())
    fact_within_span = when(
        col("_next")[fact_order[0]] <= col(probe_time) + span, col("_next")
    )
    return joined.withColumn("_next", fact_within_span).select(
        *probes.columns, "_next.*"
    )
