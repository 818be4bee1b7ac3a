"""Allow or block URLs using an arbitrarily large table of rules (`host`, `path`, `verdict`).

Hosts are keyed by their reversed labels, so `www.example.net` becomes `net.example.www.`. A host and its
subdomains then form one key interval, and any two intervals are either nested or disjoint. Rules and
URLs are sorted together by key and matched in a single sweep, using a stack of open intervals.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    raise_error,
    rand,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabcompass.functions.evaluation import let
from cabcompass.functions.missing import named
from cabcompass.session import get_shuffle_partitions
from cabcompass.shipping import ship_library

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _reversed_host_key(host: Column, suffix: str = ".") -> Column:
    """Build the reversed-host sort key. The suffix `/`, which sorts right after `.`, gives the interval's end."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(suffix))


@dataclass
class _HostRules:
    """The rules for one host, mapping each path to a rule name and verdict."""

    key: str
    by_path: dict[str, tuple[str, str]] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, host: str, path: str, verdict: str) -> None:
        if verdict == BLOCK or path not in self.by_path:
            self.by_path[path] = (host + path, verdict)
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        return filter(
            None, (self.by_path.get(path[:length]) for length in self.path_lengths)
        )


def _sweep_sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs against rules in one sorted range partition. Rows with a non-null verdict are rules."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                rule, verdict = max(
                    matches,
                    key=lambda rule: (len(rule[0]), rule[1] == BLOCK),
                    default=(None, None),
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key))
                stack[-1].add(host, path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        urls_with_rule = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))


def _salt_key(key: Column, salt: Column) -> Column:
    """Salt the key so a hot host can span partitions. The result sorts just after the key, in the same intervals."""
    return concat(key, lit(" "), F.hex(salt))


def _sample_range_bounds(keys: DataFrame, num_ranges: int) -> list[str]:
    """Compute boundaries that split the keys into roughly equal ranges, using a bounded-size sample."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(1, keys.count()))
    salted_keys = keys.sample(fraction, seed=0).select(
        _salt_key(col("key"), xxhash64(rand(1)))
    )
    sample = sorted(row[0] for row in salted_keys.collect())
    return (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )


def _range_index(key: Column, bounds: list[str]) -> Column:
    """Count the bounds that are less than or equal to the key, using binary search."""
    bounds_array = lit(bounds).cast("array<string>")
    strides = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, index + stride - 1) <= value, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(key, binary_search)


def _rule_events(rules: DataFrame) -> DataFrame:
    verdict = col("verdict")
    validated_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error("a verdict must be allow or block")
    )
    complete_rules = rules.filter((col("host") != "") & verdict.isNotNull())
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return complete_rules.select(
        _reversed_host_key(host).alias("key"),
        host.alias("host"),
        path.alias("path"),
        validated_verdict.alias("verdict"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and the `verdict`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match (host plus path) wins; ties go to a blocking rule, then to the more specific host. If no rule
    matches, as for a null URL, `rule` is null and the verdict is `default`. Rules without a host or
    verdict are ignored, and a null rule path is treated as empty. Duplicate rows are preserved. Input
    columns named like an added column are replaced. All others go through the single shuffle, so drop
    large unused columns first.

    Neither side is broadcast. Each rule is replicated to every range partition that its interval
    overlaps, and a task holds only the rules for one host and its parent domains at a time.
    """
    ship_library(pages.sparkSession)
    passthrough = pages.drop("host", "path", "rule", "verdict")
    host = url_host(col("url"))
    row = struct(*map(named, passthrough.columns))
    urls = passthrough.select(
        row.alias("row"), host.alias("host"), url_path(col("url")).alias("path")
    )
    urls = urls.withColumn("key", _reversed_host_key(col("host")))
    rule_events = _rule_events(rules)

    num_ranges = get_shuffle_partitions(pages.sparkSession)
    bounds = _sample_range_bounds(
        urls.select("key").union(rule_events.select("key")), num_ranges
    )
    url_range = _range_index(
        _salt_key(col("key"), xxhash64(col("row").cast("string"))), bounds
    )
    rule_ranges = sequence(
        _range_index(col("key"), bounds),
        _range_index(_reversed_host_key(col("host"), "/"), bounds),
    )
    events = urls.withColumn("range", url_range).unionByName(
        rule_events.withColumn("range", explode(rule_ranges)), allowMissingColumns=True
    )
    sorted_events = events.repartitionById(num_ranges, "range").sortWithinPartitions(
        "key", col("verdict").isNull()
    )

    match_schema = StructType.fromDDL(
        "host string, path string, rule string, verdict string"
    )
    results = sorted_events.mapInArrow(
        _sweep_sorted_range, StructType([events.schema["row"], *match_schema])
    )
    return results.select(
        "row.*",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )
