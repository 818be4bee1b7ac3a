"""URL filter tests. All hosts and rules are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cabcompass.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string"


def brute_force_url_verdict(url, rules):
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + prefix), verdict, len(rule_host), rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(0)
    labels = ["a", "ab", "a-b", "a b", "é", "🚕", "\uffee", "net"]

    def random_host(max_labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, max_labels)))

    def random_path():
        return "".join(rng.choices(["/", "/a", "/ab", "/A"], k=rng.randrange(4)))

    rules = [
        (random_host(3), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    hosts = [rng.choice([str, str.upper])(random_host(4)) for _ in range(2000)]
    urls = [
        f"http://{host}{random_path()}{rng.choice(['', '?q=/a', '#/a'])}"
        for host in hosts
    ]
    urls += [
        None,
        "",
        "net/a",
        "://",
        "x://net",
        "x://net./",
        "x://.net/",
        "x://net:80/",
        "a?b://net/a://c",
    ]
    urls += ["x://a\n.net/\n", f"x://{'a.' * 20_000}net/{'a' * 100_000}"]
    result = apply_url_rules(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)), make_df(spark, RULE_SCHEMA, rules)
    )
    assert collect_sorted_rows(result) == [
        (page_id, url, *brute_force_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert "Join" not in get_physical_plan(result)


def test_hot_url_is_distributed_across_partitions(spark):
    pages = spark.range(8000).withColumn("url", lit("http://hot.example.net/"))
    result = apply_url_rules(
        pages, make_df(spark, RULE_SCHEMA, [("hot.example.net", "/", "block")])
    )
    partition_counts = Counter(
        map(tuple, result.select("verdict", spark_partition_id()).collect())
    )
    assert {verdict for verdict, _ in partition_counts} == {"block"} and max(
        partition_counts.values()
    ) < 2000


def test_handles_nulls_duplicates_and_conflicting_rules(spark):
    rules = [("NET", None, "allow"), ("org", "/", "allow"), ("org", "/", "block")]
    rules += [(None, "", "allow"), ("com", "/", None)]
    rows = [
        (None, "x://a.net"),
        (1, "x://org/"),
        (1, "x://org/"),
        (2, "x://com/"),
        (3, None),
    ]
    pages = with_clashing_columns(
        make_df(spark, PAGE_SCHEMA, rows), "verdict", "key", "row", "range"
    )
    result = apply_url_rules(
        pages,
        with_clashing_columns(make_df(spark, RULE_SCHEMA, rules), "key"),
        default="block",
    )
    assert collect_sorted_rows(result, "page_id", "key", "rule", "verdict") == [
        (None, "mine", "net", "allow"),
        *[(1, "mine", "org/", "block")] * 2,
        (2, "mine", None, "block"),
        (3, "mine", None, "block"),
    ]


def test_handles_empty_pages_and_rules(spark):
    empty_rules = make_df(spark, RULE_SCHEMA, [])
    assert apply_url_rules(make_df(spark, PAGE_SCHEMA, []), empty_rules).isEmpty()
    assert collect_sorted_rows(
        apply_url_rules(make_df(spark, PAGE_SCHEMA, [(1, "x://a/")]), empty_rules),
        "verdict",
    ) == [("allow",)]


def test_unknown_verdict_raises(spark):
    rules = make_df(spark, RULE_SCHEMA, [("a", "/", "deny")])
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(make_df(spark, PAGE_SCHEMA, [(1, "x://a/")]), rules).collect()
