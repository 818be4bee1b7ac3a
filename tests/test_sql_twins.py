"""Check that named queries return the same columns, types and rows as their reference SQL, where defined."""

import importlib
import pkgutil

import pytest

from cabcompass import plans
from cabcompass.plans import shared_sql
from cabcompass.streaming import final_tables_sql, live_tables, requests, trip_feed
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql


def _get_module_pairs():
    """Pair each query module with its reference SQL module."""
    pairs = [
        (module, final_tables_sql) for module in (trip_feed, live_tables, requests)
    ]
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            pairs.append(
                tuple(
                    map(
                        importlib.import_module,
                        (module_info.name.removesuffix("_sql"), module_info.name),
                    )
                )
            )
    return pairs


def _get_query_sql_pairs():
    """Pair each query with the SQL constant of the same name in uppercase."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in _get_module_pairs()
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(sql_module, name.upper())
    ]


def test_every_sql_statement_has_matching_query():
    known_statements = [
        *(param.values[1] for param in _get_query_sql_pairs()),
        *vars(shared_sql).values(),
    ]
    unmatched = [
        name
        for _, sql_module in _get_module_pairs()
        for name, sql in vars(sql_module).items()
        if name[0].isupper()
        and str(sql).lstrip().startswith(("SELECT", "WITH"))
        and sql not in known_statements
    ]
    assert not unmatched


@pytest.mark.parametrize(("query", "sql"), _get_query_sql_pairs())
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]
