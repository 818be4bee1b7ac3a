"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator, for use as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, and Spark
    evaluates each copy. Predicates on a generator's output are not pushed down. The trade-off is
    that the column is computed even when unused.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if it is referenced repeatedly or inside a lambda."""
    return transform(array(expr), func)[0]
