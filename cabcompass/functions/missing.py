"""Missing-value checks. Null, NaN and empty strings count as missing; whitespace-only strings do not."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted to handle dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_present(df: DataFrame, name: str) -> Column:
    """Check whether the column has a non-missing value. Never returns null."""
    column = named(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return column.isNotNull() & ~isnan(column)
    if isinstance(data_type, StringType):
        return column.isNotNull() & (column != "")
    return column.isNotNull()


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Check whether all the given columns have non-missing values. Never returns null."""
    return reduce(operator.and_, (is_present(df, name) for name in names), lit(True))


def value_or_null(df: DataFrame, name: str) -> Column:
    """Normalize the column's missing values to null."""
    return when(is_present(df, name), named(name))


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")
