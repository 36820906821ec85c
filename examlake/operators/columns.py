"""Small helpers for building conditions and columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters will not re-evaluate.

    Predicate pushdown inlines a projected expression into every filter that references it.
    The optimizer cannot inline a generator's output, so the column is computed once per row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def weighted_mode(value: Column, weight: Column) -> Column:
    """Aggregate pre-counted values to the highest-weighted non-null one; ties go to the smallest."""
    sort_key = F.struct((-weight).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
