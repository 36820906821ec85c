"""Detect skewed keys and distribute their rows across tasks."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from examlake.operators.columns import all_of

# A key is skewed when its row count exceeds this threshold.
SKEW_THRESHOLD_ROWS = 50_000

# Only the largest keys get skew handling, which bounds the broadcast size. Each remaining key
# accounts for less than 1 / MAX_HEAVY_KEYS of the work and takes the regular, exact code path.
MAX_HEAVY_KEYS = 10_000

# The size limit for broadcasting a materialized table, and the estimated overhead per value.
MAX_BROADCAST_BYTES = 64 << 20
_VALUE_BYTES = 16


def find_skewed_keys(
    key_counts_df: DataFrame, keys: Sequence[str], row_count: Column, heavy_rows: int
) -> DataFrame | None:
    """Filter a table with one row per key to its skewed keys, or return None if there are none.

    The result is computed eagerly and only once. It has at most ``MAX_HEAVY_KEYS`` rows and
    carries a broadcast hint.
    """
    return to_broadcast_df(
        collect_skewed_keys(key_counts_df, keys, row_count, heavy_rows), key_counts_df
    )


def collect_skewed_keys(
    key_counts_df: DataFrame, keys: Sequence[str], row_count: Column, heavy_rows: int
) -> pa.Table:
    """Collect the rows of ``find_skewed_keys`` to the driver, largest key first."""
    skewed_keys_df = key_counts_df.filter(row_count > heavy_rows)
    return (
        skewed_keys_df.orderBy(row_count.desc(), *keys).limit(MAX_HEAVY_KEYS).toArrow()
    )


def to_broadcast_df(arrow_table: pa.Table, source_df: DataFrame) -> DataFrame | None:
    """Convert rows collected from ``source_df`` to a broadcast DataFrame, or None if empty."""
    if not len(arrow_table):
        return None
    return F.broadcast(
        source_df.sparkSession.createDataFrame(arrow_table, source_df.schema)
    )


def null_safe_join_condition(left: Sequence[str], right: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition that pairs two key lists by position."""
    return all_of(
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in zip(left, right)
    )


def null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on shared key columns, keeping only the key columns from ``df``.

    ``lookup_df`` should have one row per key. Spark broadcasts it if it is small, and otherwise
    splits the skewed partitions of ``df``.
    """
    lookup_keys = [f"_lookup_{index}" for index in range(len(keys))]
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(renamed_df, null_safe_join_condition(keys, lookup_keys), how).drop(
        *lookup_keys
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows, including duplicates, and is stable across task retries.

    Rows read directly from a Parquet scan are hashed by file name and row index. This uses no
    data columns, so predicate pushdown and column pruning still apply. Other rows are hashed by
    their values and input partition ID.
    """
    if _is_parquet_scan(df):
        file_metadata = df.metadataColumn("_metadata")
        return F.hash(file_metadata["file_name"], file_metadata["row_index"])
    hash_columns = [
        field.name for field in df.schema if _is_simple_type(field.dataType)
    ]
    return F.hash(F.spark_partition_id(), *hash_columns)


def salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in the range ``[0, num_buckets)`` for each row."""
    return F.pmod(row_hash(df), num_buckets)


def split_by_skew(
    df: DataFrame, keys: Sequence[str], heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(non_skewed, skewed)`` by key; the latter is None if no key is skewed."""
    skewed_keys_df = _find_skewed_keys(df, keys, heavy_rows)
    if skewed_keys_df is None:
        return df, None
    return null_safe_lookup(df, skewed_keys_df, keys, "left_anti"), null_safe_lookup(
        df, skewed_keys_df, keys, "left_semi"
    )


def aggregate_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply aggregations that each group by a superset of ``keys``, sharing a single shuffle.

    Groups of one or two rows gain nothing from partial aggregation, and unclustered rows compress
    poorly, so non-skewed rows are repartitioned by ``keys`` without pre-aggregation. Skewed rows
    are partially aggregated first, then shuffled by their full grouping key.
    """
    non_skewed_df, skewed_df = split_by_skew(df, keys, heavy_rows)
    aggregated_df = aggregate_fn(non_skewed_df.repartition(*keys))
    return (
        aggregated_df
        if skewed_df is None
        else aggregated_df.union(aggregate_fn(skewed_df))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized table of scalar columns fits in ``MAX_BROADCAST_BYTES``."""
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + _VALUE_BYTES * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes ``is_broadcastable``."""
    return F.broadcast(df) if is_broadcastable(df) else df


def _is_parquet_scan(df: DataFrame) -> bool:
    """Check whether rows map one-to-one to Parquet file rows.

    The row index is no longer meaningful after a join or a distinct.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _is_simple_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_simple_type(field.dataType) for field in kind)
    return isinstance(kind, (StringType, NumericType, DateType, TimestampType))


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], heavy_rows: int
) -> DataFrame | None:
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return find_skewed_keys(key_counts_df, keys, F.col("_rows"), heavy_rows)
