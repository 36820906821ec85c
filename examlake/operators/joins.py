"""Null-safe equi-join that merges same-named columns and salts skewed keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from examlake.operators.columns import column
from examlake.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    collect_skewed_keys,
    to_broadcast_df,
    is_broadcastable,
    null_safe_lookup,
    salt,
    null_safe_join_condition,
)

JOIN_TYPES = ("left", "right", "inner", "outer")

# Maximum build-side rows per task for a shuffle hash join; above this, use a sort-merge join.
MAX_HASHED_ROWS = 250_000


class _JoinSide(NamedTuple):
    name: str
    rows: DataFrame
    keys: list[str]


class JoinKeyStats(NamedTuple):
    """Join key statistics: the salting plan for skewed keys and the left side's row count.

    Reusable for any join of the same two tables. An empty ``JoinKeyStats()`` is valid for any
    join and disables salting.
    """

    heavy: DataFrame | None = None
    left_rows: float = math.inf


def merge_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
    how: str = "inner",
    left_is_smaller: bool = False,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
    census: JoinKeyStats | None = None,
) -> DataFrame:
    """Join two DataFrames on null-safe keys, merging columns with the same name.

    Join keys are paired by position; ``right_on`` defaults to ``left_on``. A key with m left and
    n right rows produces m * n rows. A column present on both sides appears once: matched rows
    take the right value (the left value in a right join), even if it is null, and unmatched rows
    keep their own.

    Arguments are validated before any data is read. Keys are then counted eagerly, and any key
    that produces more than ``heavy_rows`` rows is salted across several tasks. The inputs are
    therefore evaluated twice and must be deterministic. Pass precomputed key statistics as
    ``census`` to skip the count. With ``left_is_smaller``, a shuffle hash join is used if the
    count shows that the left side fits, which avoids sorting the right side.
    """
    right_on = left_on if right_on is None else right_on
    _validate_join_arguments(left, right, left_on, right_on, how)
    left_aliases = {name: f"_left_{index}" for index, name in enumerate(left.columns)}
    right_aliases = {
        name: f"_right_{index}" for index, name in enumerate(right.columns)
    }
    left_side = _JoinSide(
        "left",
        left.toDF(*left_aliases.values()),
        [left_aliases[key] for key in left_on],
    )
    right_side = _JoinSide(
        "right",
        right.toDF(*right_aliases.values()),
        [right_aliases[key] for key in right_on],
    )
    census = census or compute_join_key_stats(
        left, right, left_on, right_on, heavy_rows
    )
    joined_df = _salted_join(left_side, right_side, how, left_is_smaller, census)
    use_right = F.isnull("_left_copy") if how == "right" else F.isnotnull("_right_copy")

    def merge_column(name: str) -> Column:
        if name in left_aliases and name in right_aliases:
            return F.when(use_right, F.col(right_aliases[name])).otherwise(
                F.col(left_aliases[name])
            )
        return F.col(left_aliases.get(name) or right_aliases[name])

    return joined_df.select(
        *(merge_column(name).alias(name) for name in left_aliases | right_aliases)
    )


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with one row per key, tolerating skewed keys.

    The lookup table is broadcast if its measured size is small; otherwise the join is salted.
    """
    if is_broadcastable(lookup_df):
        return null_safe_lookup(df, F.broadcast(lookup_df), keys, how)
    return merge_join(df, lookup_df, keys, how=how)


def compute_join_key_stats(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> JoinKeyStats:
    """Count rows per join key in a single job that reads only the key columns.

    Each skewed key gets a salt bucket count (``_buckets``) and the side to split (``_dealt``).
    """
    keys = [f"_key_{index}" for index in range(len(left_on))]
    left_keys_df, right_keys_df = (
        df.select(*map(column, key_cols), F.lit(is_left))
        for df, key_cols, is_left in ((left, left_on, True), (right, right_on, False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    output_rows = F.greatest(left_count, F.lit(1.0)) * F.greatest(
        right_count, F.lit(1.0)
    )
    num_buckets = F.ceil(
        F.least(output_rows / heavy_rows, F.lit(4 * _get_shuffle_partitions(left)))
    )
    key_counts_df = (
        left_keys_df.union(right_keys_df)
        .toDF(*keys, "is_left")
        .groupingSets([keys, []], *keys)
        .agg(
            F.when(F.grouping_id() == 0, output_rows)
            .otherwise(math.inf)
            .alias("_rows"),
            num_buckets.alias("_buckets"),
            F.when(left_count > right_count, "left").otherwise("right").alias("_dealt"),
            left_count.alias("_lefts"),
        )
    )
    # The grand total row has an infinite ``_rows`` value, so it sorts first.
    skewed_keys = collect_skewed_keys(key_counts_df, keys, F.col("_rows"), heavy_rows)
    return JoinKeyStats(
        to_broadcast_df(skewed_keys[1:], key_counts_df),
        sum(skewed_keys["_lefts"][:1].to_pylist()),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _validate_join_arguments(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str,
) -> None:
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; use one of {JOIN_TYPES}")
    for side, df, keys in (("left", left, left_on), ("right", right, right_on)):
        if isinstance(keys, str) or not isinstance(keys, Sequence):
            raise TypeError(
                f"the {side} keys must be a list of column names, not {keys!r}"
            )
        if not keys:
            raise ValueError(f"the {side} key list is empty")
        if missing_keys := [key for key in keys if key not in df.columns]:
            raise ValueError(f"the {side} side has no column {missing_keys}")
        if len(set(df.columns)) < len(df.columns):
            raise ValueError(f"the {side} side repeats a column name")
    if len(left_on) != len(right_on):
        raise ValueError(f"the key lists differ in length: {left_on} and {right_on}")
    for left_key, right_key in zip(left_on, right_on):
        if _is_string_type(left.schema[left_key].dataType) != _is_string_type(
            right.schema[right_key].dataType
        ):
            raise TypeError(
                f"only one of the keys {left_key!r} and {right_key!r} is text; cast it first"
            )


def _is_string_type(kind: DataType) -> bool:
    return isinstance(kind, StringType)


def _salted_join(
    left: _JoinSide,
    right: _JoinSide,
    how: str,
    left_is_smaller: bool,
    census: JoinKeyStats,
) -> DataFrame:
    """Join with each skewed key's larger side split into salt buckets and the other replicated.

    Adaptive query execution cannot do this for the null-supplying side of an outer join, or for
    a key with small inputs but a large output. ``_left_copy`` and ``_right_copy`` flag replicated
    rows, and are null where that side has no row.
    """
    num_partitions = _get_shuffle_partitions(left.rows)
    salt_plan_df = census.heavy
    left_df = _add_salt(left, salt_plan_df)
    right_df = _add_salt(right, salt_plan_df)
    spark_may_broadcast = salt_plan_df is None and how in ("inner", "right")
    if (
        left_is_smaller
        and not spark_may_broadcast
        and census.left_rows <= MAX_HASHED_ROWS * num_partitions
    ):
        left_df = left_df.hint("shuffle_hash")
    join_condition = null_safe_join_condition(left.keys, right.keys)
    if salt_plan_df is None:
        return left_df.join(right_df, join_condition, how)
    same_bucket = F.col("_left_salt") == F.col("_right_salt")
    joined_df = left_df.join(right_df, join_condition & same_bucket, how)
    # Drop unmatched replicas. The split side of a skewed key always has rows, so such a replica
    # just landed in an empty bucket and its matches are in other buckets.
    is_left_replica = F.col("_left_copy")
    is_right_replica = F.col("_right_copy")
    return joined_df.filter(
        ~(is_left_replica & is_right_replica.isNull())
        & ~(is_right_replica & is_left_replica.isNull())
    )


def _add_salt(side: _JoinSide, salt_plan_df: DataFrame | None) -> DataFrame:
    """Salt one side: 0 for non-skewed keys; one bucket if split, or all buckets if replicated."""
    if salt_plan_df is None:
        return side.rows.withColumn(f"_{side.name}_copy", F.lit(False))
    salts = (
        F.when(F.isnull("_dealt"), F.array(F.lit(0)))
        .when(F.col("_dealt") == side.name, F.array(salt(side.rows, F.col("_buckets"))))
        .otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))
    )
    return (
        side.rows.join(
            salt_plan_df,
            null_safe_join_condition(side.keys, salt_plan_df.columns[: len(side.keys)]),
            "left",
        )
        .withColumn("_salts", salts)
        .select(
            *side.rows.columns,
            F.coalesce(F.col("_dealt") != side.name, F.lit(False)).alias(
                f"_{side.name}_copy"
            ),
            F.explode("_salts").alias(f"_{side.name}_salt"),
        )
    )
