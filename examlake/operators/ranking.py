"""Exact row positions and quantiles within groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.skew import SKEW_THRESHOLD_ROWS, null_safe_lookup, split_by_skew
from examlake.sources.scratch import materialize

# The median is the mean of the values at these two ranks.
MEDIAN_RANKS = {
    "lower": lambda size: F.floor((size + 1) / 2),
    "upper": lambda size: F.floor(size / 2) + 1,
}


def preceding_weight_sum(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the exclusive prefix sum of ``weight`` per group. Each group runs in a single task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(running_window) - weight


def compute_slice_offsets(
    extents_df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Compute the offset (``shift``) that converts slice-local positions to group positions.

    ``extents_df`` has one row per slice of a group, with the slice's first local position
    (``start``) and its ``length``.
    """
    offset = preceding_weight_sum(F.col("length"), keys, order_by) - F.col("start")
    return extents_df.withColumn("shift", offset).drop("start", "length")


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number per group as ``position``, splitting groups across tasks."""
    sorted_df = _range_partition(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sliced_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    offset_df = _with_slice_offset(
        sliced_df, keys, start=F.min("_row"), length=F.count("*")
    )
    return offset_df.select(
        *df.columns, (F.col("_row") + F.col("shift")).alias("position")
    )


def with_distributed_prefix_sum(
    df: DataFrame, weight: Column, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``preceding_weight_sum`` as ``position``, splitting groups across tasks."""
    sliced_df = materialize(_range_partition(df, keys, order_by))
    offset_df = _with_slice_offset(
        sliced_df, keys, start=F.lit(0), length=F.sum(weight)
    )
    position = preceding_weight_sum(weight, [*keys, "_slice"], order_by) + F.col(
        "shift"
    )
    return offset_df.select(*df.columns, position.alias("position"))


def with_skew_aware_prefix_sum(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``preceding_weight_sum`` as ``position``, splitting only skewed groups across tasks.

    ``df`` should be materialized.
    """
    non_skewed_df, skewed_df = split_by_skew(df, keys, heavy_rows)
    positioned_df = non_skewed_df.withColumn(
        "position", preceding_weight_sum(weight, keys, order_by)
    )
    if skewed_df is None:
        return positioned_df
    return positioned_df.union(
        with_distributed_prefix_sum(skewed_df, weight, keys, order_by)
    )


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct values (``value``) and their row counts (``copies``)."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("copies"))


def order_statistics(
    histogram_df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Callable[[Column], Column]],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return ``value_count`` and the values at exact ranks for each group of a ``histogram``.

    ``ranks`` maps each output column to a function from the group size to a one-based rank in
    ascending order. Groups with many distinct values are ranked across multiple tasks. The
    histogram is read more than once, so materialize it first.
    """
    frequency = F.col("copies")
    position = F.col("position")
    group_size = F.col("value_count")
    rank_aggs = [
        F.max(F.when(position < rank_fn(group_size), F.col("value"))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    non_skewed_df, skewed_df = split_by_skew(histogram_df, keys, heavy_rows)
    positioned_df = non_skewed_df.withColumns(
        {
            "position": preceding_weight_sum(frequency, keys, ["value"]),
            "value_count": F.sum(frequency).over(Window.partitionBy(*keys)),
        }
    )
    stats_df = positioned_df.groupBy(*keys, group_size).agg(*rank_aggs)
    if skewed_df is None:
        return stats_df
    sizes_df = F.broadcast(
        skewed_df.groupBy(*keys).agg(F.sum(frequency).alias("value_count"))
    )
    positioned_df = null_safe_lookup(
        with_distributed_prefix_sum(skewed_df, frequency, keys, ["value"]),
        sizes_df,
        keys,
    )
    return stats_df.unionByName(
        positioned_df.groupBy(*keys, group_size).agg(*rank_aggs)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the resulting partition ID as ``_slice``.

    The input partition ID breaks ties, so that equal rows can also be split. Range boundaries
    vary between evaluations, so materialize the result before computing slice sizes.
    """
    return (
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )


def _with_slice_offset(
    sliced_df: DataFrame, keys: Sequence[str], start: Column, length: Column
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    extents_df = sliced_df.groupBy(*slice_key).agg(
        start.alias("start"), length.alias("length")
    )
    return null_safe_lookup(
        sliced_df,
        materialize(compute_slice_offsets(extents_df, keys, ["_slice"])),
        slice_key,
    )
