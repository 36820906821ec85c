"""Iterative outlier removal within groups (sigma clipping)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.skew import SKEW_THRESHOLD_ROWS, null_safe_lookup, split_by_skew
from examlake.sources.scratch import materialize

# The threshold is inclusive; this tolerance stops floating-point error from dropping boundary values.
_TOLERANCE_FACTOR = 1 + 1e-12


def trim_outliers(
    histogram_df: DataFrame,
    keys: Sequence[str],
    num_std_devs: float,
    max_iterations: int,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Remove outliers from a materialized ``histogram`` and return statistics for each group.

    Each iteration permanently removes values more than ``num_std_devs`` population standard
    deviations from the mean of the remaining values. The result has ``value_count``,
    ``kept_count``, ``mean_value``, ``std_dev``, ``min_kept`` and ``max_kept``.
    """
    if num_std_devs < 1:
        raise ValueError("under one deviation a pass could remove every value")
    non_skewed_df, skewed_df = split_by_skew(histogram_df, keys, heavy_rows)
    stats_df = _trim_with_windows(non_skewed_df, keys, num_std_devs, max_iterations)
    if skewed_df is None:
        return stats_df
    return stats_df.unionByName(
        _trim_with_aggregations(skewed_df, keys, num_std_devs, max_iterations)
    )


def _is_inlier(column_name: str, num_std_devs: float) -> Column:
    return (
        F.abs(F.col(column_name) - F.col("mean_value"))
        <= F.col("std_dev") * num_std_devs * _TOLERANCE_FACTOR
    )


def _weighted_value() -> Column:
    return F.col("value") * F.col("copies")


def _weighted_squared_deviation() -> Column:
    return F.pow(F.col("value") - F.col("mean_value"), 2) * F.col("copies")


def _trim_with_windows(
    histogram_df: DataFrame,
    keys: Sequence[str],
    num_std_devs: float,
    max_iterations: int,
) -> DataFrame:
    """Run all iterations after a single shuffle, for groups whose distinct values fit in one task."""
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("copies").over(group_window)
    count_and_mean = {
        "kept_count": group_size,
        "mean_value": F.sum(_weighted_value()).over(group_window) / group_size,
    }
    std_dev = F.sqrt(
        F.sum(_weighted_squared_deviation()).over(group_window) / F.col("kept_count")
    )

    def with_group_stats(df: DataFrame) -> DataFrame:
        return df.withColumns(count_and_mean).withColumn("std_dev", std_dev)

    inliers_df = with_group_stats(histogram_df.withColumn("value_count", group_size))
    for _ in range(max_iterations):
        inliers_df = with_group_stats(
            inliers_df.filter(_is_inlier("value", num_std_devs))
        )
    stat_columns = ("value_count", "kept_count", "mean_value", "std_dev")
    return inliers_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in stat_columns),
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
    )


def _trim_with_aggregations(
    histogram_df: DataFrame,
    keys: Sequence[str],
    num_std_devs: float,
    max_iterations: int,
) -> DataFrame:
    """Trim skewed groups by aggregating on each iteration, without shuffling their values.

    A group's inliers always form a single interval, so one row per group holds all the state.
    There are at most ``MAX_HEAVY_KEYS`` such rows, so they are safe to broadcast.
    """

    def compute_group_stats(df: DataFrame, value_count: Column) -> DataFrame:
        means_df = df.groupBy(*keys).agg(
            (F.sum(_weighted_value()) / F.sum("copies")).alias("mean_value")
        )
        group_stats_df = (
            null_safe_lookup(df, F.broadcast(means_df), keys)
            .groupBy(*keys)
            .agg(
                value_count.alias("value_count"),
                F.sum("copies").alias("kept_count"),
                F.max("mean_value").alias("mean_value"),
                F.sqrt(F.sum(_weighted_squared_deviation()) / F.sum("copies")).alias(
                    "std_dev"
                ),
                F.min("value").alias("min_kept"),
                F.max("value").alias("max_kept"),
            )
        )
        return materialize(group_stats_df)

    stats_df = compute_group_stats(histogram_df, F.sum("copies"))
    has_converged = _is_inlier("min_kept", num_std_devs) & _is_inlier(
        "max_kept", num_std_devs
    )
    for _ in range(max_iterations):
        if stats_df.filter(~has_converged).isEmpty():
            break
        inliers_df = (
            null_safe_lookup(histogram_df, F.broadcast(stats_df), keys)
            .filter(F.col("value").between(F.col("min_kept"), F.col("max_kept")))
            .filter(_is_inlier("value", num_std_devs))
        )
        stats_df = compute_group_stats(
            inliers_df.select(*histogram_df.columns, "value_count"),
            F.max("value_count"),
        )
    return stats_df
