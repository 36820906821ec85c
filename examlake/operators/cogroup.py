"""Cogroup several DataFrames by key into pages of bounded size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.ranking import with_distributed_row_number, preceding_weight_sum
from examlake.operators.skew import SKEW_THRESHOLD_ROWS, split_by_skew


def cogroup(
    dfs_by_name: Mapping[str, DataFrame],
    keys: Sequence[str],
    page_size: int = 1000,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one row per key and ``page_no``, with an array of records for each named input.

    A record is a struct of an input's non-key columns. Each input's records are sorted by those
    columns (nulls first, duplicates kept) and split into pages of ``page_size``, which bounds
    the size of each output row. An input with no records on a page has an empty array there.
    Null keys are grouped like any other value.

    Non-skewed keys are numbered and aggregated after a single shuffle. Skewed keys use a
    distributed sort and are only collected page by page.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    input_names = list(dfs_by_name)
    records_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (_to_tagged_records(df, keys, name) for name, df in dfs_by_name.items()),
    )
    partition_cols = [*keys, "_side"]
    non_skewed_df, skewed_df = split_by_skew(records_df, keys, heavy_rows)
    position = preceding_weight_sum(F.lit(1), partition_cols, input_names)
    numbered_dfs = [non_skewed_df.repartition(*keys).withColumn("position", position)]
    if skewed_df is not None:
        numbered_dfs.append(
            with_distributed_row_number(skewed_df, partition_cols, input_names)
        )

    page_no = F.floor(F.col("position") / page_size).cast("int").alias("page_no")
    record_arrays = [
        F.sort_array(F.collect_list(name)).alias(name) for name in input_names
    ]
    page_dfs = (df.groupBy(*keys, page_no).agg(*record_arrays) for df in numbered_dfs)
    return reduce(DataFrame.unionByName, page_dfs)


def _to_tagged_records(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    record = F.struct(*(column for column in df.columns if column not in keys))
    return df.select(*keys, F.lit(name).alias("_side"), record.alias(name))
