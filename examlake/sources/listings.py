"""Distributed listing and reading of heavily partitioned tables on a mounted file system.

On every read, Spark collects a table's full file listing on the driver and then spends
milliseconds opening each file. With one partition per delivery, that overhead exceeds the cost of
reading the data. Here executors build the listing as a DataFrame and read small files with Arrow.
"""

from collections.abc import Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from examlake.sources import folders
from examlake.sources.files import repartition_files, get_executor_storage
from examlake.sources.scratch import materialize
from examlake.sources.task_io import list_data_files, partition_folders, read_files

# Below this partition count, distributed listing is not worth the job overhead.
MANY_FOLDERS = 1_000

# Above this average file size, read time outweighs per-file overhead and Spark's scan is faster.
SMALL_FILE_BYTES = 32 << 10

# Target bytes per task, and the estimated cost of opening a file, in bytes.
_TASK_BYTES, _OPEN_BYTES = 8 << 20, 2 << 10


def list_files_if_large(
    spark: SparkSession,
    root: str,
    keys: Sequence[StructField],
    within: DataFrame | None,
) -> DataFrame | None:
    """Materialize the partition values, ``length`` and ``file_uri`` of the selected files.

    Returns None if the table has fewer than ``MANY_FOLDERS`` partitions. Listing moves from the
    driver to the executors once that threshold is reached and there is a folder for each core.
    """
    storage, folder_uris, depth = get_executor_storage(spark), [root], 0
    while len(folder_uris) < MANY_FOLDERS:
        if depth == len(keys):
            return None
        key_name = keys[depth].name
        children = (
            child
            for uri in folder_uris
            for child in partition_folders(storage, uri, key_name)
        )
        first_batch = list(islice(children, MANY_FOLDERS))
        if (
            len(first_batch) == MANY_FOLDERS
            and len(folder_uris) >= spark.sparkContext.defaultParallelism
        ):
            break
        folder_uris, depth = [*first_batch, *children], depth + 1

    def prune_partitions(df: DataFrame, path_keys: Sequence[StructField]) -> DataFrame:
        df = df.select(*extract_partition_columns(F.col("file_uri"), path_keys), "*")
        join_keys = [
            key.name
            for key in path_keys
            if within is not None and key.name in within.columns
        ]
        return (
            df.join(within.select(join_keys).distinct(), join_keys, "semi")
            if join_keys
            else df
        )

    walk = partial(
        list_data_files, storage=storage, keys=[key.name for key in keys[depth:]]
    )
    folders_df = prune_partitions(
        spark.createDataFrame(pa.table({"file_uri": folder_uris})), keys[:depth]
    )
    folders_df = folders_df if within is None else repartition_files(folders_df)
    files_df = folders_df.select("file_uri").mapInArrow(
        walk, "length long, file_uri string"
    )
    return materialize(
        prune_partitions(files_df, keys).select(
            *(key.name for key in keys), *files_df.columns
        )
    )


def extract_partition_columns(
    path: Column, keys: Sequence[StructField]
) -> list[Column]:
    """Parse typed partition columns from a Hive-style path."""
    return [
        folders.extract_partition_value(path, key.name)
        .cast(key.dataType)
        .alias(key.name)
        for key in keys
    ]


def read_if_small(
    listing: DataFrame, stored: StructType, copied: list[str]
) -> DataFrame | None:
    """Read the files' ``stored`` columns with Arrow and append the listing's ``copied`` columns.

    Returns None if the average file size exceeds ``SMALL_FILE_BYTES``.
    """
    spark = listing.sparkSession
    num_files, total_bytes = listing.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    if total_bytes > num_files * SMALL_FILE_BYTES:
        return None
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(num_files, num_cores),
        (total_bytes + num_files * _OPEN_BYTES) // _TASK_BYTES,
    )
    stored = stored.toNullable()
    read_fn = partial(
        read_files,
        storage=get_executor_storage(spark),
        stored=to_arrow_schema(stored),
        copied=copied,
    )
    output_schema = StructType([*stored, *(listing.schema[name] for name in copied)])
    return _prevent_auto_broadcast(
        listing.repartition(num_tasks, "file_uri")
    ).mapInArrow(read_fn, output_schema)


def _prevent_auto_broadcast(listing: DataFrame) -> DataFrame:
    """Drop the listing's plan statistics so Spark does not underestimate and broadcast the data."""
    spark, jdf = listing.sparkSession, listing._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
