"""Write heavily partitioned tables on a mounted file system.

Without its native library, Hadoop spawns a subprocess for every local file and folder it creates,
and the driver then commits partitions sequentially. With one partition per delivery, that
dominates load time. Here executors write the same layout with Arrow and also commit the files.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.schemas import STRING, build_schema
from examlake.sources import folders, listings
from examlake.sources.files import for_each_file, get_executor_storage
from examlake.sources.scratch import Workspace
from examlake.sources.task_io import (
    EMPTIED_MARKER,
    mark_whole_folders,
    occupied_partitions,
    place_drafts,
    put_file,
    write_drafts,
)

MARK_SUCCESS_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Skip checksum files for markers, since Hadoop would spawn an extra local subprocess for each.
_MARKER_OPTIONS = {
    "mapreduce.output.basename": EMPTIED_MARKER,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def truncate_partitions(keys: DataFrame, path: str) -> None:
    """Truncate the given partitions by overwriting each with a marker file that readers ignore."""
    num_cores = keys.sparkSession.sparkContext.defaultParallelism
    markers_df = keys.distinct().repartitionByRange(num_cores, *keys.columns)
    markers_df.withColumn("_", F.lit("")).write.partitionBy(*keys.columns).mode(
        "overwrite"
    ).options(partitionOverwriteMode="dynamic", **_MARKER_OPTIONS).text(path)


def _bulk_truncate_partitions(keys: DataFrame, root: str, work: Workspace) -> None:
    """Truncate partitions, using one marker for a parent folder that contains nothing else."""
    *parent_keys, leaf_key = keys.columns
    storage = get_executor_storage(keys.sparkSession)
    flag_fn = partial(mark_whole_folders, storage=storage, root=root, keys=keys.columns)
    by_parent_df = keys.groupBy(*parent_keys).agg(
        F.collect_set(leaf_key).alias(leaf_key)
    )
    output_schema = by_parent_df.withColumn("_whole", F.lit(True)).schema.toNullable()
    flagged_df = work.keep(by_parent_df.mapInArrow(flag_fn, output_schema))
    leaves_df = flagged_df.filter(~F.col("_whole")).select(
        *parent_keys, F.explode(leaf_key).alias(leaf_key)
    )
    for partitions_df in (flagged_df.filter("_whole").select(*parent_keys), leaves_df):
        if not partitions_df.isEmpty():
            truncate_partitions(partitions_df, root)


@dataclass(frozen=True)
class PartitionWriter:
    """Append or overwrite like a partitioned ``DataFrameWriter``, using a table's write options.

    Output is staged in hidden files until every task succeeds, so files from failed attempts are
    never visible. Replaced data is removed by Spark's native overwrite.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    sorts: bool = True
    save_mode: str = "append"
    options: Mapping[str, object] = field(default_factory=dict)
    outdated: DataFrame | None = None

    def mode(self, save_mode: str) -> "PartitionWriter":
        """Return a copy with the save mode set to ``append`` or ``overwrite``."""
        return replace(self, save_mode=save_mode)

    def option(self, key: str, value: object) -> "PartitionWriter":
        """Return a copy with the given option set."""
        return replace(self, options={**self.options, key: value})

    def clearing(self, stale_keys_df: DataFrame | None) -> "PartitionWriter":
        """Return a copy that also truncates the partitions in ``stale_keys_df``."""
        return replace(self, outdated=stale_keys_df)

    def parquet(self, path: str) -> None:
        """Write the rows as partitioned Parquet under ``path``."""
        spark = self.rows.sparkSession
        keys = list(self.keys)
        root = folders.qualify_path(spark, path)
        storage = get_executor_storage(spark)
        overwrite_mode = (
            self.options["partitionOverwriteMode"]
            if self.save_mode == "overwrite"
            else None
        )
        if overwrite_mode == "static" and folders.exists(spark, path):
            spark.range(0).withColumn("_", F.lit("")).write.partitionBy("id").options(
                partitionOverwriteMode="static", **{MARK_SUCCESS_CONF_KEY: "false"}
            ).parquet(path, mode="overwrite")
        storage.make_folder(root)
        string_keys = {
            key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys
        }
        with Workspace(spark, inside=root) as workspace:
            write_fn = partial(
                write_drafts,
                storage=storage,
                root=root,
                drafts=workspace.folder,
                keys=keys,
                max_rows=self.options["maxRecordsPerFile"] or sys.maxsize,
                compression=self.options["compression"],
                are_grouped=self.sorts,
            )
            df = self.rows.withColumns(string_keys)
            # Sorting by one hash is faster than by several strings; a collision only adds files.
            sorted_df = df.sortWithinPartitions(F.xxhash64(*keys)) if self.sorts else df
            task_results = sorted_df.mapInArrow(
                write_fn, "file_uri string, replaces long"
            ).toArrow()
            manifests_df = spark.createDataFrame(task_results.select(["file_uri"]))
            stale_dfs = []
            num_replaced = (
                sum(task_results["replaces"].to_pylist())
                if overwrite_mode == "dynamic"
                else 0
            )
            if num_replaced:
                find_existing = partial(occupied_partitions, storage=storage, keys=keys)
                stale_dfs.append(
                    manifests_df.mapInArrow(
                        find_existing, build_schema(**dict.fromkeys(keys, STRING))
                    )
                )
            if self.outdated is not None and (stale_dfs or not self.outdated.isEmpty()):
                stale_dfs.append(self.outdated.withColumns(string_keys))
            if stale_dfs:
                stale_keys_df = reduce(DataFrame.unionByName, stale_dfs)
                if num_replaced >= listings.MANY_FOLDERS and len(keys) > 1:
                    _bulk_truncate_partitions(stale_keys_df, root, workspace)
                else:
                    truncate_partitions(stale_keys_df, path)
            if len(task_results):
                for_each_file(manifests_df, place_drafts)
        if (
            overwrite_mode != "dynamic"
            and self.options[MARK_SUCCESS_CONF_KEY] == "true"
        ):
            put_file(storage, f"{root}/_SUCCESS", b"")
