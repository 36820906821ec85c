"""Parquet tables with a declared schema and partition-level reads and overwrites."""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from examlake.schemas import BINARY_FILE_SCHEMA, STRING, conform_to_schema
from examlake.sources import folders, listings
from examlake.sources.files import (
    for_each_file,
    validate_parquet_schemas,
    repartition_files,
)
from examlake.sources.partitioned import (
    MARK_SUCCESS_CONF_KEY,
    PartitionWriter,
    truncate_partitions,
)
from examlake.sources.scratch import Workspace
from examlake.sources.task_io import TASK_FILE_PATTERN, leave_out_rows

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of partition keys inlined as a literal filter, which prunes directories before
# they are listed. Larger selections are joined against the whole table instead.
MAX_LITERAL_KEYS = 10_000

# Input splits are sized in bytes. Repetitive rows compress to almost nothing, so without this
# limit one small file could give a task an unbounded number of rows.
MAX_FILE_ROWS = 1_000_000

# Maximum size in bytes of the delete keys passed to a task to filter a single file.
MAX_EXTRA_SCAN_BYTES = 1 << 20

# Virtual column that can be requested from ``Table.read`` to identify each row's source file.
SOURCE_FILE = "_file"


class _PartitionSelection(NamedTuple):
    """The paths to list for a set of partitions, and a filter that keeps only their rows.

    Alternatively holds a ``listing`` of exactly those partitions' files, if executors built one.
    """

    paths: list[str]
    narrow: Transform = lambda df: df
    is_join: bool = False
    listing: DataFrame | None = None


@dataclass(frozen=True)
class Table:
    """A directory of Snappy-compressed Parquet files. A table never written to reads as empty.

    Partition values must not be null: directory names cannot distinguish null from the empty
    string, so null is read back as the latter. ``within`` arguments are DataFrames of partition
    values that select the partitions to operate on.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    max_file_rows: int = MAX_FILE_ROWS
    part_of: "tuple[Table, str | int] | None" = None
    sorts: bool = True

    def in_runs(self) -> "Table":
        """Return a copy of the table for writing rows that are mostly grouped by partition.

        On a mounted file system, each task then buffers one row group at a time instead of sorting
        all its rows. Rows in any other order are still written, but produce more files.
        """
        return replace(self, sorts=False)

    def partition(self, value: str | int) -> "Table":
        """Return one partition of the first partition column as a table without that column."""
        column, *remaining_columns = self.partition_by
        schema = StructType([field for field in self.schema if field.name != column])
        partition_path = f"{self.path}/{column}={value}"
        return Table(
            self.spark,
            partition_path,
            schema,
            tuple(remaining_columns),
            part_of=(self, value),
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return folders.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last ``overwrite`` started on this unpartitioned table completed."""
        has_success_marker = folders.exists(self.spark, f"{self.path}/_SUCCESS")
        return has_success_marker and bool(
            folders.glob_paths(self.spark, self.path, "*.parquet")
        )

    def read(
        self,
        within: DataFrame | None = None,
        verify: bool = False,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the whole table or the selected partitions; see ``verify`` for that option.

        Pass ``columns`` if few are needed: Spark cannot prune columns of many small files.
        """
        selection = self._select(within)
        columns = list(columns or self.schema.names)
        if verify:
            self._verify(selection)
        df = self._as_rewritten(columns)
        if df is None:
            df = self._rows(selection, within, columns)
        elif within is not None:
            df = df.join(within, within.columns, "left_semi")
        return df.select(*columns)

    def verify(self) -> None:
        """Raise an error naming the file if a declared column is missing or has the wrong type."""
        self._verify(self._select(None))

    def files(self, within: DataFrame | None = None) -> DataFrame:
        """List the selected files with their partition values, ``length`` and ``file_uri``."""
        return self._files(self._select(within))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to write fewer files; large partitions are split."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append rows in a new subdirectory, isolated from the leftovers of any killed write."""
        self._writer(df).parquet(f"{self.path}/added={uuid.uuid4()}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._overwriter(df, "static").parquet(self.path)

    def discard(self) -> None:
        """Truncate the table without writing a success marker, so it counts as incomplete."""
        writer = self._overwriter(self._no_rows(), "static")
        writer.option(MARK_SUCCESS_CONF_KEY, "false").parquet(self.path)

    def add_to_partitions(self, df: DataFrame) -> None:
        """Append rows to their partitions as new files. This is not idempotent."""
        self.finish_rewrite()
        self._writer(df).mode("append").parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.finish_rewrite()
        self._overwriter(df, "dynamic").parquet(self.path)

    def replace(self, df: DataFrame, within: DataFrame | None) -> None:
        """Replace the selected partitions, or all, including those that have no rows in ``df``.

        This is not atomic, so use it only for data that can be recomputed after a failure.
        """
        if within is None:
            self.overwrite(df)
        else:
            self.finish_rewrite()
            self._replace(df, within)

    def rewrite(
        self,
        within: DataFrame,
        transform: Transform,
        repartition: Transform | None = None,
    ) -> None:
        """Atomically replace the selected partitions with a ``transform`` of their current rows.

        The new rows go to a write-ahead log first, followed by their partition keys, which commits
        the change. From then on ``read`` sees it, and the next write applies it if this one
        fails. ``repartition`` distributes the rows across files in place of ``clustered``.
        """
        self.finish_rewrite()
        self._logged_rows.overwrite(transform(self.read(within)))
        self._log("keys", within.schema).overwrite(within.distinct())
        self.finish_rewrite(repartition)

    def remove(self, deletes_df: DataFrame, apply_deletes: Transform) -> None:
        """Delete rows that match the materialized ``deletes_df`` on its partition and string columns.

        Files written by ``task_io`` are filtered individually, without a log or a shuffle of their
        rows. A failure leaves each file either unchanged or fully rewritten, and a rerun completes
        the delete. Other partitions, and those with too many delete keys to collect, fall back to a
        ``rewrite`` with ``apply_deletes``, which must drop the same rows.
        """
        self.finish_rewrite()
        keys = list(self.partition_by)
        within = deletes_df.select(*keys)
        files_df = self.files(within) if self._has_mounted_partitions() else None
        if (
            files_df is None
            or not files_df.filter(
                ~F.col("file_uri").rlike(TASK_FILE_PATTERN)
            ).isEmpty()
        ):
            self.rewrite(within, apply_deletes)
            return
        match_columns = deletes_df.drop(*keys).columns
        size_bytes = F.sum(sum(map(F.octet_length, match_columns))).alias("_size")
        oversized_df = (
            deletes_df.groupBy(*keys)
            .agg(size_bytes)
            .filter(F.col("_size") > MAX_EXTRA_SCAN_BYTES)
        )
        delete_keys = F.collect_list(F.struct(*match_columns)).alias("unwanted")
        targets_df = files_df.join(
            deletes_df.join(oversized_df, keys, "anti").groupBy(*keys).agg(delete_keys),
            keys,
        )
        with Workspace(
            self.spark, inside=folders.qualify_path(self.spark, self.path)
        ) as workspace:
            delete_rows = partial(leave_out_rows, drafts=workspace.folder)
            for_each_file(
                repartition_files(targets_df.select("file_uri", "unwanted")),
                delete_rows,
            )
        if not oversized_df.isEmpty():
            self.rewrite(oversized_df.select(*keys), apply_deletes)

    def upsert(self, updates_df: DataFrame, merge: Transform) -> None:
        """``rewrite`` the partitions in ``updates_df`` by applying ``merge`` to their existing rows."""
        self.rewrite(updates_df.select(*self.partition_by), merge)

    def finish_rewrite(self, repartition: Transform | None = None) -> None:
        """Apply a committed ``rewrite``, if there is one, and clear its write-ahead log."""
        if (keys_df := self._committed_keys()) is not None:
            self._replace(
                (repartition or self.clustered)(self._logged_rows.read()), keys_df
            )
            self._log("keys", keys_df.schema).discard()
            self._logged_rows.discard()

    def _log(self, part: str, schema: StructType) -> "Table":
        return Table(self.spark, f"{self.path}/_rewrite/{part}", schema)

    @property
    def _logged_rows(self) -> "Table":
        return self._log("rows", self.schema)

    def _committed_keys(self) -> DataFrame | None:
        """Return the partition keys of a rewrite that is committed but may not be applied yet."""
        keys_log = self._log("keys", StructType())
        return (
            self.spark.read.parquet(folders.literal(keys_log.path))
            if keys_log.is_complete()
            else None
        )

    def _as_rewritten(self, columns: list[str]) -> DataFrame | None:
        """Return all rows with the pending rewrite applied, or None if no rewrite is pending."""
        if self.part_of:
            parent, value = self.part_of
            df = parent._as_rewritten(columns)
            return (
                None
                if df is None
                else df.filter(F.col(parent.partition_by[0]) == value)
            )
        if (keys_df := self._committed_keys()) is None:
            return None
        columns = list(dict.fromkeys([*columns, *self.partition_by]))
        unchanged_df = self._rows(self._select(None), None, columns).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return unchanged_df.unionByName(self._logged_rows.read(columns=columns))

    def _replace(self, df: DataFrame, within: DataFrame) -> None:
        """Overwrite the selected partitions and truncate those that receive no rows.

        A dynamic overwrite skips such partitions, so they are detected by their remaining old
        files. A second dynamic overwrite replaces those files with a marker that readers ignore.
        A ``PartitionWriter`` instead clears them along with the partitions that it writes.
        """
        selection = self._select(within)
        stale_df = (
            self._files(selection).select(*self.partition_by)
            if selection.paths
            else None
        )
        writer = self._overwriter(df, "dynamic")
        if isinstance(writer, PartitionWriter):
            writer, stale_df = writer.clearing(stale_df), None
        writer.parquet(self.path)
        if stale_df is not None:
            truncate_partitions(stale_df, self.path)

    def _verify(self, selection: _PartitionSelection) -> None:
        if selection.paths:
            validate_parquet_schemas(self._files(selection), self.schema)

    @property
    def _keys(self) -> list[StructField]:
        return [self.schema[name] for name in self.partition_by]

    def _has_mounted_partitions(self) -> bool:
        return bool(self._keys) and folders.qualify_path(
            self.spark, self.path
        ).startswith("file:")

    def _writer(self, df: DataFrame) -> DataFrameWriter | PartitionWriter:
        df = conform_to_schema(df, self.schema, self.path)
        if self._has_mounted_partitions():
            writer = PartitionWriter(df, self.partition_by, self.sorts)
        else:
            writer = df.write.partitionBy(*self.partition_by)
        return (
            writer.option("compression", "snappy")
            .option("maxRecordsPerFile", self.max_file_rows)
            .option(MARK_SUCCESS_CONF_KEY, "true")
        )

    def _overwriter(
        self, df: DataFrame, scope: str
    ) -> DataFrameWriter | PartitionWriter:
        return (
            self._writer(df).mode("overwrite").option("partitionOverwriteMode", scope)
        )

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def _select(self, within: DataFrame | None) -> _PartitionSelection:
        if not self.exists():
            return _PartitionSelection([])
        if self._has_mounted_partitions():
            root = folders.qualify_path(self.spark, self.path)
            if (
                listing_df := listings.list_files_if_large(
                    self.spark, root, self._keys, within
                )
            ) is not None:
                return _PartitionSelection([self.path], listing=listing_df)
        return self._select_folders(within)

    def _select_folders(self, within: DataFrame | None) -> _PartitionSelection:
        if within is None:
            return _PartitionSelection([self.path])
        columns = sorted(within.columns, key=self.partition_by.index)
        encoded_key = F.concat_ws(
            "/", *(F.url_encode(F.col(name).cast("string")) for name in columns)
        )
        key_rows = (
            within.distinct().select(columns[0], encoded_key).take(MAX_LITERAL_KEYS + 1)
        )
        if not key_rows:
            return _PartitionSelection([])
        if len(key_rows) > MAX_LITERAL_KEYS:
            return _PartitionSelection(
                [self.path],
                lambda df: df.join(within, columns, "left_semi"),
                is_join=True,
            )
        values, selected_keys = zip(*key_rows)
        paths = self._folders_like(columns[0], values)
        is_selected = encoded_key.isin(*selected_keys)
        return _PartitionSelection(paths, lambda df: df.filter(is_selected))

    def _folders_like(self, column: str, values: Iterable[object]) -> list[str]:
        """Glob the directories that may hold the values, wildcarding what Spark might escape."""
        value_globs = {
            re.sub("[^A-Za-z0-9_-]+", "*", str(value)) or "*" for value in values
        }
        parent_columns = self.partition_by[: self.partition_by.index(column)]
        pattern = (
            "".join(f"{name}=*/" for name in parent_columns)
            + f"{column}={{{','.join(value_globs)}}}"
        )
        return folders.glob_paths(self.spark, self.path, pattern)

    def _rows(
        self,
        selection: _PartitionSelection,
        within: DataFrame | None,
        columns: list[str],
    ) -> DataFrame:
        if selection.listing is not None:
            listing_df = selection.listing.withColumn(SOURCE_FILE, F.col("file_uri"))
            listing_columns = [
                name for name in columns if name in (*self.partition_by, SOURCE_FILE)
            ]
            data_schema = StructType(
                [self.schema[name] for name in columns if name not in listing_columns]
            )
            if (
                df := listings.read_if_small(listing_df, data_schema, listing_columns)
            ) is not None:
                return df
            selection = self._select_folders(within)
        df = self._scan(selection) if selection.paths else self._no_rows()
        source_file = F.input_file_name().alias(SOURCE_FILE)
        return df.select(
            *(source_file if name == SOURCE_FILE else name for name in columns)
        )

    def _scan(self, selection: _PartitionSelection) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        coalesced_keys = {
            name: F.coalesce(name, F.lit(""))
            for name in self.partition_by
            if self.schema[name].dataType == STRING
        }
        df = reader.parquet(*map(folders.literal, selection.paths))
        return selection.narrow(df.withColumns(coalesced_keys))

    def _files(self, selection: _PartitionSelection) -> DataFrame:
        """List the data files that exist now and still exist when the result is evaluated.

        Partition values are parsed from the paths, as Spark infers none from empty directories.
        A listing built by executors is materialized, so it also retains files deleted later.
        """
        if selection.listing is not None:
            return repartition_files(selection.listing)
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        file_uri = folders.input_file_uri()
        partition_columns = listings.extract_partition_columns(file_uri, self._keys)
        listing_df = reader.schema(BINARY_FILE_SCHEMA).load(
            [*map(folders.literal, selection.paths)]
        )
        if self.partition_by:
            listing_df = listing_df.filter(
                F.col("path").rlike(rf"/{self.partition_by[-1]}=[^/]*/[^/]*\z")
            )
        files_df = selection.narrow(
            listing_df.select(*partition_columns, "length", file_uri.alias("file_uri"))
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        # Avoid coalescing a join: each task would be charged for the join's table once per split.
        return (
            files_df.repartition(parallelism)
            if selection.is_join
            else files_df.coalesce(parallelism)
        )
