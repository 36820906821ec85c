"""Shared streaming utilities: file source, query startup, deduplication and idempotent sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from examlake.sources import folders
from examlake.sources.scratch import Workspace
from examlake.sources.tables import Table

FILES_PER_BATCH = 10_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, which may be a partitioned zone."""
    reader = spark.readStream.schema(schema).option(
        "maxFileAge", folders.UNLIMITED_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        folders.literal(folder)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that resumes from ``checkpoint_location``.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
    available input and stops. A failed micro-batch is retried with the same batch ID, so
    ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start(checkpointLocation=checkpoint_location)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append to a table partitioned by ``batch_id``. A retry overwrites its own partitions."""
    table.overwrite_partitions(with_batch_id(df, batch_id))


def add_to_totals(
    table: Table,
    increments: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Add a batch's sums (one row per key) to the stored totals and recompute ``derived_columns``.

    Only the affected partitions are rewritten, atomically. Each stored row records the ID of the
    last batch applied to it, so a retried batch is not double-counted.
    """
    is_stored = F.isnotnull("batch_id")
    already_applied = F.coalesce(F.max("batch_id") >= batch_id, F.lit(False))
    sums = [
        F.when(already_applied, F.sum(F.when(is_stored, F.col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in increments.columns
        if name not in keys
    ]
    with Workspace(table.spark) as workspace:
        updates = workspace.keep(increments)

        def merge(stored: DataFrame) -> DataFrame:
            totals = (
                stored.unionByName(updates, allowMissingColumns=True)
                .groupBy(*keys)
                .agg(*sums)
            )
            return with_batch_id(totals, batch_id).withColumns(
                dict(derived_columns or {})
            )

        table.upsert(updates, merge)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured.

    State is never evicted, so it would outgrow the default on-heap state store.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
