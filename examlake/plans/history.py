"""Bootstrap a lake from previously parsed raw records, which may be in any order."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from examlake.functions.dates import as_utc
from examlake.lake import Lake
from examlake.plans import ledger, serve
from examlake.plans.curate import curate_records, get_hot_rows
from examlake.plans.ingest import get_delivery_keys
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind, TablesByKind
from examlake.schemas import DELIVERY_KEY
from examlake.session import run_concurrently_for_each, run_concurrently
from examlake.sources import folders
from examlake.sources.tables import Table


def store_raw(lake: Lake, raw: TablesByKind, *extra_batches: TablesByKind) -> None:
    """Overwrite the raw zones with these batches, partitioned by hospital and delivery."""

    def write_kind(kind: RecordKind) -> None:
        _write_batches(
            lake.raw(kind),
            [_cluster_by_delivery(batch[kind]) for batch in (raw, *extra_batches)],
        )

    run_concurrently_for_each(lake.spark, raw, write_kind)


def store_curated(lake: Lake, raw: TablesByKind, *extra_batches: TablesByKind) -> None:
    """Curate these batches and overwrite the hot and rejected tables with the result."""

    def write_kind(kind: RecordKind) -> None:
        batches = [
            curate_records(_cluster_by_delivery(batch[kind]), kind)
            for batch in (raw, *extra_batches)
        ]
        _write_batches(lake.curated(kind), batches)

    run_concurrently_for_each(lake.spark, raw, write_kind)


def import_history(
    lake: Lake,
    raw: TablesByKind | Sequence[TablesByKind],
    load_time: datetime | None = None,
) -> None:
    """Backfill a new lake's raw, curated and service zones as the baseline for later loads.

    The history may be passed as multiple batches, which are written sequentially.
    """
    if lake.journal.exists():
        raise FileExistsError(
            f"{lake.root} has loads of its own, which a history would replace"
        )
    batches = raw if isinstance(raw, Sequence) else [raw]
    patients_df, exams_df = (
        get_hot_rows(reduce(DataFrame.union, (batch[kind] for batch in batches)), kind)
        for kind in (PATIENTS, EXAMS)
    )
    year = as_utc(load_time).year
    run_concurrently(
        lake.spark,
        partial(store_raw, lake, *batches),
        partial(store_curated, lake, *batches),
        lambda: serve.write_service_tables(
            lake, serve.build_service_rows(patients_df, exams_df, year)
        ),
    )
    serve.record_served(lake, year)
    for kind in RECORD_KINDS:
        folders.create_folder(lake.spark, lake.replaced_history(kind).path)


def back_up_imported_deliveries(lake: Lake, files_df: DataFrame) -> None:
    """Back up any imported deliveries that these files are about to overwrite.

    Uploads can be restored from the staging table, but imported records have no other copy.
    """
    kinds = [kind for kind in RECORD_KINDS if lake.replaced_history(kind).exists()]
    if not kinds:
        return
    first_uploads_df = files_df.join(
        ledger.get_consumed_files(lake), ["file_role", *DELIVERY_KEY], "left_anti"
    )

    def back_up_kind(kind: RecordKind) -> None:
        imported_df = lake.raw(kind).read(get_delivery_keys(first_uploads_df, kind))
        lake.replaced_history(kind).overwrite_partitions(imported_df)

    run_concurrently_for_each(lake.spark, kinds, back_up_kind)


def _cluster_by_delivery(df: DataFrame) -> DataFrame:
    """Rebalance by delivery to write fewer files; Spark splits any oversized partitions."""
    return df.hint("rebalance", *DELIVERY_KEY)


def _write_batches(table: Table, batches: Sequence[DataFrame]) -> None:
    table.overwrite(batches[0])
    for batch_df in batches[1:]:
        table.add_to_partitions(batch_df)
