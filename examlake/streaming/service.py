"""Maintain service tables from separate patient and exam streams, regardless of arrival order.

A stream-stream outer join requires a time bound between matching rows, and cannot retract an
unmatched patient row when the first exam arrives later. Instead, the hot rows received so far are
stored in tables and each batch adds only its new matches. A joined row keeps the age calculated
for the year in which it was added.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.dates import as_utc
from examlake.lake import Lake
from examlake.plans.curate import get_hot_rows
from examlake.plans.extend import HotIncrement, get_service_partition_keys, with_growth
from examlake.plans.ingest import filter_by_kind
from examlake.plans.serve import UNMATCHED_PART
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind
from examlake.schemas import (
    PARTITIONED_SERVICE_SCHEMA,
    HOSPITAL_COLUMN,
    LONG,
    SERVICE_PARTITION_COLUMNS,
    build_schema,
)
from examlake.session import run_concurrently_for_each
from examlake.sources.scratch import Workspace
from examlake.sources.tables import Table
from examlake.streaming.common import append_batch, start


def seen_rows_table(lake: Lake, kind: RecordKind) -> Table:
    """Return the table of hot rows received from the streams so far."""
    schema = build_schema(*kind.raw_schema, batch_id=LONG)
    return lake.table(f"live/hot/{kind.folder}", schema, HOSPITAL_COLUMN, "batch_id")


def live_service(lake: Lake) -> Table:
    """Return both service tables, partitioned by ``route`` and by batch or unmatched ``part``."""
    return lake.table(
        "live/exames_por_paciente",
        PARTITIONED_SERVICE_SCHEMA,
        *SERVICE_PARTITION_COLUMNS,
    )


def read_live_service(lake: Lake) -> DataFrame:
    """Read both service tables as one DataFrame with a ``route`` column."""
    return live_service(lake).read().drop("hospital", "part")


def join_streams(
    lake: Lake,
    raw_patients: DataFrame,
    raw_exams: DataFrame,
    load_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Curate both streams and update ``live_service`` after each micro-batch."""
    patients, exams = (
        get_hot_rows(raw, kind).withColumn("file_role", F.lit(kind.role))
        for kind, raw in ((PATIENTS, raw_patients), (EXAMS, raw_exams))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Workspace(lake.spark) as workspace:
            run_concurrently_for_each(
                lake.spark,
                RECORD_KINDS,
                partial(_append_seen_rows, lake, batch, batch_id),
            )
            hospitals = workspace.keep(_list_batch_hospitals(lake, batch_id))
            increments = [
                _read_growth(lake, kind, hospitals, batch_id)
                for kind in (PATIENTS, EXAMS)
            ]
            year = as_utc(load_time).year
            part = f"batch-{batch_id}"
            table = live_service(lake)
            unmatched_backup = lake.table(
                "live/waiting_before", PARTITIONED_SERVICE_SCHEMA
            )
            # Only the unmatched rows cannot be recomputed, so back them up in case of a retry.
            if not unmatched_backup.is_complete():
                unmatched_backup.overwrite(
                    table.read(get_service_partition_keys(hospitals, UNMATCHED_PART))
                )
            service_rows = with_growth(
                unmatched_backup.read(), *increments, year, part, workspace
            )
            table.replace(
                table.clustered(service_rows),
                get_service_partition_keys(hospitals, UNMATCHED_PART, part),
            )
            unmatched_backup.discard()

    combined_stream = patients.unionByName(exams, allowMissingColumns=True)
    return start(combined_stream, process_batch, lake.progress("live_service"), every)


def _append_seen_rows(
    lake: Lake, batch: DataFrame, batch_id: int, kind: RecordKind
) -> None:
    append_batch(
        seen_rows_table(lake, kind),
        filter_by_kind(batch, kind).hint("rebalance", HOSPITAL_COLUMN),
        batch_id,
    )


def _list_batch_hospitals(lake: Lake, batch_id: int) -> DataFrame:
    """List the hospitals in a stored batch, based on its partition directories."""
    patients, exams = (seen_rows_table(lake, kind).files() for kind in RECORD_KINDS)
    return (
        patients.union(exams)
        .filter(F.col("batch_id") == batch_id)
        .select(HOSPITAL_COLUMN)
        .distinct()
    )


def _read_growth(
    lake: Lake, kind: RecordKind, hospitals: DataFrame, batch_id: int
) -> HotIncrement:
    hot_rows = seen_rows_table(lake, kind).read(hospitals)
    is_new = F.col("batch_id") == batch_id
    return HotIncrement(old=hot_rows.filter(~is_new), new=hot_rows.filter(is_new))
