"""Incrementally update the service tables from changes in the hot zones.

New patients or exams only add joined rows, which are written to a new partition. The only rows
they remove are those of patients who previously had no exam. These unmatched rows live in a small
dedicated partition that is rewritten. Any other change triggers a rebuild of its hospital.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.lake import Lake
from examlake.operators.skew import broadcast_if_small
from examlake.plans import serve
from examlake.plans.ingest import get_delivery_keys
from examlake.records import EXAMS, PATIENTS, RecordKind
from examlake.schemas import DELIVERY_KEY, HOSPITAL_COLUMN, PATIENT_KEY
from examlake.session import run_concurrently
from examlake.sources.scratch import Workspace

_SERVED_DELIVERY_KEY = ["file_role", *DELIVERY_KEY]


class HotIncrement(NamedTuple):
    """Hot rows for one side of the join, split into already served (``old``) and ``new``."""

    old: DataFrame
    new: DataFrame


def update_service_tables(lake: Lake, year: int, part: str | None = None) -> None:
    """Update the service tables to match a full rebuild, whichever job changed the hot zones.

    The hot zone listing is compared with the served versions. If a hospital only has new
    deliveries, their joined rows are written to partition ``part``. A hospital is rebuilt if a
    served delivery was modified, was deleted or has ages computed for a different year.
    Unchanged hospitals are not read.
    """
    if not lake.served.is_complete():
        serve.rebuild_service_tables(lake, year)
        return
    with Workspace(lake.spark) as work:
        states_df = work.keep(_get_delivery_states(lake, year))
        stale_df = states_df.filter("is_stale")
        incremental_df = states_df.filter("is_growing")
        any_stale, any_incremental = states_df.agg(
            F.bool_or("is_stale"), F.bool_or("is_growing")
        ).first()
        jobs = (
            [partial(serve.rebuild, lake, stale_df.select(HOSPITAL_COLUMN), year)]
            if any_stale
            else []
        )
        if any_incremental:
            # The append is not idempotent, so mark these deliveries as stale until it succeeds.
            version_if_unchanged = F.when(
                ~F.col("is_stale") & ~F.col("is_growing"), F.col("version")
            )
            lake.served.overwrite(states_df.withColumn("version", version_if_unchanged))
            jobs.append(
                partial(
                    _extend, lake, incremental_df, year, part or uuid.uuid4().hex, work
                )
            )
        if jobs:
            run_concurrently(lake.spark, *jobs)
            lake.served.overwrite(states_df.filter(F.isnotnull("version")))


@contextmanager
def in_step(lake: Lake) -> Iterator[None]:
    """Wrap a job that rewrites hot files and keeps the service tables in sync itself.

    Deliveries that were up to date before the job remain marked as served, avoiding a rebuild.
    """
    if not lake.served.is_complete():
        yield
        return
    with Workspace(lake.spark) as work:
        before_df = serve.get_hot_versions(lake).withColumnRenamed("version", "before")
        served_df = work.keep(
            lake.served.read().join(before_df, _SERVED_DELIVERY_KEY, "left")
        )
        yield
        after_df = serve.get_hot_versions(lake).withColumnRenamed("version", "after")
        updated_version = F.when(F.col("version") == F.col("before"), F.col("after"))
        versions_df = served_df.join(after_df, _SERVED_DELIVERY_KEY, "left")
        if not versions_df.filter(
            ~F.col("before").eqNullSafe(F.col("after"))
        ).isEmpty():
            lake.served.overwrite(versions_df.withColumn("version", updated_version))


@contextmanager
def adding(
    lake: Lake, patients: DataFrame, exams: DataFrame, year: int
) -> Iterator[None]:
    """Wrap a job that appends exactly these materialized rows to any deliveries in the hot zones.

    The service tables are brought up to date before the job. Afterwards, the new rows are joined
    in incrementally, which avoids rebuilding their hospitals.
    """
    update_service_tables(lake, year)
    for table in (lake.curated(PATIENTS), lake.curated(EXAMS), lake.service):
        table.finish_rewrite()
    with Workspace(lake.spark) as work:
        hospitals_df = work.keep(
            patients.select(HOSPITAL_COLUMN)
            .union(exams.select(HOSPITAL_COLUMN))
            .distinct()
        )
        table, partition_keys_df = lake.service, get_service_partition_keys(
            hospitals_df, serve.UNMATCHED_PART
        )
        # Reads list their files eagerly, so these snapshots exclude the rows the job appends.
        unmatched_df, old_patients_df, old_exams_df = run_concurrently(
            lake.spark,
            partial(table.read, partition_keys_df),
            partial(lake.hot(PATIENTS).read, hospitals_df),
            partial(lake.hot(EXAMS).read, patients.select(HOSPITAL_COLUMN)),
        )
        # The append is not idempotent, so mark these hospitals as not served until it succeeds.
        lake.served.overwrite(
            work.keep(
                lake.served.read().join(hospitals_df, HOSPITAL_COLUMN, "left_anti")
            )
        )
        yield
        increments = HotIncrement(old_patients_df, patients), HotIncrement(
            old_exams_df, exams
        )
        updates_df = with_growth(
            unmatched_df, *increments, year, uuid.uuid4().hex, work
        )
        table.replace(table.clustered(updates_df), partition_keys_df)
    serve.record_served(lake, year)


def get_service_partition_keys(hospitals_df: DataFrame, *parts: str) -> DataFrame:
    """Return the service table partition key for each combination of hospital and part."""
    return hospitals_df.select(HOSPITAL_COLUMN, F.explode(F.lit(list(parts)))).toDF(
        "hospital", "part"
    )


def with_growth(
    waiting: DataFrame,
    patients: HotIncrement,
    exams: HotIncrement,
    year: int,
    part: str,
    work: Workspace,
) -> DataFrame:
    """Return the rows that replace ``waiting``, the stored rows of patients with no exam.

    The result has the currently unmatched patients, plus newly joined rows in partition ``part``.
    Only patients referenced by a new row are processed. If their keys are small enough to
    broadcast, the history is filtered during the scan and never shuffled. This is idempotent.
    """
    new_keys_df = patients.new.select(
        *PATIENT_KEY, F.lit(True).alias("was_sent")
    ).union(exams.new.select(*PATIENT_KEY, F.lit(False)))
    affected_keys_df = broadcast_if_small(
        work.keep(
            new_keys_df.groupBy(*PATIENT_KEY).agg(
                F.bool_or("was_sent").alias("was_sent")
            )
        )
    )

    def union_old_and_new(
        increment: HotIncrement, keys_df: DataFrame, flag_column: str
    ) -> DataFrame:
        old_df = increment.old.join(keys_df, PATIENT_KEY, "left_semi").withColumn(
            flag_column, F.lit(True)
        )
        return old_df.unionByName(increment.new, allowMissingColumns=True)

    flag_columns = ["is_old_patient", "is_old_exam"]
    join_inputs = map(
        union_old_and_new,
        (patients, exams),
        (affected_keys_df, affected_keys_df.filter("was_sent")),
        flag_columns,
    )
    joined_df = serve.build_service_rows(*join_inputs, year, carried=flag_columns)
    new_rows_df = joined_df.filter(
        F.isnull("is_old_patient") | F.isnull("is_old_exam")
    ).drop(*flag_columns)
    return serve.with_partition_columns(new_rows_df, part).unionByName(
        waiting.join(affected_keys_df, PATIENT_KEY, "left_anti")
    )


def _get_delivery_states(lake: Lake, year: int) -> DataFrame:
    """Return every hot or served delivery, flagged by whether its hospital needs a rebuild or an append."""
    served_df = lake.served.read().select(
        *_SERVED_DELIVERY_KEY, F.struct("version", "year").alias("served")
    )
    is_new = F.isnull("served")
    hospital_window = Window.partitionBy(HOSPITAL_COLUMN)
    is_up_to_date = (F.col("served.version") == F.col("version")) & (
        F.col("served.year") == year
    )
    has_changed = ~is_new & ~F.coalesce(is_up_to_date, F.lit(False))
    return (
        serve.get_hot_versions(lake)
        .join(served_df, _SERVED_DELIVERY_KEY, "full")
        .withColumns({"is_new": is_new, "year": F.lit(year)})
        .withColumn(
            "is_stale",
            F.bool_or(has_changed).over(hospital_window)
            | F.bool_and(is_new).over(hospital_window),
        )
        .withColumn(
            "is_growing", ~F.col("is_stale") & F.bool_or(is_new).over(hospital_window)
        )
    )


def _extend(
    lake: Lake, states_df: DataFrame, year: int, part: str, work: Workspace
) -> None:
    def read_increment(kind: RecordKind) -> HotIncrement:
        old_df, new_df = (
            lake.hot(kind).read(
                get_delivery_keys(states_df.filter(F.col("is_new") == is_new), kind)
            )
            for is_new in (False, True)
        )
        # Materialize the new rows: they are read three times and span one file per delivery.
        return HotIncrement(old_df, work.keep(new_df))

    table = lake.service
    partition_keys_df = get_service_partition_keys(states_df, serve.UNMATCHED_PART)
    read_jobs = (
        partial(table.read, partition_keys_df),
        partial(read_increment, PATIENTS),
        partial(read_increment, EXAMS),
    )
    updates_df = with_growth(
        *run_concurrently(lake.spark, *read_jobs), year, part, work
    )
    table.replace(table.clustered(updates_df), partition_keys_df)
