"""End-to-end load of uploads through the stage, raw and curated zones to the service tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.dates import as_utc
from examlake.lake import Lake
from examlake.plans import ingest, ledger, runs, text_load, triage
from examlake.plans.triage import ACCEPTED, UPLOAD_KEY, ZIP_FORM
from examlake.records import RECORD_KINDS, RecordKind
from examlake.sources.scratch import Workspace


def load_landing(
    spark: SparkSession,
    root: str,
    load_time: datetime | None = None,
    strict: bool = False,
    stop_after: str | None = None,
) -> Lake:
    """Load the zip and text uploads in ``<root>/landing`` and move them to ``<root>/processed``.

    Invalid uploads are reported and left in place. Any failure is raised and leaves the uploads
    in the landing folder; a rerun recovers from persisted state alone and produces the same
    result as an uninterrupted run.

    With ``strict``, a malformed line fails the load before the raw zone is modified.
    ``stop_after`` names one of ``runs.STEPS`` after which to abort in the same way, to inspect
    a zone before it is published or to test recovery.
    """
    lake = Lake(spark, root)
    runs.resume_pending_run(lake, stop_after)
    with Workspace(spark) as work:
        load_batch = partial(
            runs.consume, lake, work=work, strict=strict, stop_after=stop_after
        )
        if text_batch := text_load.build_landing_text_batch(lake, work):
            load_batch(text_batch, load_time)
        load_batch(build_archive_batch(lake, lake.read_landing(), work), load_time)
    return lake


def load_uploads(
    lake: Lake, uploads: DataFrame, load_time: datetime | None = None
) -> None:
    """Load the archives in ``uploads``, a ``read_uploads`` listing of any folder."""
    runs.resume_pending_run(lake)
    with Workspace(lake.spark) as work:
        runs.consume(lake, build_archive_batch(lake, uploads, work), load_time, work)


def ingest_uploads(
    lake: Lake,
    uploads: DataFrame,
    load_time: datetime | None = None,
    kinds: Sequence[RecordKind] = RECORD_KINDS,
) -> None:
    """Merge archives into the raw zone only, without marking them as consumed."""
    runs.resume_pending_run(lake)
    with Workspace(lake.spark) as work:
        batch = build_archive_batch(lake, uploads, work)
        should_ingest = F.col("is_current") & F.col("file_role").isin(
            [kind.role for kind in kinds]
        )
        files = work.keep(
            runs.LoadRun(lake).data_files(batch.accepted).filter(should_ingest)
        )
        lines = work.keep(ingest.classify_lines(batch.read_lines(files), kinds))
        ingest.ingest_deliveries(lake, lines, files, as_utc(load_time).date(), kinds)


def build_archive_batch(
    lake: Lake, uploads: DataFrame, work: Workspace
) -> runs.UploadBatch:
    """Validate new uploads, report the invalid ones and return the rest as a batch.

    Uploads that are already consumed or reported as invalid are skipped. Consumed uploads are moved
    out of the landing folder, so any file there is new, even if its path and time match an earlier
    upload. Uploads from other folders stay in place and are deduplicated against the ledger.
    """
    consumed_external = ledger.read_ledger(lake).filter(F.isnull("processed_path"))
    new_uploads = uploads.join(consumed_external, UPLOAD_KEY, "left_anti").join(
        lake.bad_uploads.read(), ["file_uri", "file_stamp"], "left_anti"
    )
    inspected = work.keep(triage.inspect_uploads(new_uploads))
    invalid = inspected.filter(F.col("status") != ACCEPTED)
    if not invalid.isEmpty():
        run_no = F.lit(runs.LoadRun(lake).number).cast("long")
        lake.bad_uploads.append(
            invalid.withColumns({"run_no": run_no, "reported_at": F.now()})
        )
    part = F.struct("file_uri", "file_stamp", F.lit(None).cast("string").alias("name"))
    accepted = inspected.filter(F.col("status") == ACCEPTED).withColumns(
        {"upload_form": F.lit(ZIP_FORM), "parts": F.array(part)}
    )
    return runs.UploadBatch(accepted, ingest.archive_lines)
