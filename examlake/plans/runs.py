"""Execute a load run, ordering its steps to guarantee exactly-once processing.

A run first stages its uploads' lines, which is invisible to readers, and then writes a write-ahead
journal. From then on it depends on neither the uploads nor in-memory state: every zone is written
from the stage and the journal, by this process or, after a failure, by the next one. Files are
moved only after the zones are written, and the run is committed to the ledger last.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.dates import as_utc
from examlake.functions.names import TIMESTAMP_FORMAT
from examlake.lake import Lake
from examlake.plans import curate, erasure, extend, history, ingest, ledger, triage
from examlake.schemas import DELIVERY_KEY
from examlake.sources.scratch import Workspace

STEPS = ("stage", "raw", "curated", "service")

log = logging.getLogger(__name__)


class LoadStoppedError(RuntimeError):
    """A load was stopped early by ``stop_after``. Rerun it to resume."""


class MalformedDeliveryError(ValueError):
    """A strict load encountered a line that cannot be parsed."""


class UploadChangedError(RuntimeError):
    """An upload was replaced or removed while it was being staged. Run the load again."""


class UploadBatch(NamedTuple):
    """Accepted uploads of one format, and a function that reads the lines of given data files.

    Each upload lists its data ``files`` and the physical files (``parts``) it is stored as.
    """

    accepted: DataFrame
    read_lines: Callable[[DataFrame], DataFrame]


def resume_pending_run(lake: Lake, stop_after: str | None = None) -> None:
    """Resume an interrupted run from its journal, if any. Every write job calls this first."""
    run = LoadRun(lake)
    if run.is_begun():
        run.finish(stop_after)


def consume(
    lake: Lake,
    batch: UploadBatch,
    load_time: datetime | None,
    work: Workspace,
    strict: bool = False,
    stop_after: str | None = None,
) -> None:
    """Load a batch as the lake's next run, skipping it if empty."""
    if stop_after not in (None, *STEPS):
        raise ValueError(f"unknown step {stop_after!r}; use one of {STEPS}")
    if batch.accepted.isEmpty():
        log.info("nothing new to load into %s", lake.root)
        return
    run = LoadRun(lake)
    run.begin(batch, as_utc(load_time), work, strict)
    run.finish(stop_after)


class LoadRun:
    """The lake's next load run. Every step is idempotent.

    Each of an upload's two files replaces its delivery only if there is no newer version in the
    same run or in the ledger, so the result is independent of arrival order and upload format.
    """

    def __init__(self, lake: Lake) -> None:
        self.number = ledger.get_last_committed_run(lake) + 1
        self._lake = lake
        self._stage = lake.stage.partition(self.number)
        self._journal = lake.journal.partition(self.number)

    def is_begun(self) -> bool:
        """Return whether the journal has been written, meaning that zones may have changed."""
        return self._journal.is_complete()

    def data_files(self, accepted: DataFrame) -> DataFrame:
        """Return the uploads' files, flagging each delivery's latest version as ``is_current``."""
        run_files = triage.data_files(accepted).withColumn(
            "run_no", F.lit(self.number).cast("long")
        )
        versions = run_files.unionByName(
            ledger.get_consumed_files(self._lake), allowMissingColumns=True
        )
        version_window = Window.partitionBy("file_role", *DELIVERY_KEY).orderBy(
            *map(F.desc, ledger.LEDGER_KEY)
        )
        ranked = versions.withColumn(
            "is_current", F.row_number().over(version_window) == 1
        )
        return ranked.filter(F.col("run_no") == self.number).drop("run_no")

    def begin(
        self, batch: UploadBatch, load_time: datetime, work: Workspace, strict: bool
    ) -> None:
        """Stage and validate the batch's lines, then write the journal."""
        files = work.keep(self.data_files(batch.accepted))
        self.write_stage(batch, files, load_time)
        line_counts = work.keep(
            ingest.count_lines_by_outcome(self._stage.read(), files)
        )
        # A non-empty file that staged no lines must not be mistaken for an empty correction,
        # which would delete its delivery.
        had_content = (F.col("text_bytes") > 0) & ~F.col("member_name").endswith("/")
        if changed_file := line_counts.filter(
            had_content & (F.col("line_count") == 0)
        ).first():
            raise UploadChangedError(
                f"{changed_file.zip_path} changed after it was inspected"
            )
        if strict and (
            malformed := ingest.get_malformed_lines(self._current_lines()).first()
        ):
            location = f"{malformed.zip_path}, {malformed.member_name}, line {malformed.line_no}"
            raise MalformedDeliveryError(f"{malformed.reason} in {location}")
        history.back_up_imported_deliveries(self._lake, files.filter("is_current"))
        self._journal.overwrite(
            ledger.entries(self._lake, batch.accepted, line_counts, load_time)
        )

    def finish(self, stop_after: str | None = None) -> None:
        """Write the zones from the stage and the journal, then commit the run to the ledger."""

        def complete_step(step: str) -> None:
            log.info("run %d wrote the %s zone", self.number, step)
            if step == stop_after:
                raise LoadStoppedError(
                    f"run {self.number} stopped after the {step} zone"
                )

        journal = self._journal.read()
        files = triage.data_files(journal).filter("is_current")
        epoch_seconds = journal.select(F.unix_seconds("loaded_at")).first()[0]
        load_time = datetime.fromtimestamp(epoch_seconds, timezone.utc)
        complete_step("stage")
        self.write_raw(files, load_time)
        complete_step("raw")
        curate.curate_files(self._lake, files)
        complete_step("curated")
        extend.update_service_tables(self._lake, load_time.year, f"run-{self.number}")
        complete_step("service")
        ledger.move_files(journal)
        erasure.erase_blocked_patients(self._lake, self.number)
        ledger.commit_run(self._lake, self.number, journal)
        log.info("run %d is in the ledger", self.number)

    def write_stage(
        self, batch: UploadBatch, files: DataFrame, load_time: datetime
    ) -> None:
        """Classify the files' lines and stage them as splittable Parquet."""
        lines = ingest.classify_lines(batch.read_lines(files))
        load_stamp = F.lit(load_time.strftime(TIMESTAMP_FORMAT))
        self._stage.in_runs().overwrite(lines.withColumn("load_stamp", load_stamp))

    def write_raw(self, files: DataFrame, load_time: datetime) -> None:
        """Replace the current files' deliveries in the raw zone and the quarantine."""
        ingest.ingest_deliveries(
            self._lake, self._current_lines(), files, load_time.date()
        )

    def _current_lines(self) -> DataFrame:
        return self._stage.read().filter("is_current")
