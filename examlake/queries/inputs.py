"""Shared inputs for snapshot queries: table readers, the load time and scratch lakes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from examlake.lake import Lake
from examlake.plans.curate import get_hot_rows
from examlake.plans.history import import_history
from examlake.plans.load import load_landing
from examlake.plans.patients import get_current_patients
from examlake.plans.serve import build_service_rows
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind
from examlake.sources.scratch import new_scratch_path
from examlake.sources.snapshot import read_table
from examlake.sources.uploads import restore_uploads

# Fixed as-of timestamp for snapshot loads; determines load dates, ages and archive names.
LOAD_TIME = datetime(2021, 6, 12, 13, 45, 10, tzinfo=timezone.utc)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared checkpoint directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_landed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and restore the snapshot's uploads as files in its landing directory."""
    lake = create_empty_lake(spark)
    restore_uploads(uploads(spark, data_dir), lake.landing)
    return lake


def create_loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake, import the snapshot's raw tables as history, then load its uploads."""
    lake = create_landed_lake(spark, data_dir)
    import_history(lake, read_raw_zones(spark, data_dir), LOAD_TIME)
    return load_landing(spark, lake.root, LOAD_TIME)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's landing bucket objects."""
    return read_table(spark, data_dir, "delivery_zips")


def read_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's storage events."""
    return read_table(spark, data_dir, "arrival_events")


def read_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's queue messages."""
    return read_table(spark, data_dir, "notifications")


def read_text_lines(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read the lines of the unzipped files for the given record kind."""
    return read_table(spark, data_dir, f"{kind.noun}_lines")


def raw(spark: SparkSession, data_dir: str, kind: RecordKind) -> DataFrame:
    """Read the raw zone for the given kind. ``data_dir`` can be a snapshot or a lake root."""
    raw_table = Lake(spark, data_dir).raw(kind)
    if raw_table.exists():
        return raw_table.read(verify=True)
    return read_table(spark, data_dir, f"raw_{kind.role}")


def read_raw_zones(spark: SparkSession, data_dir: str) -> dict[RecordKind, DataFrame]:
    """Read both raw zones, keyed by record kind."""
    return {kind: raw(spark, data_dir, kind) for kind in RECORD_KINDS}


def hot_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient rows that pass the quality rules."""
    return get_hot_rows(raw(spark, data_dir, PATIENTS), PATIENTS)


def hot_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam rows that pass the quality rules."""
    return get_hot_rows(raw(spark, data_dir, EXAMS), EXAMS)


def read_current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each accepted patient."""
    return get_current_patients(hot_patients(spark, data_dir))


def compute_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of both service tables without writing any zone."""
    join_inputs = hot_patients(spark, data_dir), hot_exams(spark, data_dir)
    return build_service_rows(*join_inputs, LOAD_TIME.year)
