"""Queries that load and validate the unzipped data files."""

from pyspark.sql import DataFrame, SparkSession

from examlake.lake import Lake
from examlake.plans import serve, text_load
from examlake.queries import inputs
from examlake.queries.inputs import LOAD_TIME
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind
from examlake.reports.uploads import build_layout_report
from examlake.sources.scratch import Workspace
from examlake.sources.textfiles import write_text_files


def ingest_text_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the unzipped patient files, and return the raw zone."""
    return _ingest_text_files(inputs.create_empty_lake(spark), data_dir, PATIENTS)


def ingest_text_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the unzipped exam files, and return the raw zone."""
    return _ingest_text_files(inputs.create_empty_lake(spark), data_dir, EXAMS)


def load_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load paired patient and exam text files end to end, and return both service tables."""
    lake = inputs.create_empty_lake(spark)
    patient_dir, exam_dir = (
        _write_text_files(lake, data_dir, kind) for kind in RECORD_KINDS
    )
    text_load.load_folders(lake, patient_dir, exam_dir, LOAD_TIME)
    return serve.read_service(lake)


def strict_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each unzipped delivery on an all-or-nothing basis, and report its outcome."""
    lake = inputs.create_empty_lake(spark)
    patient_lines, exam_lines = (
        inputs.read_text_lines(spark, data_dir, kind) for kind in RECORD_KINDS
    )
    with Workspace(spark) as workspace:
        text_load.ingest_strict(lake, patient_lines, exam_lines, LOAD_TIME, workspace)
    return (
        text_load.get_strict_report_table(lake)
        .read()
        .drop("failed_file", "failed_line", "reason")
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header or field counts do not match the expected layout."""
    patient_report, exam_report = (
        build_layout_report(inputs.read_text_lines(spark, data_dir, kind), kind)
        for kind in RECORD_KINDS
    )
    return patient_report.union(exam_report)


def _write_text_files(lake: Lake, data_dir: str, kind: RecordKind) -> str:
    output_dir = f"{lake.root}/unzipped/{kind.folder}"
    write_text_files(inputs.read_text_lines(lake.spark, data_dir, kind), output_dir)
    return output_dir


def _ingest_text_files(lake: Lake, data_dir: str, kind: RecordKind) -> DataFrame:
    text_load.ingest_folder(
        lake, kind, _write_text_files(lake, data_dir, kind), LOAD_TIME
    )
    return lake.raw(kind).read()
