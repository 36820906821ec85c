"""Queries that run ``merge_join`` and ``cogroup`` on uncurated raw data, including null keys."""

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.cogroup import cogroup
from examlake.operators.joins import merge_join
from examlake.queries import inputs
from examlake.records import EXAMS, PATIENTS, RecordKind
from examlake.reports.uploads import reconcile_events_with_uploads
from examlake.schemas import PATIENT_KEY

_SHARED_COLUMNS = ["data_carga", "delivery"]


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients with exams; exam values take precedence in shared columns."""
    return _join_patients_and_exams(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join patients with exams; patient values take precedence in shared columns."""
    return _join_patients_and_exams(spark, data_dir, "right")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join patients with exams; exam values take precedence in shared columns."""
    return _join_patients_and_exams(spark, data_dir, "inner")


def join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join patients with exams; exam values take precedence in shared columns."""
    return _join_patients_and_exams(spark, data_dir, "outer")


def join_renamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile storage events with pending uploads, using differently named join keys."""
    return reconcile_events_with_uploads(
        inputs.read_arrival_events(spark, data_dir), inputs.uploads(spark, data_dir)
    )


def cogroup_patient_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup patient and exam rows by patient key into arrays, paginated at 1,000 rows."""
    tables_by_role = {
        kind.role: df.select(
            *PATIENT_KEY, *_SHARED_COLUMNS, *_get_exclusive_columns(kind)
        )
        for kind, df in inputs.read_raw_zones(spark, data_dir).items()
    }
    return cogroup(tables_by_role, PATIENT_KEY)


def _get_exclusive_columns(kind: RecordKind) -> list[str]:
    return [
        name
        for name in kind.raw_schema.names
        if name not in PATIENT_KEY + _SHARED_COLUMNS
    ]


def _join_patients_and_exams(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    raw_zones = inputs.read_raw_zones(spark, data_dir)
    joined = merge_join(
        raw_zones[PATIENTS],
        raw_zones[EXAMS],
        PATIENT_KEY,
        how=how,
        left_is_smaller=True,
    )
    return joined.select(
        *PATIENT_KEY,
        *_get_exclusive_columns(PATIENTS),
        *_get_exclusive_columns(EXAMS),
        *_SHARED_COLUMNS
    )
