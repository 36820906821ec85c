"""Audit queries for deliveries and patient records."""

from pyspark.sql import DataFrame, SparkSession

from examlake.plans.curate import curate_records
from examlake.plans.history import store_raw
from examlake.queries import inputs
from examlake.queries.inputs import hot_exams, hot_patients
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS
from examlake.reports import deliveries, patients, volumes


def zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw zones partitioned by hospital and delivery, and summarise each delivery."""
    lake = inputs.create_empty_lake(spark)
    store_raw(lake, inputs.read_raw_zones(spark, data_dir))
    columns = deliveries.INVENTORY_COLUMNS
    return deliveries.build_inventory(
        {kind: lake.raw(kind).read(columns=columns) for kind in RECORD_KINDS}
    )


def reject_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by hospital, delivery and reason."""
    raw_zones = inputs.read_raw_zones(spark, data_dir)
    return deliveries.reject_reasons(
        {kind: curate_records(df, kind) for kind, df in raw_zones.items()}
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each hospital's delay between sample collection and load."""
    return deliveries.compute_reporting_delays(inputs.raw(spark, data_dir, EXAMS))


def missed_delivery_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a hospital's patient or exam delivery is missing."""
    return deliveries.find_missing_months(inputs.read_raw_zones(spark, data_dir))


def repeated_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exam records."""
    return volumes.find_duplicate_exams(hot_exams(spark, data_dir))


def patient_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each patient field per hospital."""
    return patients.profile_fields(inputs.raw(spark, data_dir, PATIENTS))


def small_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of under five patients with an unmasked location, as a pre-publication check."""
    return patients.find_small_groups(hot_patients(spark, data_dir))


def publishable_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient quasi-identifiers without IDs, suppressing locations in groups under five."""
    quasi_identifiers = inputs.read_current_patients(spark, data_dir).select(
        *patients.QUASI_IDENTIFIERS
    )
    return patients.suppress_locations(quasi_identifiers)


def unserved_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted exams that are missing from the service tables, with the reason."""
    curated = curate_records(inputs.raw(spark, data_dir, PATIENTS), PATIENTS)
    return patients.find_orphan_exams(curated, hot_exams(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose duplicate records cause join fan-out in the service tables."""
    return patients.find_join_fanout(
        hot_patients(spark, data_dir), hot_exams(spark, data_dir)
    )


def shared_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs used by multiple hospitals and the false matches they would cause."""
    return patients.find_shared_ids(
        hot_patients(spark, data_dir), hot_exams(spark, data_dir)
    )


def patient_exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise exams per accepted patient, including patients with no exams."""
    return patients.summarize_exams(
        hot_patients(spark, data_dir), hot_exams(spark, data_dir)
    )
