"""Build the service tables from the hot zones: patients with age and exams, routed by state."""

from collections.abc import Sequence
from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.numbers import age_text
from examlake.lake import Lake
from examlake.operators.joins import JoinKeyStats, compute_join_key_stats, merge_join
from examlake.operators.skew import aggregate_by_keys
from examlake.plans.patients import get_current_patients
from examlake.records import EXAMS, PATIENTS
from examlake.schemas import (
    DELIVERY_KEY,
    EXAM_FIELDS_SCHEMA,
    HOSPITAL_COLUMN,
    PATIENT_KEY,
    SERVICE_SCHEMA,
)
from examlake.session import run_concurrently
from examlake.sources.scratch import materialize

# The state whose patients have a service table of their own: São Paulo.
HOME_STATE = "SP"

# The service table partition for patients with no matching exam yet.
UNMATCHED_PART = "waiting"

# For up to this many hospitals, the join tasks already write reasonably sized files, so a second
# shuffle by the partition columns is unnecessary.
FEW_HOSPITALS_THRESHOLD = 4


def is_home_state() -> Column:
    """Return whether ``cd_uf`` exactly matches the home state. The result is never null."""
    return F.col("cd_uf").eqNullSafe(HOME_STATE)


def route() -> Column:
    """Return the ``route`` column, which names each row's target service table."""
    return F.when(is_home_state(), "sp").otherwise("other").alias("route")


def build_service_rows(
    patients: DataFrame,
    exams: DataFrame,
    year: int,
    carried: Sequence[str] = (),
    census: JoinKeyStats | None = None,
) -> DataFrame:
    """Left join hot patients to hot exams, adding ``route`` and the patient's age in ``year``.

    The join is many-to-many on hospital and patient ID. Unmatched patients are kept with null exam
    columns. A skewed key, such as a placeholder ID with a large share of all exams, is spread over
    many tasks. ``carried`` lists extra columns to keep from either side. ``census`` supplies
    precomputed join key statistics for both sides, so the join does not have to compute them.
    """
    patients_with_age = patients.withColumn(
        "vl_idade", age_text(year, F.col("aa_nascimento"))
    )
    output_columns = [*SERVICE_SCHEMA.names, *carried]
    join_inputs = (
        df.drop(*set(df.columns).difference(output_columns))
        for df in (patients_with_age, exams)
    )
    joined = merge_join(
        *join_inputs, PATIENT_KEY, how="left", left_is_smaller=True, census=census
    )
    return joined.select(*output_columns, route())


def build_deduplicated_service_rows(
    patients: DataFrame, exams: DataFrame, year: int
) -> DataFrame:
    """Build service rows from the latest patient records and distinct exams to drop resent rows."""
    exam_records = exams.select(HOSPITAL_COLUMN, *EXAM_FIELDS_SCHEMA.names)
    deduplicated = get_current_patients(patients), aggregate_by_keys(
        exam_records, PATIENT_KEY, methodcaller("distinct")
    )
    materialized = run_concurrently(
        exams.sparkSession, *(partial(materialize, df) for df in deduplicated)
    )
    return build_service_rows(*materialized, year)


def with_partition_columns(service_rows: DataFrame, part: str) -> DataFrame:
    """Add partition columns: matched rows go to ``part``, unmatched ones to ``UNMATCHED_PART``."""
    target_part = F.when(F.isnull("de_exame"), UNMATCHED_PART).otherwise(part)
    return service_rows.withColumns(
        {"hospital": F.col(HOSPITAL_COLUMN), "part": target_part}
    )


def write_service_tables(lake: Lake, service_rows: DataFrame) -> None:
    """Overwrite both service tables in one pass, leaving no delivery marked as served."""
    if lake.served.exists():
        lake.served.discard()
    lake.service.overwrite(
        lake.service.clustered(with_partition_columns(service_rows, "base"))
    )


def rebuild_service_tables(lake: Lake, year: int) -> None:
    """Fully rebuild both service tables from the hot zones."""
    write_service_tables(lake, _build_from_hot_zones(lake, None, year))
    record_served(lake, year)


def rebuild(lake: Lake, hospitals: DataFrame, year: int) -> None:
    """Rebuild the service rows of the given hospitals.

    IDs never match across hospitals, so these rows are the same as in a full rebuild.
    """
    table = lake.service
    service_rows = with_partition_columns(
        _build_from_hot_zones(lake, hospitals, year), "base"
    )
    skip_shuffle = hospitals.distinct().count() <= FEW_HOSPITALS_THRESHOLD
    table.replace(
        service_rows if skip_shuffle else table.clustered(service_rows),
        hospitals.toDF("hospital"),
    )


def get_hot_versions(lake: Lake) -> DataFrame:
    """Return each hot delivery's ``version``, a hash of its file names that changes on every write."""
    patients, exams = (
        lake.hot(kind).files().withColumn("file_role", F.lit(kind.role))
        for kind in (PATIENTS, EXAMS)
    )
    version = F.bit_xor(F.xxhash64(F.substring_index("file_uri", "/", -1)))
    return (
        patients.union(exams)
        .groupBy("file_role", *DELIVERY_KEY)
        .agg(version.alias("version"))
    )


def record_served(lake: Lake, year: int) -> None:
    """Record that the service tables are up to date with the current hot zone versions."""
    lake.served.overwrite(get_hot_versions(lake).withColumn("year", F.lit(year)))


def read_service(lake: Lake) -> DataFrame:
    """Read both service tables as one DataFrame with a ``route`` column."""
    return lake.service.read().drop("hospital", "part")


def _build_from_hot_zones(
    lake: Lake, hospitals: DataFrame | None, year: int
) -> DataFrame:
    """Build service rows for the given hospitals, or all if None. Skew detection reads only keys."""
    readers = (
        partial(lake.hot(kind).read, hospitals, columns=columns)
        for columns in ((), PATIENT_KEY)
        for kind in (PATIENTS, EXAMS)
    )
    patients, exams, *key_dfs = run_concurrently(lake.spark, *readers)
    key_stats = compute_join_key_stats(*key_dfs, PATIENT_KEY, PATIENT_KEY)
    return build_service_rows(patients, exams, year, census=key_stats)
