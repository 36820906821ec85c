"""Build the curated zone from the raw zone: clean values and accept or reject each record."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import has_text, is_present
from examlake.lake import Lake
from examlake.operators.quality import REJECTED, Rules, apply_rules, passes_all_rules
from examlake.plans.ingest import get_delivery_keys
from examlake.records import RECORD_KINDS, RecordKind
from examlake.schemas import DELIVERY_KEY
from examlake.session import run_concurrently_for_each


def curate_records(
    raw_df: DataFrame, kind: RecordKind, extra_rules: Rules | None = None
) -> DataFrame:
    """Validate and clean all records, adding ``zone`` and ``reject_reasons``.

    Extra rules run on the cleaned values after the standard rules, so they can only reject
    additional records.
    """
    curated_df = kind.clean(apply_rules(raw_df, kind.rules()))
    return apply_rules(curated_df, extra_rules) if extra_rules else curated_df


def get_hot_rows(raw_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the accepted records, filtering before cleaning to allow predicate pushdown."""
    return kind.clean(raw_df.filter(passes_all_rules(kind.rules())))


def get_rejected_rows(curated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their reject reasons."""
    return curated_df.filter(F.col("zone") == REJECTED).drop("zone")


def get_rejected_exams_with_result(curated_exams_df: DataFrame) -> DataFrame:
    """Return the rejected exams that have a result, discarding those whose result is blank."""
    rejected_df = get_rejected_rows(curated_exams_df)
    return rejected_df.filter(has_text(F.col("de_resultado"))).drop("reject_reasons")


def plausibility_rules(min_date: date) -> Rules:
    """Return optional exam rules that validate the collection date and require an analyte.

    The collection date must be between ``min_date`` and the load date, inclusive.
    """
    collection_date = F.col("dt_coleta")
    return {
        "undated": collection_date.isNotNull(),
        "after_load": collection_date.isNull()
        | (collection_date <= F.col("data_carga")),
        "too_early": collection_date.isNull() | (collection_date >= min_date),
        "no_analyte": is_present(F.col("de_analito")),
    }


def write_curated_zone(
    lake: Lake,
    kind: RecordKind,
    deliveries_df: DataFrame | None = None,
    extra_rules: Rules | None = None,
) -> None:
    """Overwrite the hot and rejected rows of the given stored deliveries (all by default)."""
    curated_df = curate_records(
        lake.raw(kind).read(deliveries_df, verify=True), kind, extra_rules
    )
    lake.curated(kind).replace(curated_df, deliveries_df)


def curate_files(lake: Lake, files_df: DataFrame) -> None:
    """Curate the deliveries of newly ingested files, which need no schema validation."""

    def curate_kind(kind: RecordKind) -> None:
        deliveries_df = get_delivery_keys(files_df, kind)
        curated_df = curate_records(lake.raw(kind).read(deliveries_df), kind)
        lake.curated(kind).in_runs().replace(curated_df, deliveries_df)

    run_concurrently_for_each(lake.spark, RECORD_KINDS, curate_kind)


def recurate_delivery(
    lake: Lake,
    kind: RecordKind,
    hospital: str,
    delivery: str,
    extra_rules: Rules | None = None,
) -> DataFrame:
    """Reprocess a single stored delivery, leaving others unchanged, and return its curated rows."""
    delivery_key_df = (
        lake.spark.range(1).select(F.lit(hospital), F.lit(delivery)).toDF(*DELIVERY_KEY)
    )
    write_curated_zone(lake, kind, delivery_key_df, extra_rules)
    return lake.curated(kind).read(delivery_key_df)
