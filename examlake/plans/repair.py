"""Recover quarantined lines whose only errors are the encoding, delimiter or date format."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.dates import (
    DAY_MONTH_YEAR_PATTERN,
    as_utc,
    parse_day_month_year,
    utc_date,
)
from examlake.functions.text import matches_fully
from examlake.lake import Lake
from examlake.operators.columns import with_column_no_pushdown
from examlake.operators.parsing import PARSE_ERRORS, LineLayout, parse_lines
from examlake.operators.quality import HOT, MALFORMED, REJECTED, passes_all_rules
from examlake.plans import curate, extend, ingest, ledger, runs
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind, TablesByKind
from examlake.schemas import DELIVERY_KEY
from examlake.session import run_concurrently_for_each
from examlake.sources.scratch import Workspace, materialize

ISO_DATE_PATTERN = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}"


def recover_quarantine(
    spark: SparkSession, root: str, load_time: datetime | None = None
) -> DataFrame:
    """Load the quarantined lines that ``repair_lines`` can fix and remove them from quarantine.

    Recovered rows are curated with the standard rules, appended to their deliveries and joined
    into the service tables. The quarantine is updated last. After a failure, the affected
    deliveries are rewritten from their staged lines, so a retry never duplicates rows. Deliveries
    ingested outside a full load have no staged lines and are left unchanged.

    Returns every line that was in quarantine, with its ``repairs``, ``repaired_line`` and the
    target ``zone`` of the repaired line.
    """
    lake = Lake(spark, root)
    year = as_utc(load_time).year
    runs.resume_pending_run(lake)
    patients, exams = (
        _repair_and_classify(lake.malformed(kind).read(), kind) for kind in RECORD_KINDS
    )
    classified = materialize(patients.union(exams))
    is_recovered = F.col("zone") != MALFORMED
    with Workspace(spark) as work:
        join_keys = ["zip_path", "file_role", *DELIVERY_KEY]
        files = work.keep(
            ledger.get_current_files(lake).join(
                classified.filter(is_recovered), join_keys, "semi"
            )
        )
        load_times = ledger.read_ledger(lake).select(*ledger.LEDGER_KEY, "loaded_at")
        file_load_times = (
            files.join(load_times, ledger.LEDGER_KEY)
            .select(*join_keys, "loaded_at")
            .distinct()
        )
        recovered = work.keep(
            classified.filter(is_recovered).join(file_load_times, join_keys)
        )

        def remove_recovered_lines(kind: RecordKind) -> None:
            lake.malformed(kind).rewrite(
                ingest.get_delivery_keys(files, kind),
                lambda lines: _repair_and_classify(lines, kind).filter(~is_recovered),
            )

        if not files.isEmpty():
            if lake.recovering.is_complete():
                run_concurrently_for_each(
                    spark, RECORD_KINDS, partial(_reingest_files, lake, files)
                )
                curate.curate_files(lake, files)
                extend.update_service_tables(lake, year)
            else:
                raw_rows = {
                    kind: work.keep(_to_raw_rows(recovered, kind))
                    for kind in RECORD_KINDS
                }
                hot_rows = (
                    curate.get_hot_rows(raw_rows[kind], kind)
                    for kind in (PATIENTS, EXAMS)
                )
                lake.recovering.overwrite(files)
                with extend.adding(lake, *hot_rows, year):
                    run_concurrently_for_each(
                        spark,
                        RECORD_KINDS,
                        partial(_append_recovered_rows, lake, raw_rows),
                    )
            run_concurrently_for_each(spark, RECORD_KINDS, remove_recovered_lines)
    if lake.recovering.is_complete():
        lake.recovering.discard()
    return classified


def repair_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add ``repaired_line`` and the list of ``repairs`` applied, in the order below.

    ``latin1`` decodes a line that is not valid UTF-8 as ISO-8859-1. ``semicolons`` splits on
    semicolons if the line lacks the layout's delimiter and this gives exactly the expected field
    count. ``date`` converts an ISO date to day/month/year, or strips the time from a valid date,
    provided the line has enough fields.
    """
    line_bytes = F.col("line_bytes")
    text = F.col("_decoded")
    is_utf8 = F.is_valid_utf8(line_bytes.cast("string"))
    decoded = F.when(is_utf8, line_bytes.cast("string")).otherwise(
        F.decode(line_bytes, "ISO-8859-1")
    )
    is_semicolon_delimited = ~text.contains(layout.delimiter) & (
        F.regexp_count(text, F.lit(";")) == len(layout.fields) - 1
    )
    fields = F.when(is_semicolon_delimited, F.split(text, ";", -1)).otherwise(
        layout.split(text)
    )
    date_indices = [layout.fields.index(name) for name in layout.dates]

    def normalize_if_date(field: Column, index: Column) -> Column:
        is_date = index.isin(date_indices) & (F.size("_split") >= len(layout.fields))
        return F.when(is_date, _normalize_date(field)).otherwise(field)

    df = with_column_no_pushdown(
        with_column_no_pushdown(lines, "_decoded", decoded), "_split", fields
    )
    df = with_column_no_pushdown(df, "_dated", F.transform("_split", normalize_if_date))
    repair_flags = {
        "latin1": ~is_utf8,
        "semicolons": is_semicolon_delimited,
        "date": F.col("_dated") != F.col("_split"),
    }
    repairs = F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in repair_flags.items()))
    )
    repaired_line = F.array_join("_dated", layout.delimiter)
    return df.select(
        *lines.columns, repairs.alias("repairs"), repaired_line.alias("repaired_line")
    )


def _normalize_date(field: Column) -> Column:
    date_part = F.substring_index(field, " ", 1)
    has_time = matches_fully(field, f"{DAY_MONTH_YEAR_PATTERN} {TIME_PATTERN}")
    return (
        F.when(
            matches_fully(field, ISO_DATE_PATTERN),
            F.regexp_replace(field, ISO_DATE_PATTERN, "$3/$2/$1"),
        )
        .when(has_time & parse_day_month_year(date_part).isNotNull(), date_part)
        .otherwise(field)
    )


def _repair_and_classify(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Repair quarantined lines and add the target ``zone`` of each repaired line."""
    repaired = repair_lines(lines, kind.layout).withColumnRenamed(
        "reason", "first_reason"
    )
    zone = F.when(F.isnotnull("reason"), MALFORMED).when(
        passes_all_rules(kind.rules()), HOT
    )
    return (
        parse_lines(repaired, F.col("repaired_line"), kind.layout)
        .select(*repaired.columns, zone.otherwise(REJECTED).alias("zone"))
        .withColumnRenamed("first_reason", "reason")
    )


def _to_raw_rows(recovered: DataFrame, kind: RecordKind) -> DataFrame:
    line_bytes = F.col("repaired_line").cast("binary").alias("line_bytes")
    lines = recovered.select(
        "file_role", *DELIVERY_KEY, "loaded_at", "line_no", line_bytes
    )
    return ingest.build_raw_rows(lines, kind, utc_date(F.col("loaded_at")))


def _append_recovered_rows(
    lake: Lake, recovered: TablesByKind, kind: RecordKind
) -> None:
    records = lake.raw(kind).clustered(recovered[kind])
    lake.raw(kind).add_to_partitions(records)
    lake.curated(kind).add_to_partitions(curate.curate_records(records, kind))


def _reingest_files(lake: Lake, files: DataFrame, kind: RecordKind) -> None:
    lines = ledger.read_staged_lines(lake, ingest.filter_by_kind(files, kind))
    is_malformed = F.col("fate").isin(*PARSE_ERRORS)
    repaired = repair_lines(lines.filter(is_malformed), kind.layout)
    repaired = repaired.withColumn("line_bytes", F.col("repaired_line").cast("binary"))
    all_lines = lines.filter(~is_malformed).union(repaired.select(*lines.columns))
    raw_table = lake.raw(kind)
    records = ingest.build_raw_rows(all_lines, kind, F.col("load_day"))
    raw_table.replace(
        raw_table.clustered(records), ingest.get_delivery_keys(files, kind)
    )
