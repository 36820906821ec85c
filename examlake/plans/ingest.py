"""Ingest source lines into the raw zone. Malformed lines are quarantined, never dropped."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.lake import Lake
from examlake.operators.columns import alias_columns
from examlake.operators.parsing import PARSE_ERRORS, parse_lines
from examlake.operators.quality import HOT, REJECTED, passes_all_rules
from examlake.plans.erasure import exclude_blocked_patients
from examlake.plans.triage import FILE_KEY
from examlake.records import RECORD_KINDS, RecordKind
from examlake.schemas import DELIVERY_KEY, MALFORMED_LINES_SCHEMA, conform_to_schema
from examlake.session import run_concurrently
from examlake.sources.archives import read_lines

HEADER = "header"
EMPTY = "empty"

TEXT_BYTES_PER_PARTITION = 256 << 20


def archive_lines(files: DataFrame) -> DataFrame:
    """Read the lines of archive members, adding each file's metadata columns.

    ``files`` holds materialized ``data_files`` rows. An empty file produces one row with a null
    ``line_no``.
    """
    text_bytes = files.agg(F.sum("text_bytes")).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, text_bytes // TEXT_BYTES_PER_PARTITION)
    member = F.struct(*files.drop("file_uri", "file_stamp").columns)
    return read_lines(
        files.repartition(num_partitions, "file_uri", "file_role"),
        F.array(member),
        num_partitions,
    )


def filter_by_kind(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Filter files or lines to the given record kind."""
    return df.filter(F.col("file_role") == kind.role)


def parse_records(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse one record kind's lines into fields and ``reason``, skipping headers and empty lines."""
    data_lines = filter_by_kind(lines, kind).filter(
        (F.col("line_no") != 0) & (F.length("line_bytes") > 0)
    )
    return parse_lines(data_lines, F.col("line_bytes"), kind.layout)


def build_raw_rows(
    lines: DataFrame, kind: RecordKind, load_date: date | Column
) -> DataFrame:
    """Build raw zone rows from the well-formed lines and add the load date."""
    records = parse_records(lines, kind).filter(F.isnull("reason"))
    return conform_to_schema(
        records.withColumn("data_carga", F.lit(load_date)), kind.raw_schema
    )


def classify_lines(
    lines: DataFrame, kinds: Sequence[RecordKind] = RECORD_KINDS
) -> DataFrame:
    """Add each line's outcome as ``fate``: header, empty, a parse error, rejected or hot."""
    skip_reason = F.when(F.col("line_no") == 0, HEADER).when(
        F.length("line_bytes") == 0, EMPTY
    )
    classified = lines.filter(F.isnotnull("line_no")).withColumn("fate", skip_reason)
    for kind in kinds:
        needs_parsing = F.isnull("fate") & (F.col("file_role") == kind.role)
        outcome = F.coalesce(
            "reason", F.when(passes_all_rules(kind.rules()), HOT).otherwise(REJECTED)
        )
        classified = parse_lines(
            classified, F.when(needs_parsing, F.col("line_bytes")), kind.layout
        ).select(
            *lines.columns,
            F.when(needs_parsing, outcome).otherwise(F.col("fate")).alias("fate")
        )
    return classified


def get_malformed_lines(classified: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with their source metadata and error ``reason``."""
    malformed = classified.filter(F.col("fate").isin(*PARSE_ERRORS))
    return conform_to_schema(
        malformed.withColumnRenamed("fate", "reason"), MALFORMED_LINES_SCHEMA
    )


def count_lines_by_outcome(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Add line counts by outcome to ``data_files`` rows, defaulting to zero for empty files."""
    outcome = F.col("fate")
    count_aggs = {
        "line_count": F.count("*"),
        "data_lines": F.count_if(outcome != HEADER),
        "empty_lines": F.count_if(outcome == EMPTY),
        "malformed_count": F.count_if(outcome.isin(*PARSE_ERRORS)),
        "rejected_rows": F.count_if(outcome == REJECTED),
        "hot_rows": F.count_if(outcome == HOT),
    }
    line_counts = classified.groupBy(*FILE_KEY).agg(*alias_columns(count_aggs))
    return files.join(line_counts, FILE_KEY, "left").fillna(0, list(count_aggs))


def get_delivery_keys(files: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the (hospital, delivery) keys of the files of the given record kind."""
    return filter_by_kind(files, kind).select(*DELIVERY_KEY)


def ingest_deliveries(
    lake: Lake,
    lines: DataFrame,
    files: DataFrame,
    load_date: date,
    kinds: Sequence[RecordKind] = RECORD_KINDS,
) -> None:
    """Overwrite the deliveries of ``files`` in the raw zone and the quarantine with ``lines``.

    Each delivery is fully replaced, even if it has no new rows, so the write is idempotent. Staged
    lines are already classified and are not parsed again to find the malformed ones. Lines of
    blocked patients are excluded.
    """
    lines = exclude_blocked_patients(lake, lines)
    malformed_lines = get_malformed_lines(
        lines if "fate" in lines.columns else classify_lines(lines, kinds)
    )
    writes = []
    for kind in kinds:
        delivery_keys = get_delivery_keys(files, kind)
        raw_table = lake.raw(kind).in_runs()
        malformed_table = lake.malformed(kind).in_runs()
        writes += [
            partial(
                raw_table.replace, build_raw_rows(lines, kind, load_date), delivery_keys
            ),
            partial(
                malformed_table.replace,
                filter_by_kind(malformed_lines, kind),
                delivery_keys,
            ),
        ]
    run_concurrently(lake.spark, *writes)
