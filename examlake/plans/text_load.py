"""Load uncompressed data files. Unlike archives, these are splittable across tasks.

Each file's hospital and delivery are derived from its name. A patient file is paired with the exam
file whose name has ``Exames`` in place of every ``Pacientes``. The pair forms one upload, which
goes through the same stage and ledger as an archive.
"""

import codecs
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions import names
from examlake.functions.dates import as_utc
from examlake.lake import Lake
from examlake.operators.joins import skew_aware_lookup
from examlake.operators.parsing import PARSE_ERRORS
from examlake.plans import ingest, ledger, runs
from examlake.plans.triage import TEXT_FORM, UPLOAD_KEY
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind
from examlake.schemas import DELIVERY_KEY, HOSPITAL_COLUMN, LONG, STRING, build_schema
from examlake.session import run_concurrently
from examlake.sources import folders
from examlake.sources.scratch import Workspace
from examlake.sources.tables import Table
from examlake.sources.textfiles import TEXT_FILE_KEY, list_text_files, read_text_files
from examlake.sources.uploads import parse_label

FILE_KEY = ["file_role", "member_name"]

STRICT_REPORT_SCHEMA = build_schema(
    delivery_name=STRING,
    status=STRING,
    malformed_count=LONG,
    patient_rows=LONG,
    exam_rows=LONG,
    failed_file=STRING,
    failed_line=LONG,
    reason=STRING,
)


def get_unpaired_files_table(lake: Lake) -> Table:
    """Return the table of unpaired files skipped by the latest text load."""
    return lake.table(
        "reports/unpartnered_files", build_schema(file_role=STRING, member_name=STRING)
    )


def get_strict_report_table(lake: Lake) -> Table:
    """Return the table of delivery statuses and failure locations from the latest strict load."""
    return lake.table("reports/strict_load", STRICT_REPORT_SCHEMA)


def to_source_lines(text_lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert numbered text lines to the schema used for archive lines."""
    file_name = F.col("file_name")
    return text_lines.select(
        F.lit(None).cast("string").alias("zip_path"),
        F.lit(kind.role).alias("file_role"),
        file_name.alias("member_name"),
        names.file_sender(file_name).alias(HOSPITAL_COLUMN),
        names.file_delivery(file_name).alias("delivery"),
        "line_no",
        F.col("line_text").cast("binary").alias("line_bytes"),
    )


def ingest_folder(
    lake: Lake, kind: RecordKind, folder: str, load_time: datetime | None = None
) -> None:
    """Ingest every file in a folder into the raw zone, including unpaired files."""
    with Workspace(lake.spark) as work:
        lines = to_source_lines(read_text_files(lake.spark, folder, work), kind)
        ingest.ingest_deliveries(
            lake, lines, work.keep(_files(lines)), as_utc(load_time).date(), [kind]
        )


def load_folders(
    lake: Lake,
    patient_folder: str,
    exam_folder: str,
    load_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Run the end-to-end load from two folders of text files to the service tables.

    Files of the same delivery are combined into one version, with the timestamp of the newest
    file. They are left in place and reloaded only after they change. With ``strict``, only
    deliveries that pass ``validate_deliveries`` are loaded.
    """
    runs.resume_pending_run(lake)
    source_dirs = {PATIENTS: patient_folder, EXAMS: exam_folder}
    with Workspace(lake.spark) as work:
        pairs = _pair_files(lake, source_dirs, work)
        file_name = F.col("patients.file_name")
        if strict:
            readers = (
                partial(read_text_files, lake.spark, source_dirs[kind], work)
                for kind in RECORD_KINDS
            )
            lines = _union_source_lines(*run_concurrently(lake.spark, *readers))
            valid_files = ingest.filter_by_kind(
                validate_deliveries(lake, lines, work), PATIENTS
            )
            pairs = pairs.join(
                valid_files, file_name == F.col("member_name"), "left_semi"
            )
        delivery_window = Window.partitionBy(
            names.file_sender(file_name), names.file_delivery(file_name)
        )
        pairs = pairs.withColumns(
            {key: F.max(key).over(delivery_window) for key in UPLOAD_KEY}
        )
        new_pairs = work.keep(
            pairs.join(ledger.read_ledger(lake), UPLOAD_KEY, "left_anti")
        )
        runs.consume(
            lake, _build_upload_batch(new_pairs, source_dirs, work), load_time, work
        )


def build_landing_text_batch(lake: Lake, work: Workspace) -> runs.UploadBatch | None:
    """Build a batch with one upload per landing file pair, or None if no text folder exists."""
    source_dirs = {kind: lake.text_landing(kind) for kind in RECORD_KINDS}
    if not any(folders.exists(lake.spark, path) for path in source_dirs.values()):
        return None
    return _build_upload_batch(
        work.keep(_pair_files(lake, source_dirs, work)), source_dirs, work
    )


def ingest_strict(
    lake: Lake,
    patient_lines: DataFrame,
    exam_lines: DataFrame,
    load_time: datetime,
    work: Workspace,
) -> None:
    """Ingest the numbered lines of the deliveries that pass ``validate_deliveries``."""
    lines = _union_source_lines(patient_lines, exam_lines)
    valid_files = validate_deliveries(lake, lines, work)
    valid_lines = skew_aware_lookup(lines, valid_files.select(*FILE_KEY), FILE_KEY)
    ingest.ingest_deliveries(lake, valid_lines, valid_files, as_utc(load_time).date())


def validate_deliveries(lake: Lake, lines: DataFrame, work: Workspace) -> DataFrame:
    """Validate ``to_source_lines`` output, write the strict load report and return the valid files.

    A delivery needs both of its files and fails if either contains a malformed line. Its name is
    the file name with ``*`` in place of the record kind.
    """
    file_stats = work.keep(_summarize_files(lines))
    status = (
        F.when(~_has_both_kinds(), "incomplete")
        .when(F.sum("malformed_count") > 0, "failed")
        .otherwise("loaded")
    )
    row_counts = {
        kind: F.when(
            status == "loaded", F.sum(F.when(_is_kind(kind), F.col("records")))
        ).otherwise(0)
        for kind in RECORD_KINDS
    }
    delivery_stats = file_stats.groupBy("delivery_name").agg(
        status.alias("status"),
        F.sum("malformed_count").alias("malformed_count"),
        *(
            row_count.alias(f"{kind.noun}_rows")
            for kind, row_count in row_counts.items()
        ),
        F.min("failure").alias("failure"),
    )
    report_table = get_strict_report_table(lake)
    report_table.overwrite(delivery_stats.select("*", "failure.*"))
    valid_deliveries = report_table.read().filter(F.col("status") == "loaded")
    return work.keep(file_stats.join(valid_deliveries, "delivery_name", "left_semi"))


def _pair_files(
    lake: Lake, source_dirs: Mapping[RecordKind, str], work: Workspace
) -> DataFrame:
    """Return patient/exam file pairs with their upload name and time, and report unpaired files."""
    patients, exams = (
        list_text_files(lake.spark, source_dirs[kind]).withColumn(
            "file_role", F.lit(kind.role)
        )
        for kind in RECORD_KINDS
    )
    file_name = F.col("file_name")
    exam_file_name = F.replace(file_name, F.lit(PATIENTS.marker), F.lit(EXAMS.marker))
    pair_key = (
        F.when(F.col("is_hidden"), None)
        .when(_is_kind(PATIENTS), exam_file_name)
        .otherwise(file_name)
    )
    files = work.keep(
        patients.union(exams).withColumns({"pair": pair_key, "member_name": file_name})
    )
    patients, exams = (
        files.filter(_is_kind(kind)).select(
            "pair", "label", F.struct("*").alias(kind.role)
        )
        for kind in RECORD_KINDS
    )
    pairs = patients.join(exams, ["pair", "label"])
    get_unpaired_files_table(lake).overwrite(
        files.join(pairs, ["pair", "label"], "left_anti")
    )
    parsed_label = parse_label(F.col("label"))
    completed_at = F.greatest("patients.modified_at", "exams.modified_at")
    return pairs.select(
        F.coalesce(
            F.nullif(parsed_label["name"], F.lit("")), "patients.file_name"
        ).alias("zip_path"),
        F.coalesce(parsed_label["time"], completed_at).alias("modified_at"),
        "patients",
        "exams",
    )


def _build_upload_batch(
    pairs: DataFrame, source_dirs: Mapping[RecordKind, str], work: Workspace
) -> runs.UploadBatch:
    def build_file_struct(kind: RecordKind) -> Column:
        file_name = F.max(f"{kind.role}.file_name")
        # Exclude the byte order mark from the size: a file containing only a BOM has no lines.
        text_bytes = F.max(f"{kind.role}.size_bytes") - len(codecs.BOM_UTF8)
        return F.struct(
            F.lit(kind.role).alias("file_role"),
            file_name.alias("member_name"),
            text_bytes.alias("text_bytes"),
            names.file_sender(file_name).alias(HOSPITAL_COLUMN),
            names.file_delivery(file_name).alias("delivery"),
        )

    def collect_parts(kind: RecordKind) -> Column:
        return F.transform(
            F.flatten(F.collect_list(f"{kind.role}.parts")),
            lambda part: part.withField(
                "name", F.concat(F.lit(f"{kind.folder}/"), part["name"])
            ),
        )

    def read_lines_for_kind(files: DataFrame, kind: RecordKind) -> DataFrame:
        file_keys = pairs.select(
            *UPLOAD_KEY, *(f"{kind.role}.{name}" for name in TEXT_FILE_KEY)
        )
        selected_files = ingest.filter_by_kind(files, kind).join(
            file_keys.distinct(), UPLOAD_KEY
        )
        return read_text_files(
            pairs.sparkSession, source_dirs[kind], work, selected_files
        ).withColumns(
            {
                "member_name": F.col("file_name"),
                "line_bytes": F.col("line_text").cast("binary"),
            }
        )

    def read_lines(files: DataFrame) -> DataFrame:
        readers = (partial(read_lines_for_kind, files, kind) for kind in RECORD_KINDS)
        return DataFrame.union(*run_concurrently(pairs.sparkSession, *readers))

    accepted = pairs.groupBy(*UPLOAD_KEY).agg(
        F.lit(None).cast(STRING).alias("zip_bucket"),
        F.lit(TEXT_FORM).alias("upload_form"),
        F.sum(F.col("patients.size_bytes") + F.col("exams.size_bytes")).alias(
            "size_bytes"
        ),
        F.array(*map(build_file_struct, RECORD_KINDS)).alias("files"),
        F.concat(*map(collect_parts, RECORD_KINDS)).alias("parts"),
    )
    return runs.UploadBatch(accepted, read_lines)


def _union_source_lines(patient_lines: DataFrame, exam_lines: DataFrame) -> DataFrame:
    return to_source_lines(patient_lines, PATIENTS).union(
        to_source_lines(exam_lines, EXAMS)
    )


def _is_kind(kind: RecordKind) -> Column:
    return F.col("file_role") == kind.role


def _has_both_kinds() -> Column:
    return F.bool_or(_is_kind(PATIENTS)) & F.bool_or(_is_kind(EXAMS))


def _files(lines: DataFrame) -> DataFrame:
    return lines.select(*FILE_KEY, *DELIVERY_KEY).distinct()


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's record count, malformed line count and first parse failure."""
    outcome = F.col("fate")
    failure = F.struct(
        F.col("member_name").alias("failed_file"),
        F.col("line_no").alias("failed_line"),
        outcome.alias("reason"),
    )
    marker = F.when(_is_kind(PATIENTS), PATIENTS.marker).otherwise(EXAMS.marker)
    return (
        ingest.classify_lines(lines)
        .groupBy(*FILE_KEY, *DELIVERY_KEY)
        .agg(
            F.count_if(~outcome.isin(ingest.HEADER, ingest.EMPTY)).alias("records"),
            F.count_if(outcome.isin(*PARSE_ERRORS)).alias("malformed_count"),
            F.min(F.when(outcome.isin(*PARSE_ERRORS), failure)).alias("failure"),
        )
        .withColumn("delivery_name", F.replace("member_name", marker, F.lit("*")))
    )
