"""Erase patients' records and source lines from tables and retained uploads.

Patients are passed as a materialized ``owners`` table of hospital and hashed patient ID, so the
lake can block them from later loads without storing their IDs. If the table also has the plain
IDs in an ``owner`` column, that is used as the join key instead, which avoids hashing every row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.lake import Lake
from examlake.operators.joins import skew_aware_lookup
from examlake.plans.ledger import LEDGER_KEY
from examlake.plans.triage import ZIP_FORM, is_data_dictionary
from examlake.records import DICTIONARY_MARKER
from examlake.schemas import BLOCKED_PATIENTS_SCHEMA, HOSPITAL_COLUMN, STRING
from examlake.sources.archives import read_lines, with_members
from examlake.sources.files import for_each_file, repartition_files
from examlake.sources.scratch import Workspace
from examlake.sources.tables import Table
from examlake.sources.task_io import leave_out_lines

OWNER_KEY = [HOSPITAL_COLUMN, "owner"]
HASHED_ID_KEY = BLOCKED_PATIENTS_SCHEMA.names

# The columns that ``with_owner_id`` uses to derive the patient ID of a record or source line.
OWNER_COLUMNS = ("id_paciente", "line_no", "line_bytes", "line_text")


def with_owner_id(rows: DataFrame) -> DataFrame:
    """Add the patient ID of each record or source line as ``owner`` (null for header lines).

    Lines may be malformed: the ID is whatever precedes the first pipe or semicolon.
    """

    def extract_first_field(column_name: str) -> Column:
        field = F.substring_index(
            F.substring_index(F.col(column_name).cast("string"), "|", 1), ";", 1
        )
        return F.when(F.col("line_no") != 0, field)

    extractors = {
        "id_paciente": F.col,
        "line_bytes": extract_first_field,
        "line_text": extract_first_field,
    }
    candidate_ids = (
        extract(name) for name, extract in extractors.items() if name in rows.columns
    )
    return rows.withColumn(
        "owner", F.coalesce(*candidate_ids, F.lit(None).cast("string"))
    )


def with_owner_hash(df: DataFrame) -> DataFrame:
    """Add the SHA-256 hash of ``owner``, which is needed to join on ``HASHED_ID_KEY``."""
    return df.withColumn("id_sha256", F.sha2("owner", 256))


def exclude_blocked_patients(lake: Lake, rows: DataFrame) -> DataFrame:
    """Filter out the records or source lines of patients on the lake's blocklist."""
    return _exclude_owners(rows, lake.barred.read()) if lake.barred.exists() else rows


def erase_blocked_patients(lake: Lake, run_no: int) -> None:
    """Erase blocked patients from a run's staged data and from the uploads it has moved."""
    if not lake.barred.exists():
        return
    uploads_df = (
        lake.journal.partition(run_no)
        .read()
        .withColumn("run_no", F.lit(run_no).cast("long"))
    )
    owners = lake.barred.read()
    with Workspace(lake.spark) as work:
        erase_from_retained_files(lake, uploads_df, owners, work)
        erase_from_table(lake.stage, owners, work, within=uploads_df.select("run_no"))


def erase_from_table(
    table: Table, owners: DataFrame, work: Workspace, within: DataFrame | None = None
) -> None:
    """Delete the owners' rows from the selected partitions, rewriting only those with a match."""
    if not table.exists():
        return
    required_columns = {*table.partition_by, HOSPITAL_COLUMN, *OWNER_COLUMNS}
    rows = table.read(
        within,
        columns=[name for name in table.schema.names if name in required_columns],
    )
    data_columns = set(rows.columns).difference(table.partition_by)
    is_record_table = data_columns.intersection(OWNER_COLUMNS) == {"id_paciente"}
    matched_df = _join_erasure_requests(rows, owners).select(
        *(rows.columns if is_record_table else table.partition_by)
    )
    affected_keys_df = work.keep(matched_df.distinct())
    exclude_fn = partial(_exclude_owners, owners=owners)
    table.finish_rewrite()
    if affected_keys_df.isEmpty():
        return
    if is_record_table:
        table.remove(affected_keys_df, exclude_fn)
    else:
        table.rewrite(affected_keys_df, exclude_fn)


def erase_from_retained_files(
    lake: Lake, uploads_df: DataFrame, owners: DataFrame, work: Workspace
) -> None:
    """Rewrite the retained files of the given ledger rows without the owners' lines.

    Each rewrite receives only the IDs found in its upload. The staging table is used to find
    which text files contain a patient, so it must be erased after the files.
    """
    retained_df = work.keep(
        uploads_df.join(
            owners.select(HOSPITAL_COLUMN).distinct(), HOSPITAL_COLUMN
        ).select(
            *LEDGER_KEY,
            HOSPITAL_COLUMN,
            (F.col("upload_form") == ZIP_FORM).alias("is_archive"),
            F.explode("moves.kept_uri").alias("file_uri"),
            F.lit(None).cast(STRING).alias("file_stamp"),
        )
    )

    def build_member_metadata(member: Column) -> Column:
        return F.struct(
            *LEDGER_KEY, HOSPITAL_COLUMN, member["ordinal"].alias("ordinal")
        )

    # An archive may have data members besides the two that were staged, so scan all of them.
    archives_df = with_members(retained_df.filter("is_archive"))
    data_members = F.transform(
        F.filter("members", lambda member: ~is_data_dictionary(member)),
        build_member_metadata,
    )
    text_runs_df = retained_df.filter(~F.col("is_archive")).select("run_no")
    archive_owners_df, text_owners_df = (
        with_owner_id(lines_df).select(*LEDGER_KEY, *OWNER_KEY)
        for lines_df in (
            read_lines(archives_df, data_members),
            lake.stage.read(text_runs_df),
        )
    )
    ids_by_upload_df = (
        with_owner_hash(archive_owners_df.union(text_owners_df).distinct())
        .join(owners.select(HASHED_ID_KEY), HASHED_ID_KEY)
        .groupBy(*LEDGER_KEY)
        .agg(F.collect_list(F.col("owner").cast("binary")).alias("ids"))
    )
    files_df = work.keep(
        retained_df.join(ids_by_upload_df, LEDGER_KEY).select(
            "file_uri", "is_archive", "ids"
        )
    )
    for_each_file(
        repartition_files(files_df),
        partial(leave_out_lines, verbatim=DICTIONARY_MARKER),
    )


def _join_erasure_requests(
    rows: DataFrame, owners: DataFrame, how: str = "inner"
) -> DataFrame:
    join_key = OWNER_KEY if "owner" in owners.columns else HASHED_ID_KEY
    requests_df = owners.select(*join_key, F.lit(True).alias("asked"))
    return skew_aware_lookup(
        with_owner_hash(with_owner_id(rows)), requests_df, join_key, how
    )


def _exclude_owners(rows: DataFrame, owners: DataFrame) -> DataFrame:
    return (
        _join_erasure_requests(rows, owners, "left")
        .filter(F.isnull("asked"))
        .select(rows.columns)
    )
