"""Validate uploads, select their data files and find the latest version of each delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions import names
from examlake.records import DICTIONARY_MARKER, RECORD_KINDS, PATIENTS, RecordKind
from examlake.schemas import DELIVERY_KEY, HOSPITAL_COLUMN
from examlake.sources.archives import with_members

ACCEPTED = "accepted"
ZIP_FORM, TEXT_FORM = "zip", "text"

# Uniquely identifies an upload and defines version order: by modification time, then by path.
UPLOAD_KEY = ["modified_at", "zip_path"]
FILE_KEY = [*UPLOAD_KEY, "file_role"]


def is_data_dictionary(member: Column) -> Column:
    """Check whether an archive member is a data dictionary."""
    return member["member_name"].contains(DICTIONARY_MARKER)


def is_data_file(member: Column, kind: RecordKind) -> Column:
    """Check whether an archive member's name marks it as a data file of the given kind."""
    return member["member_name"].contains(kind.marker) & ~is_data_dictionary(member)


def select_member(members: Column, kind: RecordKind) -> Column:
    """Return the last archive member that is a data file of the given kind, or null if none is."""
    return F.try_element_at(
        F.filter(members, lambda member: is_data_file(member, kind)), F.lit(-1)
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Add a ``status`` column to the uploads and drop ``zip_bytes`` if present.

    The status is the first match among refused (invalid name, so the archive is not opened),
    unreadable, incomplete and accepted. For accepted uploads, ``files`` holds the patient and
    exam members, both attributed to the hospital in the patient member's name.
    """
    has_valid_name = names.names_a_delivery(F.col("zip_path"))
    uploads_with_members = with_members(uploads, to_open=has_valid_name)
    member_by_kind = {
        kind: select_member(F.col("members"), kind) for kind in RECORD_KINDS
    }
    status = (
        F.when(~has_valid_name, "refused")
        .when(F.isnull("members"), "unreadable")
        .when(F.exists(F.array(*member_by_kind.values()), F.isnull), "incomplete")
        .otherwise(ACCEPTED)
    )
    file_structs = [
        F.struct(
            F.lit(kind.role).alias("file_role"),
            member["ordinal"].alias("ordinal"),
            member["member_name"].alias("member_name"),
            member["size_bytes"].alias("text_bytes"),
            names.file_sender(member_by_kind[PATIENTS]["member_name"]).alias(
                HOSPITAL_COLUMN
            ),
            names.file_delivery(member["member_name"]).alias("delivery"),
        )
        for kind, member in member_by_kind.items()
    ]
    return (
        uploads_with_members.withColumn("status", status)
        .withColumn(
            "files", F.when(F.col("status") == ACCEPTED, F.array(*file_structs))
        )
        .drop("zip_bytes", "members")
    )


def get_data_file(kind: RecordKind) -> Column:
    """Return the given kind's entry in an inspected upload's ``files`` array."""
    return F.get("files", RECORD_KINDS.index(kind))


def data_files(inspected_uploads: DataFrame) -> DataFrame:
    """Explode accepted uploads into one row per data file, with the archive's location if known."""
    storage_columns = [
        name for name in ("file_uri", "file_stamp") if name in inspected_uploads.columns
    ]
    return inspected_uploads.select(*UPLOAD_KEY, *storage_columns, F.inline("files"))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per role and delivery, breaking ties on the remaining columns."""
    key_columns = ["file_role", *DELIVERY_KEY]
    other_columns = [
        name for name in files.columns if name not in key_columns + UPLOAD_KEY
    ]
    latest = F.max(F.struct(*UPLOAD_KEY, *other_columns)).alias("latest")
    return files.groupBy(*key_columns).agg(latest).select(*key_columns, "latest.*")


def build_triage_report(inspected_uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its status, its data files and whether each is current."""
    current_flags = (
        get_latest_files(data_files(inspected_uploads))
        .groupBy(*UPLOAD_KEY)
        .agg(
            *(
                F.bool_or(F.col("file_role") == kind.role).alias(kind.role)
                for kind in RECORD_KINDS
            )
        )
    )
    default_flag = F.when(F.col("status") == ACCEPTED, False)
    return inspected_uploads.join(current_flags, UPLOAD_KEY, "left").select(
        "zip_path",
        "status",
        *(
            get_data_file(kind)["member_name"].alias(f"{kind.noun}_member")
            for kind in RECORD_KINDS
        ),
        get_data_file(PATIENTS)[HOSPITAL_COLUMN].alias(HOSPITAL_COLUMN),
        *(
            get_data_file(kind)["delivery"].alias(f"{kind.noun}_delivery")
            for kind in RECORD_KINDS
        ),
        *(
            F.coalesce(kind.role, default_flag).alias(f"{kind.role}_current")
            for kind in RECORD_KINDS
        ),
    )
