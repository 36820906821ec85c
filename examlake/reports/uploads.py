"""Upload reports: the contents, encoding, layout and integrity of archives and text files."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions import names
from examlake.functions.text import BYTE_ORDER_MARK
from examlake.operators.joins import merge_join
from examlake.plans.triage import select_member, is_data_file, is_data_dictionary
from examlake.records import EXAMS, RECORD_KINDS, PATIENTS, RecordKind
from examlake.sources.archives import read_lines, with_members


def build_manifest(uploads: DataFrame) -> DataFrame:
    """List the members of all intact archives, with their roles and parsed file name parts."""
    member = F.col("member")
    member_name = F.col("member.member_name")
    selected_ordinals = (
        select_member(F.col("members"), kind)["ordinal"].alias(kind.role)
        for kind in RECORD_KINDS
    )
    return (
        with_members(uploads)
        .select("zip_path", "members", *selected_ordinals)
        .withColumn("member", F.explode("members"))
        .select(
            "zip_path",
            "member.*",
            is_data_dictionary(member).alias("skipped"),
            *(
                member["ordinal"]
                .eqNullSafe(F.col(kind.role))
                .alias(f"is_{kind.noun}_member")
                for kind in RECORD_KINDS
            ),
            names.file_sender(member_name).alias("entity"),
            names.file_delivery(member_name).alias("prefix"),
            names.file_subject(member_name).alias("object_kind"),
        )
    )


def extract_lines(uploads: DataFrame) -> DataFrame:
    """Extract the lines of all intact archives as raw bytes, skipping data dictionaries."""
    members = F.filter("members", lambda member: ~is_data_dictionary(member))
    return _lines(uploads, members).filter(F.isnotnull("line_no"))


def build_encoding_report(uploads: DataFrame) -> DataFrame:
    """Count the invalid UTF-8 lines of each data file in an intact archive and locate the first."""
    members = F.filter(
        "members",
        lambda member: is_data_file(member, PATIENTS) | is_data_file(member, EXAMS),
    )
    is_invalid = ~F.is_valid_utf8(F.col("line_bytes").cast("string"))
    has_bom = (F.col("line_no") == 0) & F.startswith(
        "line_bytes", F.lit(codecs.BOM_UTF8)
    )
    return (
        _lines(uploads, members)
        .groupBy("zip_path", "ordinal", "member_name")
        .agg(
            F.count("line_no").alias("line_count"),
            F.count_if(is_invalid).alias("invalid_lines"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_invalid_line"),
            (F.count_if(has_bom) > 0).alias("has_bom"),
        )
    )


def build_layout_report(text_lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Validate each text file's header and field counts against the expected layout.

    Fields are mapped by position, so a file with shifted columns would otherwise load silently.
    """
    line, layout = F.col("line_text"), kind.layout
    is_header = F.col("line_no") == 0
    header_matches = F.lower(line).isin(layout.header, BYTE_ORDER_MARK + layout.header)
    field_count_diff = F.when(
        ~is_header & (line != ""), F.size(layout.split(line)) - len(layout.fields)
    )
    return (
        text_lines.withColumn("surplus", field_count_diff)
        .groupBy(F.lit(kind.role).alias("file_role"), "file_name")
        .agg(
            F.bool_or(is_header & header_matches).alias("header_ok"),
            F.count_if(~is_header & (line == "")).alias("empty_lines"),
            F.count_if(F.col("surplus") < 0).alias("short_lines"),
            F.count_if(F.col("surplus") == 0).alias("exact_lines"),
            F.count_if(F.col("surplus") > 0).alias("long_lines"),
        )
    )


def build_integrity_report(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each upload's size and MD5 checksum and verify them against its storage events."""
    actual_df = uploads.select(
        "zip_bucket",
        "zip_path",
        F.length("zip_bytes").cast("bigint").alias("size_bytes"),
        F.base64(F.unhex(F.md5("zip_bytes"))).alias("md5_hash"),
    )
    expected_df = events.select(
        F.col("bucket_name").alias("zip_bucket"),
        names.strip_leading_slash(F.col("object_name")).alias("zip_path"),
        "event_id",
        "object_size",
        F.col("md5_hash").alias("claimed_md5"),
    ).dropna(subset=["zip_bucket", "zip_path"])
    size_matches = F.col("object_size") == F.col("size_bytes").cast("string")
    status = (
        F.when(F.count("event_id") == 0, "unannounced")
        .when(
            F.bool_or(size_matches & (F.col("claimed_md5") == F.col("md5_hash"))),
            "verified",
        )
        .when(F.bool_or(size_matches & F.isnull("claimed_md5")), "size_only")
        .otherwise("mismatch")
    )
    return (
        merge_join(actual_df, expected_df, ["zip_bucket", "zip_path"], how="left")
        .groupBy("zip_path", "size_bytes", "md5_hash")
        .agg(F.count_distinct("event_id").alias("event_count"), status.alias("verdict"))
    )


def reconcile_events_with_uploads(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join events to uploads on bucket and path, keeping unmatched rows from both sides."""
    event_metadata_df = events.select(
        "event_id",
        "received_at",
        "bucket_name",
        names.strip_leading_slash(F.col("object_name")).alias("object_path"),
        "content_type",
    )
    upload_metadata_df = uploads.select(
        "zip_bucket", "zip_path", "modified_at", "content_type"
    )
    joined_df = merge_join(
        event_metadata_df,
        upload_metadata_df,
        ["bucket_name", "object_path"],
        ["zip_bucket", "zip_path"],
        "outer",
    )
    return joined_df.select(
        *event_metadata_df.drop("content_type").columns, *upload_metadata_df.columns
    )


def _lines(uploads: DataFrame, members: Column) -> DataFrame:
    def build_source_struct(member: Column) -> Column:
        fields = (member[name].alias(name) for name in ("ordinal", "member_name"))
        return F.struct("zip_path", *fields)

    return read_lines(with_members(uploads), F.transform(members, build_source_struct))
