"""Read, restore and move uploaded objects stored as files in a landing folder.

For a plain file, ``zip_path`` is its path relative to the folder and the upload time is its
modification time. That timestamp determines the latest version of a delivery but is lost when
the file is copied, and not every object name is a valid file name. Restored uploads therefore
encode their metadata in a label, ``<name>@<bucket>@<upload time in microseconds>us``, with the
name and bucket percent-encoded. File names over the length limit are split across subfolders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.sources import folders
from examlake.sources.files import for_each_file, list_files, repartition_files
from examlake.sources.task_io import move_file, put_file

_LABEL_PATTERN = r"\A([^@]*)@([^@]*)@(-?[0-9]{1,18})us\z"

# File name length limit on common file systems, and the separator used to split longer names.
_MAX_NAME_BYTES, _CONTINUED = 255, "+/"


def read_uploads(
    spark: SparkSession, folder: str, bucket: str | None = None
) -> DataFrame:
    """List the name, upload time, size and ``file_uri`` of every file without opening it."""
    label_fields = parse_label(F.replace("name", F.lit(_CONTINUED)))
    return list_files(spark, folder).select(
        F.coalesce(label_fields["name"], "name").alias("zip_path"),
        F.coalesce(label_fields["bucket"], F.lit(bucket)).alias("zip_bucket"),
        F.coalesce(label_fields["time"], "modified_at").alias("modified_at"),
        "size_bytes",
        "file_uri",
        "file_stamp",
    )


def restore_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each row's ``zip_bytes`` to a file, preserving its name, bucket and upload time."""
    files = uploads.select(build_restore_uri(uploads.sparkSession, folder), "zip_bytes")
    for_each_file(files.toDF("file_uri", "content"), put_file)


def build_restore_uri(spark: SparkSession, folder: str) -> Column:
    """Build the destination URI under ``folder`` for a restored upload."""
    name = label(F.col("zip_path"), F.col("zip_bucket"), F.col("modified_at"))
    relative_path = F.regexp_replace(name, r"\A([A-Za-z0-9]+)%2F", "$1/")
    return F.concat(
        F.lit(f"{folders.qualify_path(spark, folder)}/"), sanitize_path(relative_path)
    )


def move_uploads(moves: DataFrame) -> None:
    """Move each ``file_uri`` to its ``kept_uri``. This operation is idempotent.

    A file whose ``file_stamp`` has changed was re-uploaded and is left for a later run.
    """
    for_each_file(
        repartition_files(moves.select("file_uri", "file_stamp", "kept_uri")), move_file
    )


def label(name: Column, bucket: Column, time: Column) -> Column:
    """Encode an upload's name, bucket and upload time as a label."""
    return F.format_string(
        "%s@%s@%dus", *map(folders.escaped, (name, bucket)), F.unix_micros(time)
    )


def parse_label(text: Column) -> dict[str, Column]:
    """Parse a label into ``name``, ``bucket`` and ``time``; all are null if it is not valid."""
    name, bucket, micros = (
        F.when(
            text.rlike(_LABEL_PATTERN), F.regexp_extract(text, _LABEL_PATTERN, group)
        )
        for group in (1, 2, 3)
    )
    time = F.timestamp_micros(micros.cast("bigint"))
    return {
        "name": folders.unescape_path(name),
        "bucket": folders.unescape_path(bucket),
        "time": time,
    }


def sanitize_path(path: Column) -> Column:
    """Sanitize an untrusted relative path to prevent path traversal and overlong file names."""

    def sanitize_segment(segment: Column) -> Column:
        split_segment = F.regexp_replace(
            segment, "(?s)(.{60})(?=...)", f"$1{_CONTINUED}"
        )
        return (
            F.when(
                segment.isin(".", ".."),
                F.concat(F.lit("%2E"), F.substr(segment, F.lit(2))),
            )
            .when(F.octet_length(segment) > _MAX_NAME_BYTES, split_segment)
            .otherwise(segment)
        )

    return F.array_join(
        F.transform(F.array_remove(F.split(path, "/"), ""), sanitize_segment), "/"
    )
