"""Read and write large text files as numbered lines, without routing a file through one task.

A file is either a plain file directly in the directory, or a subdirectory of part files ordered
by name, as written by Spark and Hadoop. A restored file has an extra directory level with the
``label`` of its upload; otherwise its label is empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.text import BYTE_ORDER_MARK
from examlake.operators.ranking import compute_slice_offsets
from examlake.sources import folders
from examlake.sources.files import list_files
from examlake.sources.scratch import Workspace

TEXT_FILE_KEY = ["file_name", "label"]


def list_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``TEXT_FILE_KEY``, ``modified_at``, ``size_bytes`` and physical ``parts``.

    ``is_hidden`` flags names that start with a dot or underscore, which Spark will not read.
    """
    name = F.col("name")
    is_marker = (name == "_SUCCESS") | name.rlike("/[._]")
    part = F.struct("file_uri", "file_stamp", name)
    return (
        list_files(spark, folder)
        .filter(~is_marker)
        .groupBy(*_parse_file_key(name))
        .agg(
            F.max("modified_at").alias("modified_at"),
            F.sum("size_bytes").alias("size_bytes"),
            F.collect_list(part).alias("parts"),
            F.bool_or(name.rlike(r"\A[._]")).alias("is_hidden"),
        )
    )


def read_text_files(
    spark: SparkSession, folder: str, work: Workspace, files: DataFrame | None = None
) -> DataFrame:
    """Read lines as ``file_name``, zero-based ``line_no`` and ``line_text`` without LF or CRLF.

    Splits are read in parallel, so line order is only known within each split. They are
    materialized once in the workspace to make that order stable, then offset by the line counts
    of the preceding splits. Invalid UTF-8 bytes are preserved for the parser to detect.

    ``files`` selects files by ``TEXT_FILE_KEY`` and adds its other columns to their lines. These
    are joined per split, so a large file does not become a skewed join key.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    lines_df = work.keep(
        reader.text(folders.literal(folder)).select(
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            _strip_carriage_return(F.col("value").cast("binary")).alias("line_bytes"),
        )
    )
    path = folders.relative_to_folder(
        folders.qualify_path(spark, folder), folders.unescape_path(F.col("part"))
    )
    split_ranges_df = (
        lines_df.groupBy("part", "split_start")
        .agg(F.min("position").alias("start"), F.count("*").alias("length"))
        .select("*", *_parse_file_key(path))
    )
    offsets_df = compute_slice_offsets(
        split_ranges_df, TEXT_FILE_KEY, ["part", "split_start"]
    )
    if files is not None:
        offsets_df = offsets_df.join(files, TEXT_FILE_KEY)
    return lines_df.join(work.keep(offsets_df), ["part", "split_start"]).select(
        *(["file_name"] if files is None else files.columns),
        (F.col("position") + F.col("shift")).alias("line_no"),
        F.col("line_bytes").cast("string").alias("line_text"),
    )


def write_text_files(
    lines_df: DataFrame, folder: str, part_lines: int = 250_000
) -> None:
    """Write numbered lines as part files, the inverse of ``read_text_files``.

    A file without a line 0 gets an empty first line, so that data is not mistaken for its header.
    Lines end in CRLF, which preserves a trailing carriage return in the text itself. Readers
    strip a byte order mark at the start of a part, so one that belongs to the text is doubled.
    """
    key_columns = [name for name in TEXT_FILE_KEY if name in lines_df.columns]
    blank_headers_df = (
        lines_df.groupBy(*key_columns)
        .agg(F.bool_or(F.col("line_no") == 0).alias("has_header"))
        .filter(~F.col("has_header"))
        .select(*key_columns, F.lit(0).alias("line_no"), F.lit("").alias("line_text"))
    )
    part = F.format_string("%012d", F.floor(F.col("line_no") / part_lines))
    part_window = Window.partitionBy(*key_columns, "part").orderBy("line_no")
    is_first_line = F.row_number().over(part_window) == 1
    bom_prefix = F.when(
        is_first_line & F.col("line_text").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    (
        lines_df.unionByName(blank_headers_df)
        .withColumn("part", part)
        .withColumn("line_text", F.concat(bom_prefix.otherwise(""), "line_text"))
        .sortWithinPartitions(*key_columns, "part", "line_no")
        .select(*key_columns, "part", "line_text")
        .write.partitionBy(*key_columns, "part")
        .text(folder, lineSep="\r\n")
    )


def _strip_carriage_return(line: Column) -> Column:
    stripped = F.substr(line, F.lit(1), F.length(line) - 1)
    return F.when(F.endswith(line, F.lit(b"\r")), stripped).otherwise(line)


def _parse_file_key(path: Column) -> list[Column]:
    """Extract the ``TEXT_FILE_KEY`` columns from a path relative to the base directory."""
    first_segment = F.substring_index(path, "/", 1)
    partition_value = folders.extract_partition_value(
        F.concat(F.lit("/"), first_segment), "file_name"
    )
    label = F.when(
        path.contains("/label="), folders.extract_partition_value(path, "label")
    ).otherwise("")
    name = F.when(first_segment.startswith("file_name="), partition_value).otherwise(
        first_segment
    )
    return [name.alias("file_name"), label.alias("label")]
