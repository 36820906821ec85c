"""CSV, JSON and partitioned Parquet exports for downstream tools, with matching readers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.schemas import STRING, conform_to_schema, build_schema
from examlake.sources import folders
from examlake.sources.tables import MAX_FILE_ROWS

# RFC 4180: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV with a header in each file. Nulls and empty strings both become empty fields."""
    _require_export_folder(df.sparkSession, folder, "part-")
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_FILE_ROWS
    )
    writer.mode("overwrite").csv(folder)


def read_csv(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export as string columns and validate its headers.

    Values may span multiple lines, so the files are not splittable.
    """
    reader = spark.read.schema(build_schema(**dict.fromkeys(columns, STRING)))
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    return reader.csv(folders.literal(folder))


def write_json(df: DataFrame, folder: str) -> None:
    """Write JSON Lines, including null fields."""
    _require_export_folder(df.sparkSession, folder, "part-")
    df.write.mode("overwrite").json(folder, ignoreNullFields=False, encoding="UTF-8")


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export, failing on malformed records."""
    return spark.read.schema(schema).json(folders.literal(folder), mode="FAILFAST")


def write_partitioned(
    df: DataFrame, folder: str, schema: StructType, partition_cols: Mapping[str, str]
) -> None:
    """Write partitioned Snappy Parquet; ``partition_cols`` maps partition names to source columns.

    Partition paths cannot distinguish null from an empty string, so the data is partitioned by
    copies of the columns and the files keep the original values.
    """
    conformed_df = conform_to_schema(df, schema, folder)
    _require_export_folder(df.sparkSession, folder, f"{next(iter(partition_cols))}=")
    (
        conformed_df.withColumns(
            {name: F.col(column) for name, column in partition_cols.items()}
        )
        .hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
        .options(partitionOverwriteMode="static", maxRecordsPerFile=MAX_FILE_ROWS)
        .parquet(folder, mode="overwrite", compression="snappy")
    )


def read_partitioned(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a partitioned export without partition discovery, so all values come from the files."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(folders.literal(folder))


def _require_export_folder(
    spark: SparkSession, folder: str, expected_prefix: str
) -> None:
    """Raise ``FileExistsError`` if the folder contains anything other than a previous export."""
    for uri in folders.glob_paths(spark, folder, "*"):
        if not uri.rpartition("/")[2].startswith(
            (expected_prefix, "_SUCCESS", "_temporary")
        ):
            raise FileExistsError(f"{folder} is not an earlier export: it holds {uri}")
