"""Path and folder helpers built on the Hadoop FileSystem API, so any URI scheme works."""

import re
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from examlake.sources.task_io import HIVE_DEFAULT_PARTITION

# Use as ``maxFileAge``: by default, file streams skip files much older than the latest one seen.
UNLIMITED_FILE_AGE = "36500d"


def get_hadoop_conf(spark: SparkSession) -> Any:
    """Return the Hadoop configuration used by the session's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the format Spark's file sources report."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its underlying URI, since only Hadoop can follow mount tables."""
    fs, hadoop_path = locate(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted URIs under a folder that match a glob pattern."""
    fs, hadoop_path = locate(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        {status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()}
    )


def escaped(text: Column) -> Column:
    """Percent-encode a string for use as a single path segment."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def unescape_path(text: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs instead of treating them as spaces."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def input_file_uri() -> Column:
    """Return the URI of each row's source file, in the same format as ``qualify_path``."""
    return unescape_path(F.col("_metadata.file_path"))


def extract_partition_value(path: Column, column: str) -> Column:
    """Extract and decode the value of a path's ``<column>=...`` partition segment."""
    encoded_value = F.substring_index(
        F.substring_index(path, f"/{column}=", -1), "/", 1
    )
    return F.when(encoded_value == HIVE_DEFAULT_PARTITION, "").otherwise(
        unescape_path(encoded_value)
    )


def relative_to_folder(folder: str, uri: Column) -> Column:
    """Return a file's path relative to ``folder``, which must be a fully qualified ancestor."""
    return F.substr(uri, F.lit(len(folder) + 2))
