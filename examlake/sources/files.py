"""List files as DataFrames, validate their schemas, and run per-file actions on executors."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.schemas import require_fields
from examlake.sources import folders
from examlake.sources.task_io import (
    FileSystemCache,
    for_each_row,
    list_folder,
    read_layouts,
)

# Maps Hadoop S3A config keys to the equivalent PyArrow S3FileSystem arguments.
S3_CONF_MAPPING = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


def get_executor_storage(spark: SparkSession) -> FileSystemCache:
    """Return a file system cache for executors, with the session's S3 settings if it has any."""
    hadoop_conf = folders.get_hadoop_conf(spark)
    s3_options = {
        option: hadoop_conf.get(key) for key, option in S3_CONF_MAPPING.items()
    }
    return FileSystemCache(
        {option: value for option, value in s3_options.items() if value}
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files recursively on each evaluation. A missing folder yields no rows.

    Unlike Spark's file sources, this includes empty files and names starting with a dot or
    underscore. ``name`` is the relative path, and ``file_stamp`` changes when a file is rewritten.
    """
    root = folders.qualify_path(spark, folder)
    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(list_folder, storage=get_executor_storage(spark), folder=root),
        "name string, size_bytes long, micros long, file_stamp string",
    )
    return listing_df.select(
        "name",
        F.timestamp_micros("micros").alias("modified_at"),
        "size_bytes",
        F.concat(F.lit(f"{root}/"), "name").alias("file_uri"),
        "file_stamp",
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores; its small rows would otherwise share a task."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_uri"
    )


def for_each_file(df: DataFrame, action: Callable[..., None]) -> None:
    """Run a ``task_io`` action for each row, passing the row's columns as arguments."""
    apply_action = partial(
        for_each_row, storage=get_executor_storage(df.sparkSession), action=action
    )
    df.mapInArrow(apply_action, "file_uri string").write.format("noop").mode(
        "append"
    ).save()


def validate_parquet_schemas(files_df: DataFrame, expected: StructType) -> None:
    """Validate every Parquet ``file_uri`` against ``expected``, naming the file on a mismatch.

    Partition columns that appear in a file's path need not be stored in the file.
    Executors read all footers, then Spark reads one sample file per distinct schema.
    """
    spark = files_df.sparkSession
    schemas_df = files_df.select("file_uri").mapInArrow(
        partial(read_layouts, storage=get_executor_storage(spark)),
        "file_uri string, layout string",
    )
    for _, uri in schemas_df.groupBy("layout").agg(F.min("file_uri")).toLocalIterator():
        data_schema = StructType(
            [field for field in expected if f"/{field.name}=" not in uri]
        )
        require_fields(
            spark.read.parquet(folders.literal(uri)).schema, data_schema, uri
        )
