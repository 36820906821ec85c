"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark the size statistics it uses to choose broadcast joins.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from examlake.sources import folders


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Workspace:
    """A temporary folder for one job's intermediate tables.

    As a context manager, it deletes only its own folder on exit. The folder is created under the
    checkpoint folder or, if given, under ``inside`` with a hidden name that readers ignore.
    """

    def __init__(self, spark: SparkSession, inside: str | None = None) -> None:
        self._spark = spark
        self.folder = (
            f"{inside}/_work-{uuid.uuid4().hex}"
            if inside
            else new_scratch_path(spark, "work")
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(folders.literal(path))

    def remove_at_exit(self) -> None:
        """Register the folder, if it already exists, for deletion when the application exits."""
        fs, hadoop_path = folders.locate(self._spark, self.folder)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = folders.locate(self._spark, self.folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame until the application exits, so lazy results can read it later."""
    workspace = Workspace(rows.sparkSession)
    materialized_df = workspace.keep(rows)
    workspace.remove_at_exit()
    return materialized_df
