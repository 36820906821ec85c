"""Track consumed uploads and the runs that loaded them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions import names
from examlake.lake import Lake
from examlake.operators.joins import skew_aware_lookup
from examlake.plans import triage
from examlake.plans.triage import UPLOAD_KEY
from examlake.records import RECORD_KINDS, PATIENTS, RecordKind
from examlake.schemas import DELIVERY_KEY, HOSPITAL_COLUMN
from examlake.sources import folders
from examlake.sources.uploads import move_uploads, sanitize_path

# A path can be re-uploaded with the same modification time, so the key includes the run number.
LEDGER_KEY = [*UPLOAD_KEY, "run_no"]


def get_last_committed_run(lake: Lake) -> int:
    """Return the number of the last committed run, or 0 if none. Runs are numbered from 1."""
    markers = folders.glob_paths(lake.spark, lake.ledger.path, "_finished/*")
    return max((int(marker.rpartition("/")[2]) for marker in markers), default=0)


def filter_committed_runs(lake: Lake, df: DataFrame) -> DataFrame:
    """Keep the rows whose ``run_no`` belongs to a committed run."""
    return df.filter(F.col("run_no") <= get_last_committed_run(lake))


def read_ledger(lake: Lake) -> DataFrame:
    """Read the uploads consumed by committed runs, including any that were later rolled back."""
    return filter_committed_runs(lake, lake.ledger.read())


def read_stage(lake: Lake) -> DataFrame:
    """Read the staged source lines of committed runs."""
    return filter_committed_runs(lake, lake.stage.read())


def get_consumed_files(lake: Lake) -> DataFrame:
    """Return one row per delivery version that was consumed and not rolled back."""
    active_uploads = read_ledger(lake).join(
        lake.taken_back.read(), LEDGER_KEY, "left_anti"
    )
    return active_uploads.select(*LEDGER_KEY, F.inline("files")).drop("is_current")


def get_current_files(lake: Lake) -> DataFrame:
    """Return the latest consumed file of each delivery, which is the version stored in the zones."""
    return triage.get_latest_files(get_consumed_files(lake))


def read_staged_lines(lake: Lake, files: DataFrame) -> DataFrame:
    """Read the staged lines of the given files, adding their load date as ``load_day``.

    ``files`` holds materialized rows from ``get_consumed_files``.
    """
    join_keys = [*LEDGER_KEY, "file_role"]
    lines = skew_aware_lookup(
        lake.stage.read(files.select("run_no")), files.select(*join_keys), join_keys
    )
    return lines.withColumn(
        "load_day", F.to_date(F.left("load_stamp", F.lit(10)), "yyyy_MM_dd")
    )


def entries(
    lake: Lake, accepted: DataFrame, line_counts: DataFrame, load_time: datetime
) -> DataFrame:
    """Build ledger rows for accepted uploads from the output of ``count_lines_by_outcome``."""
    file_struct = F.struct("file_role", *DELIVERY_KEY, "is_current")
    upload_stats = line_counts.groupBy(*UPLOAD_KEY).agg(
        F.max(
            F.when(F.col("file_role") == PATIENTS.role, F.col(HOSPITAL_COLUMN))
        ).alias(HOSPITAL_COLUMN),
        F.sort_array(F.collect_list(file_struct)).alias("files"),
        *(agg for kind in RECORD_KINDS for agg in _file_stats_aggs(kind)),
    )
    uploads = _with_processed_paths(lake, accepted, load_time)
    return uploads.join(upload_stats, UPLOAD_KEY).withColumn(
        "loaded_at", F.lit(load_time)
    )


def move_files(journal: DataFrame) -> None:
    """Move a run's uploads to the destinations recorded in its journal."""
    move_uploads(journal.select(F.inline("moves")))


def commit_run(lake: Lake, run_no: int, journal: DataFrame) -> None:
    """Commit a run to the ledger. Its zones must already be written and its files moved."""
    lake.ledger.partition(run_no).overwrite(journal)
    folders.create_folder(lake.spark, f"{lake.ledger.path}/_finished/{run_no}")


def _with_processed_paths(
    lake: Lake, accepted: DataFrame, load_time: datetime
) -> DataFrame:
    """Assign a processed path to each upload in the landing folder.

    Uploads from other folders are not moved and get a null path. On a path collision, within this
    run or with an earlier one, every upload after the first gets a numeric suffix. A multi-file
    upload uses its path as the folder for its files.
    """
    is_in_landing = lake.has_landed(F.col("parts")[0]["file_uri"])
    target_path = F.when(
        is_in_landing, names.processed_path(F.col("zip_path"), load_time)
    )
    base_path = F.regexp_replace("processed_path", r"\.[0-9]+\z", "").alias("wish")
    used_path_counts = (
        read_ledger(lake)
        .filter(F.col("loaded_at") == load_time)
        .groupBy(base_path)
        .count()
    )
    path_window = Window.partitionBy(F.coalesce("wish", "zip_path")).orderBy(
        "zip_path", "modified_at"
    )
    sequence_no = F.coalesce("count", F.lit(0)) + F.row_number().over(path_window)
    suffix = F.when(sequence_no > 1, F.concat(F.lit("."), sequence_no)).otherwise("")
    root = F.lit(f"{folders.qualify_path(lake.spark, lake.root)}/")

    def build_move(part: Column) -> Column:
        target_uri = F.concat(
            root, sanitize_path(F.concat_ws("/", "processed_path", part["name"]))
        )
        source_fields = (part[name].alias(name) for name in ("file_uri", "file_stamp"))
        return F.struct(*source_fields, target_uri.alias("kept_uri"))

    return (
        accepted.drop("files")
        .withColumn("wish", target_path)
        .join(used_path_counts, "wish", "left")
        .withColumn("processed_path", F.concat("wish", suffix))
        .withColumn("moves", F.when(is_in_landing, F.transform("parts", build_move)))
    )


def _file_stats_aggs(kind: RecordKind) -> list[Column]:
    columns = {
        f"{kind.noun}_delivery": F.col("delivery"),
        f"{kind.noun}_line_count": F.col("line_count"),
        f"{kind.noun}_rows": F.col("hot_rows") + F.col("rejected_rows"),
        f"hot_{kind.role}": F.col("hot_rows"),
    }
    matches_kind = F.col("file_role") == kind.role
    return [
        F.max(F.when(matches_kind, value)).alias(name)
        for name, value in columns.items()
    ]
