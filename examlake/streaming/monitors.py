"""Running totals updated incrementally from events and exams, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.dates import parse_rfc3339_timestamp, utc_date, utc_hour
from examlake.functions.names import top_folder
from examlake.functions.text import matches_fully
from examlake.lake import Lake
from examlake.operators.quality import passes_all_rules
from examlake.plans.curate import get_hot_rows
from examlake.records import EXAMS
from examlake.reports.epidemiology import get_virus_tests
from examlake.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    HOSPITAL_COLUMN,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from examlake.sources.tables import Table
from examlake.streaming.common import add_to_totals, deduplicate_stream, start

ALERT_THRESHOLD_ONE_IN = 10
WINDOW_DAYS = 7


def hourly_arrivals(lake: Lake) -> Table:
    """Return the table of object counts and total bytes per folder and creation hour."""
    schema = build_schema(
        hour_start=TIMESTAMP,
        folder=STRING,
        event_count=LONG,
        total_bytes=LONG,
        batch_id=LONG,
        day=STRING,
    )
    return lake.table("monitors/hourly_arrivals", schema, "day")


def reject_rates(lake: Lake) -> Table:
    """Return the table of exam reject rates per hospital and load date."""
    schema = build_schema(
        id_entidade=STRING,
        data_carga=DATE,
        exam_rows=LONG,
        rejected_rows=LONG,
        reject_rate=DOUBLE,
        alert=BOOLEAN,
        batch_id=LONG,
    )
    return lake.table("monitors/reject_rates", schema, HOSPITAL_COLUMN)


def rolling_positivity(lake: Lake) -> Table:
    """Return the table of trailing seven-day virus test positivity rates per hospital and day."""
    schema = build_schema(
        id_entidade=STRING,
        window_end=DATE,
        tests=LONG,
        positives=LONG,
        positivity=DOUBLE,
        batch_id=LONG,
    )
    return lake.table("monitors/rolling_positivity", schema, HOSPITAL_COLUMN)


def watch_arrivals(
    lake: Lake, arrivals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``hourly_arrivals``. Retries are deduplicated; invalid timestamps get a null hour."""
    created_at = parse_rfc3339_timestamp(F.col("time_created"))
    raw_size = F.col("object_size")
    size_bytes = F.when(
        matches_fully(raw_size, "[0-9]{1,15}"), raw_size.try_cast("bigint")
    ).otherwise(0)

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        increments = new_events.groupBy(
            F.coalesce(utc_date(created_at).cast("string"), F.lit("")).alias("day"),
            utc_hour(created_at).alias("hour_start"),
            top_folder(F.col("object_name")).alias("folder"),
        ).agg(F.count("*").alias("event_count"), F.sum(size_bytes).alias("total_bytes"))
        add_to_totals(
            hourly_arrivals(lake), increments, batch_id, ["day", "hour_start", "folder"]
        )

    event_keys = arrivals.select(
        "event_id", "object_name", "object_size", "time_created"
    )
    return start(
        deduplicate_stream(event_keys),
        process_batch,
        lake.progress("hourly_arrivals"),
        every,
    )


def watch_rejects(
    lake: Lake, raw_exams: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``reject_rates``, setting ``alert`` where more than 10% of rows are rejected."""
    total = F.col("exam_rows")
    rejected = F.col("rejected_rows")
    derived_columns = {
        "reject_rate": rejected / total,
        "alert": rejected * ALERT_THRESHOLD_ONE_IN > total,
    }
    keys = [HOSPITAL_COLUMN, "data_carga"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy(*keys).agg(
            F.count("*").alias("exam_rows"),
            F.count_if(~passes_all_rules(EXAMS.rules())).alias("rejected_rows"),
        )
        add_to_totals(reject_rates(lake), increments, batch_id, keys, derived_columns)

    return start(raw_exams, process_batch, lake.progress("reject_rates"), every)


def watch_positivity(
    lake: Lake, raw_exams: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``rolling_positivity`` current. A late test corrects the seven windows it falls in."""
    window_ends = F.sequence("dt_coleta", F.date_add("dt_coleta", WINDOW_DAYS - 1))
    derived_columns = {"positivity": F.col("positives") / F.col("tests")}
    keys = [HOSPITAL_COLUMN, "window_end"]

    def process_batch(new_tests: DataFrame, batch_id: int) -> None:
        increments = (
            new_tests.withColumn("window_end", F.explode(window_ends))
            .groupBy(*keys)
            .agg(F.count("*").alias("tests"), F.count_if("positive").alias("positives"))
        )
        add_to_totals(
            rolling_positivity(lake), increments, batch_id, keys, derived_columns
        )

    tests = deduplicate_stream(get_virus_tests(get_hot_rows(raw_exams, EXAMS)))
    return start(tests, process_batch, lake.progress("rolling_positivity"), every)
