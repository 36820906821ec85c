"""Backfill a stream from historical data, one period at a time in the original arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.sources.scratch import new_scratch_path
from examlake.streaming.common import read_stream


def split_into_periods(
    df: DataFrame, time_column: str, num_periods: int = 2
) -> list[DataFrame]:
    """Split rows into ``num_periods`` equal-width ranges of a date, time or sequence column."""
    micros = F.unix_micros(F.col(time_column).cast("timestamp"))
    earliest, latest = df.agg(F.min(micros), F.max(micros)).first()
    if earliest is None:
        return [df] + [df.limit(0)] * (num_periods - 1)
    period = F.coalesce(
        F.floor((micros - earliest) / ((latest - earliest) // num_periods + 1)),
        F.lit(0),
    )
    return [df.filter(period == index) for index in range(num_periods)]


def replay(
    job: Callable[..., StreamingQuery], time_column: str, *tables: DataFrame
) -> None:
    """Replay tables as the input streams of a job, one period at a time.

    The job runs to completion for each period and is restarted for the next, so it has to resume
    from its checkpoint alone.
    """
    spark = tables[0].sparkSession
    source_paths = [new_scratch_path(spark, "feed") for _ in tables]
    for period_dfs in zip(
        *(split_into_periods(table, time_column) for table in tables)
    ):
        for path, df in zip(source_paths, period_dfs):
            df.write.mode("append").parquet(path)
        streams = (
            read_stream(spark, path, table.schema)
            for path, table in zip(source_paths, tables)
        )
        job(*streams).awaitTermination()
