"""Read ZIP archive listings and member lines as DataFrames.

Each archive is a row with either inline ``zip_bytes`` or a ``file_uri``. Files are opened on the
executors as seekable streams, so they can be any size and the archive bytes are never shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from examlake.schemas import BINARY, INT, LONG, STRING, build_schema
from examlake.sources.files import repartition_files, get_executor_storage
from examlake.sources.task_io import inflate, list_intact

MEMBER_LIST_TYPE = ArrayType(
    build_schema(ordinal=INT, member_name=STRING, size_bytes=LONG)
)

# Members are decompressed in blocks, and consecutive blocks are grouped into splits for shuffling.
BLOCK_BYTES = 2 << 20
BLOCKS_PER_SPLIT = 16


def with_members(archives_df: DataFrame, to_open: Column | None = None) -> DataFrame:
    """Add a ``members`` column listing each ZIP's entries in archive order, including folders.

    The column is null for corrupt or non-ZIP content and for rows that do not match ``to_open``.
    """
    storage = get_executor_storage(archives_df.sparkSession)
    arrow_type = to_arrow_type(MEMBER_LIST_TYPE)
    list_members = partial(list_intact, storage=storage, block_bytes=BLOCK_BYTES)

    def list_members_batch(contents: pa.Array) -> pa.Array:
        return pa.array(map(list_members, contents), arrow_type)

    is_inline = "zip_bytes" in archives_df.columns
    content = F.col("zip_bytes" if is_inline else "file_uri")
    content = content if to_open is None else F.when(to_open, content)
    # Mark this expensive UDF nondeterministic so the optimizer does not re-evaluate it per filter.
    members = F.arrow_udf(list_members_batch, MEMBER_LIST_TYPE).asNondeterministic()(
        content
    )
    return (archives_df if is_inline else repartition_files(archives_df)).withColumn(
        "members", members
    )


def read_lines(
    archives_df: DataFrame,
    members: Column,
    tasks: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the selected members of valid archives as lines of raw bytes.

    ``members`` is an array of structs, each with the ``ordinal`` of an entry. The result contains
    the struct's fields, a zero-based ``line_no``, and ``line_bytes`` without the trailing LF or
    CRLF. An empty member yields one row with null ``line_no`` and ``line_bytes``.

    Compressed streams are not splittable, so each archive is decompressed by a single task. That
    task only emits blocks of lines. The blocks of a large member are then repartitioned across
    ``tasks`` partitions (chosen by Spark by default) before being exploded into rows.
    """
    is_inline = "zip_bytes" in archives_df.columns
    content_cols = (
        ("zip_bytes", F.lit(None).cast(STRING))
        if is_inline
        else ("file_uri", "file_stamp")
    )
    selected_df = archives_df.select(*content_cols, members).toDF(
        "content", "file_stamp", "members"
    )
    selected_df = selected_df.where(F.size("members") > 0)
    block_schema = build_schema(
        member=selected_df.schema["members"].dataType.elementType,
        block_no=LONG,
        first_line=LONG,
        lines=ArrayType(BINARY),
    )
    storage = get_executor_storage(archives_df.sparkSession)
    blocks_df = selected_df.mapInArrow(
        partial(inflate, storage=storage, block_bytes=block_bytes), block_schema
    )
    blocks_df = blocks_df.withColumn(
        "piece", F.floor(F.col("block_no") / BLOCKS_PER_SPLIT)
    )
    if tasks:
        blocks_df = blocks_df.repartition(tasks, "member", "piece")
    else:
        blocks_df = blocks_df.hint("rebalance", "member", "piece")
    lines = F.posexplode_outer("lines").alias("offset", "line_bytes")
    line_no = (F.col("first_line") + F.col("offset")).alias("line_no")
    return blocks_df.select("member", "first_line", lines).select(
        "member.*", line_no, "line_bytes"
    )
