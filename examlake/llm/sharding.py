"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998) using only DataFrame functions.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's
weight, and the key goes to the shard with the lowest score. A score depends only on its key and
shard, so adding a shard moves records only into it, and removing one moves only its records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from examlake.llm.corpus import unique_column_name
from examlake.operators.columns import column

# Total number of hash buckets used to assign slots, with a minimum of one per shard. This bounds
# the size of the broadcast offsets table and spreads a skewed shard across many tasks.
RANGES = 1 << 15


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard id for ``key``. Null is a valid key, and zero-weight shards get no keys."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    shards = [
        F.struct(F.lit(shard).alias("shard"), F.lit(float(weight)).alias("weight"))
        for shard, weight in weights.items()
        if weight
    ]

    def score_shard(key_hash: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard["shard"]), 12)
        score = -F.ln((hash_bits + 0.5) / 2.0**52) / shard["weight"]
        return F.struct(score.alias("wait"), shard["shard"].alias("shard"))

    key_hashes = F.array_repeat(F.xxhash64(F.lit(seed), key), len(shards))
    return F.array_min(F.zip_with(key_hashes, F.array(*shards), score_shard))["shard"]


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[int, float],
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based index within that shard.

    Rows with equal keys, including nulls, go to the same shard. Slots follow a seeded pseudorandom
    ordering of the keys and ``tie_breakers``; rows that tie on both get adjacent slots in arbitrary
    order. Existing ``shard`` and ``slot`` columns are replaced, and all other columns pass through
    regardless of type. Empty input produces empty output. The input is read twice, so it must be
    deterministic.
    """
    bucket_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "offset")
    order_col = unique_column_name(df, "order")
    num_buckets = max(1, RANGES // len(weights or [0]))
    bucketed_df = df.withColumns(
        {
            order_col: F.struct(*map(column, [*keys, *tie_breakers])),
            "shard": rendezvous_shard(F.struct(*map(column, keys)), weights, seed),
        }
    ).withColumn(
        bucket_col, F.pmod(F.xxhash64(order_col, F.lit(seed)), F.lit(num_buckets))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets_df = (
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, (running_count - F.col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(order_col)
    )
    passthrough = [
        column(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return bucketed_df.join(F.broadcast(offsets_df), ["shard", bucket_col]).select(
        *passthrough, "shard", (F.col(offset_col) + row_number - 1).alias("slot")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard with files sorted by slot."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
