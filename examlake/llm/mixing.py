"""Source mixing to target weights, where a document may belong to several sources.

Document sizes are aggregated by pattern (a document's set of sources), and a min-cost flow decides
how many words each pattern contributes to each source. A pattern's documents are then ordered on a
ring by a seeded hash (``draw``), and its sources are assigned consecutive intervals (``stretches``)
of that ring, wrapping around once per epoch. Only the interval boundaries are computed, so applying
a mix neither sorts nor shuffles the texts.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

from examlake.llm.batches import to_record_batch
from examlake.llm.corpus import key_columns, unique_column_name
from examlake.llm.quotas import solve_min_cost_flow, allocate_budget
from examlake.operators.columns import column
from examlake.schemas import LONG, STRING, build_schema
from examlake.sources.scratch import materialize

Weights = Mapping[str | None, float]

# Maximum number of (pattern, source) pairs across all distinct patterns. This bounds the size of
# the flow network, which is solved in memory, and of every broadcast table.
MAX_MEMBERSHIPS = 200_000

MAX_EPOCHS = 3

# Sampling hashes have 62 bits. The top 12 bits split the ring into 4,096 buckets (``sector``).
_SECTOR_SHIFT = 50

_RING_INTERVAL_TYPE = build_schema(source=STRING, laps=LONG, threshold=LONG)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has ``source``, ``source_size``, ``target`` and ``routed``.

    ``routed`` is below the rounded target only when sources compete for the same documents.
    """

    sources: DataFrame
    _docs: DataFrame
    _place: Column
    _sized: DataFrame
    _stretches: DataFrame

    def decisions(self) -> DataFrame:
        """Return each row's ``doc_id``, ``sources``, ``size``, ``copies`` and source per copy."""
        joined_df = self._sized.join(self._stretches, "pattern", "left")
        sampled_sources = _sample_sources(F.col("draw"), F.col("stretches"))
        return joined_df.withColumn("drawn_for", sampled_sources).select(
            "doc_id",
            F.from_json("pattern", ArrayType(STRING)).alias("sources"),
            "size",
            F.size("drawn_for").alias("copies"),
            "drawn_for",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, once per time it is sampled."""
        position_col, plan_col, copy_col = (
            unique_column_name(self._docs, name) for name in ("place", "plan", "copy")
        )
        joined_df = self._docs.withColumn(position_col, self._place).join(
            self._stretches.select(F.struct("*").alias(plan_col)),
            F.col(position_col)["pattern"] == F.col(plan_col)["pattern"],
        )
        sampled_sources = _sample_sources(
            F.col(position_col)["draw"], F.col(plan_col)["stretches"]
        )
        return joined_df.withColumn(copy_col, F.explode(sampled_sources)).drop(
            position_col, plan_col, copy_col
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size, measured in words by default.

    ``source_col`` holds one source or an array of sources. ``weights`` may be a callable that
    receives the distinct sources, sorted by code point with null last; a source with no weight is
    not sampled. Documents are never truncated or sampled more than ``max_epochs`` times. Each
    interval boundary is within half a document of its target, and sampling is deterministic for a
    given seed.

    Null is a valid source, and a null array is treated as the null source; a row with an empty
    array is never sampled. A null text or size counts as 0. Rows with the same id and text are all
    counted and are sampled identically. Other columns pass through; empty input produces empty
    output. Raises ``ValueError`` if the distinct patterns have more than ``MAX_MEMBERSHIPS``
    members in total.
    """
    spark = docs.sparkSession
    doc_id, text_hash = key_columns(id_col, text_col)
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text_hash), 2)
    ring_position = F.struct(
        _source_pattern(docs, source_col).alias("pattern"), sample_hash.alias("draw")
    )
    size = (
        word_count(column(text_col))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    projected_df = docs.select(doc_id, size.alias("size"), ring_position.alias("place"))
    doc_sizes_df = materialize(projected_df.select("doc_id", "size", "place.*"))

    pattern_sizes = _pattern_sizes(doc_sizes_df)
    pattern_sources = {pattern: tuple(json.loads(pattern)) for pattern in pattern_sizes}
    source_sizes: dict[str | None, int] = {}
    for pattern, pattern_size in pattern_sizes.items():
        for source in pattern_sources[pattern]:
            source_sizes[source] = source_sizes.get(source, 0) + pattern_size
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    budget = budget_share * sum(pattern_sizes.values())
    targets = allocate_budget(source_sizes, weights, budget, max_epochs)
    flow_solution = solve_min_cost_flow(
        {
            pattern_sources[pattern]: pattern_size
            for pattern, pattern_size in pattern_sizes.items()
        },
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    routed_sizes = dict.fromkeys(targets, 0)
    for allocations in flow_solution.values():
        for source, allocated_size in allocations.items():
            routed_sizes[source] += allocated_size
    sources_df = _create_broadcast_df(
        spark,
        [
            (source, source_sizes[source], targets[source], routed_sizes[source])
            for source in targets
        ],
        StructType.fromDDL(
            "source string, source_size long, target double, routed long"
        ),
    )
    flows = {
        pattern: flow_solution[pattern_sources[pattern]] for pattern in pattern_sizes
    }
    return MixPlan(
        sources_df,
        docs,
        ring_position,
        doc_sizes_df,
        _stretches(doc_sizes_df, pattern_sizes, flows),
    )


def _source_pattern(docs: DataFrame, source_col: str) -> Column:
    """Return a document's sorted distinct sources as a JSON string."""
    sources = column(source_col)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = F.array(sources)
    source_names = F.coalesce(
        sources.cast(ArrayType(STRING)), F.array(F.lit(None).cast(STRING))
    )
    return F.to_json(F.sort_array(F.array_distinct(source_names)))


def _pattern_sizes(doc_sizes_df: DataFrame) -> dict[str, int]:
    patterns_df = doc_sizes_df.groupBy("pattern").agg(F.sum("size").alias("size"))
    memberships = patterns_df.agg(F.sum(F.json_array_length("pattern"))).first()[0] or 0
    if memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"the patterns have {memberships} members; merge small sources first"
        )
    return dict(sorted(zip(*patterns_df.toArrow().to_pydict().values())))


def _create_broadcast_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    table = pa.Table.from_batches([to_record_batch(rows, schema)])
    return F.broadcast(spark.createDataFrame(table, schema))


def _stretches(
    doc_sizes_df: DataFrame,
    pattern_sizes: Mapping[str, int],
    flows: Mapping[str, Mapping[str | None, int]],
) -> DataFrame:
    """Compute each source's interval end: ``laps`` full epochs plus hashes below ``threshold``."""
    interval_ends = {
        pattern: [
            divmod(end, pattern_sizes[pattern])
            for end in accumulate(allocations.values())
        ]
        for pattern, allocations in flows.items()
    }
    boundaries = {
        (pattern, offset)
        for pattern in interval_ends
        for _, offset in interval_ends[pattern]
        if offset
    }
    thresholds = _compute_thresholds(doc_sizes_df, sorted(boundaries))
    rows = []
    for pattern, allocations in flows.items():
        intervals = [
            (source, full_epochs, thresholds.get((pattern, offset), 0))
            for source, (full_epochs, offset) in zip(
                allocations, interval_ends[pattern]
            )
        ]
        rows.append((pattern, intervals))
    schema = build_schema(pattern=STRING, stretches=ArrayType(_RING_INTERVAL_TYPE))
    return _create_broadcast_df(doc_sizes_df.sparkSession, rows, schema)


def _compute_thresholds(
    doc_sizes_df: DataFrame, boundaries: list[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, offset) to a hash threshold selecting the documents centered before it.

    Cumulative bucket sizes locate the offset, so only that bucket's documents are sorted.
    """
    boundaries_df = _create_broadcast_df(
        doc_sizes_df.sparkSession, boundaries, build_schema(pattern=STRING, mark=LONG)
    )
    bucketed_df = doc_sizes_df.withColumn("sector", F.shiftright("draw", _SECTOR_SHIFT))
    bucket_sizes_df = bucketed_df.groupBy("pattern", "sector").agg(
        F.sum("size").alias("size")
    )
    bucket_start = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("sector")
    ) - F.col("size")
    boundary_buckets_df = (
        bucket_sizes_df.withColumn("start", bucket_start)
        .join(boundaries_df, "pattern")
        .withColumn("rest", F.col("mark") - F.col("start"))
        .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))
        .select("pattern", "sector", "mark", "rest")
    )
    bucket_window = Window.partitionBy("pattern", "sector", "mark").orderBy("draw")
    first_excluded_hash = F.min(F.when(F.col("centre") >= F.col("rest"), F.col("draw")))
    thresholds_df = (
        bucketed_df.join(F.broadcast(boundary_buckets_df), ["pattern", "sector"])
        .groupBy(*boundary_buckets_df.columns, "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("centre", F.sum("size").over(bucket_window) - F.col("size") / 2)
        .groupBy("pattern", "sector", "mark")
        .agg(
            F.coalesce(
                first_excluded_hash, F.shiftleft(F.col("sector") + 1, _SECTOR_SHIFT)
            ).alias("draw")
        )
    )
    return {
        (row["pattern"], row["mark"]): row["draw"]
        for row in thresholds_df.toArrow().to_pylist()
    }


def _sample_sources(sample_hash: Column, stretches: Column) -> Column:
    """Return each copy's source, with one copy per time an interval covers the row's midpoint."""

    def append_copies(acc: Column, interval: Column) -> Column:
        cumulative_copies = interval["laps"].cast("int") + (
            sample_hash < interval["threshold"]
        ).cast("int")
        return F.concat(
            acc, F.array_repeat(interval["source"], cumulative_copies - F.size(acc))
        )

    empty_array = F.array().cast(ArrayType(STRING))
    return F.coalesce(F.aggregate(stretches, empty_array, append_copies), empty_array)
