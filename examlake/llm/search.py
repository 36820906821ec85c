"""Exact top-k inner-product search using score-at-a-time evaluation (Anh and Moffat, 2006).

Each dimension has a posting list, split into segments of vectors with the same quantized impact.
Segments are processed in descending impact order. By the Cauchy-Schwarz inequality, a vector's
remaining score is bounded by the query norm times the norm of its residual (unprocessed part).
A query terminates early once this bound prunes all but a few candidates, which are then rescored
exactly. Candidates and queries are cogrouped in blocks of bounded size, and nothing is broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from examlake.operators.columns import column

BLOCK_ROWS = 8192

# The number of impact levels on either side of zero.
LEVELS = 32

# Number of queries evaluated together, which bounds the memory used by score accumulators.
QUERY_BATCH_SIZE = 128

# A query terminates once at most this fraction of a block, or 4 * k candidates, is left to rescore.
RESCORE_FRACTION = 1 / 64

# Inner products of vectors below this squared norm cannot overflow 64 bits.
MAX_SQUARED_NORM = 2.0**62

_BLOCK_PAIR_KEY = ("query_block", "index_block")
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm that could
    overflow 64-bit scores. Deduplicates by id, keeping the lexicographically largest vector.
    """
    scaled = F.transform(column(vector_col), lambda x: x.cast("double") * scale)
    scaled_df = df.select(
        column(id_col).cast("long").alias("vec_id"), scaled.alias("scaled")
    )
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(
        F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM)
    )
    quantized = F.transform("scaled", lambda x: F.floor(x))
    return valid_df.groupBy("vec_id").agg(F.max(quantized).alias("vector"))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize_vectors``, and are read twice. Ranks start at 1, and ties
    are broken by the smaller id. A query never matches its own id. Short or empty vectors are
    zero-padded. If there are fewer than ``k`` candidates, all are returned. If either input is
    empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, index_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_pair(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(query_table, index_table, k), _MATCH_SCHEMA
        )

    query_groups, index_groups = (
        df.select(
            "vec_id",
            "vector",
            query_key.alias("query_block"),
            index_key.alias("index_block"),
        )
        .repartition(
            min(query_blocks * index_blocks, 4 * index_blocks), *_BLOCK_PAIR_KEY
        )
        .groupBy(*_BLOCK_PAIR_KEY)
        for df, query_key, index_key in (
            (queries, hash_to_block(query_blocks), explode_blocks(index_blocks)),
            (candidates, explode_blocks(query_blocks), hash_to_block(index_blocks)),
        )
    )
    matches = query_groups.cogroup(index_groups).applyInArrow(
        search_pair, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


class _ImpactTier(NamedTuple):
    """Segments of (impact, dimension, rows), and each vector's residual norm after them."""

    segments: list[tuple[float, int, np.ndarray]]
    rest: np.ndarray


class ImpactIndex:
    """Impact-ordered index of one candidate block. ``postings_read`` tracks total search cost."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._tiers = list(_tiers(vectors))
        self.postings_read = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` matches as rows of (query id, candidate id, exact score)."""
        partial_scores = np.where(self._ids[:, None] == ids, -np.inf, 0.0)
        rescore_limit = max(4 * k, RESCORE_FRACTION * len(self._ids))
        for tier in self._tiers:
            weights = np.ascontiguousarray(queries.T, np.float64)
            for impact, dimension, rows in tier.segments:
                partial_scores[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(ids)
            scores = np.ascontiguousarray(partial_scores.T)
            upper_bound = scores + np.outer(np.linalg.norm(weights, axis=0), tier.rest)
            viable = (upper_bound >= self._assured(scores, queries, k)[:, None]) & (
                scores > -np.inf
            )
            done = (viable.sum(axis=1) <= rescore_limit) | (tier is self._tiers[-1])
            for index in np.flatnonzero(done):
                yield self._rescore(
                    ids[index], queries[index], np.flatnonzero(viable[index]), k
                )
            if done.all():
                return
            ids, queries = ids[~done], queries[~done]
            partial_scores = partial_scores.compress(~done, axis=1)

    def _assured(
        self, partial_scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the lowest exact score in its current top k."""
        if len(self._ids) <= k:
            return np.full(len(queries), -np.inf)
        top_k_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        return np.einsum("qkd,qd->qk", self._vectors[top_k_rows], queries).min(axis=1)

    def _rescore(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        ids = self._ids[rows]
        scores = self._vectors[rows] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return np.column_stack(
            [np.full(len(top_k), query_id), ids[top_k], scores[top_k]]
        )


def _tiers(vectors: np.ndarray) -> Iterator[_ImpactTier]:
    """Yield segments by descending impact, in tiers that each halve the mean residual norm."""
    step = max(1, math.ceil(np.abs(vectors).max(initial=0) / LEVELS))
    levels = np.rint(vectors.T / step).astype(np.int8)
    residuals = vectors.astype(np.float64)
    norms = np.linalg.norm(residuals, axis=1)
    # Far larger than any floating-point summation error, so rounding never invalidates a bound.
    margin = 1e-9 * norms.max()
    segments, target_norm = [], norms.mean() / 2
    for level in range(LEVELS, 0, -1):
        for signed_level in (level, -level):
            level_mask = levels == signed_level
            for dimension in np.flatnonzero(level_mask.any(axis=1)):
                rows = np.flatnonzero(level_mask[dimension])
                segments.append((float(signed_level * step), dimension, rows))
                residuals[rows, dimension] -= signed_level * step
        norms = np.linalg.norm(residuals, axis=1)
        if level == 1 or norms.mean() < target_norm:
            yield _ImpactTier(segments, norms + margin)
            segments, target_norm = [], norms.mean() / 2


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    width = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, candidates)
    )
    index = ImpactIndex(
        candidates["vec_id"].to_numpy(), _to_matrix(candidates["vector"], width)
    )
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        matches = index.search(
            batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], width), k
        )
        yield pa.record_batch(
            list(np.concatenate(list(matches)).T), schema=_MATCH_SCHEMA
        )
