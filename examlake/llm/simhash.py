"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion variants.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard.
An equi-join on these variants generates candidates, which are then verified against the full
fingerprints. Fingerprints are deduplicated first, so these steps only process distinct values.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from examlake.llm.batches import split_batches_by_size
from examlake.llm.corpus import (
    DOCUMENT_KEY,
    select_documents_by_key,
    salted_lookup_join,
    select_texts,
)
from examlake.operators.components import connected_components
from examlake.sources.scratch import Workspace, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Maximum size of a bucket (fingerprints sharing a segment value) for pairwise comparison.
MAX_BUCKET_SIZE = 64

# Maximum number of edges that a task merges in memory at once.
LINKS_PER_BLOCK = 1 << 20

_SEGMENT_KEY = ["segment", "value"]
_VOTE_CHUNK_SIZE = np.iinfo(np.uint16).max


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64 bits as a signed long),
    ``component_id`` (the group's smallest id), ``kept`` (true for the document with that id), and
    ``text_hash``. See ``fingerprint`` for how null, empty and short texts are handled.

    Null ids sort last, so a component id is null only if all ids in the group are null. Ties on
    id are broken by the smaller ``text_hash``. Rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored; empty input gives empty output.
    """
    fingerprints = select_texts(docs, id_col, text_col).mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full row with the smallest id from each ``find_near_duplicates`` group."""
    groups = find_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    return select_documents_by_key(docs, groups.filter("kept"), id_col, text_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words
    hashes to zero, which is matched like any other fingerprint.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_CHUNK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group precomputed fingerprints, returning the same output as ``find_near_duplicates``.

    The input is a materialized table of ``doc_id``, ``text_hash`` and ``fingerprint``.
    ``max_bucket_size`` only affects how edges are found, never the resulting groups.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4 bits")
    doc_sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    with Workspace(fingerprints.sparkSession) as work:
        distinct = work.keep(
            fingerprints.groupBy("fingerprint").agg(F.min(doc_sort_key).alias("first"))
        )
        edges = work.keep(
            _find_similar_pairs(distinct, max_distance, max_bucket_size, work)
        )
        roots = connected_components(_premerge_components(edges)).withColumnRenamed(
            "node", "fingerprint"
        )
        groups = materialize(
            distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
    canonical_docs = groups.groupBy("root").agg(F.min("first").alias("leader"))
    canonical_lookup = salted_lookup_join(
        groups.drop("first"), canonical_docs, ["root"], ["fingerprint"]
    ).drop("root")
    return salted_lookup_join(
        fingerprints, canonical_lookup, ["fingerprint"], DOCUMENT_KEY
    ).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == doc_sort_key).alias("kept"),
        "text_hash",
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int, work: Workspace
) -> DataFrame:
    """Return enough similar pairs to connect all fingerprints within ``max_distance`` bits."""
    segments = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    members = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias(*_SEGMENT_KEY)
    )
    bucket_pairs = work.keep(
        _find_candidate_bucket_pairs(
            work.keep(_buckets(members, max_bucket_size)), segments
        )
    )
    is_oversized = F.greatest(F.size("these"), F.size("those")) > max_bucket_size

    def is_within_distance(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("one"))).between(1, max_distance)

    verified_pairs = (
        bucket_pairs.filter(~is_oversized)
        .select(F.explode("these").alias("one"), "those")
        .select("one", F.explode(F.filter("those", is_within_distance)).alias("other"))
    )
    skewed_keys = bucket_pairs.filter(is_oversized).select(
        "segment", F.explode("values").alias("value")
    )
    if skewed_keys.isEmpty():
        return verified_pairs
    skewed_members = salted_lookup_join(
        members, skewed_keys.distinct(), _SEGMENT_KEY, ["fingerprint"]
    )
    return verified_pairs.union(
        _find_pairs_by_midpoint(
            skewed_members.select("fingerprint").distinct(), max_distance
        )
    )


def _buckets(members: DataFrame, max_size: int) -> DataFrame:
    """Collect fingerprints per segment value, capped at ``max_size + 1`` to flag oversized buckets."""
    row_number = F.row_number().over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("fingerprint")
    )
    capped = members.withColumn("place", row_number).filter(
        F.col("place") <= max_size + 1
    )
    return capped.groupBy(*_SEGMENT_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )


def _find_candidate_bucket_pairs(
    buckets: DataFrame, segments: list[np.ndarray]
) -> DataFrame:
    """Return bucket pairs whose segment ``values`` differ in at most one bit, with their members.

    A variant matches only two values (wildcard bit unset or set), so the join key is unique on
    both sides. The sort-merge join hint is required: Spark estimates the size of the variants from
    the much smaller materialized buckets and would otherwise choose a broadcast join.
    """
    wildcards = F.array(*(F.lit(bits.tolist()) for bits in segments))[F.col("segment")]
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants = buckets.select("*", F.explode(wildcards).alias("wildcard")).withColumn(
        "variant", F.col("value").bitwiseOR(wildcard_mask)
    )
    is_bit_set = F.col("variant") == F.col("value")
    with_bit_set = variants.filter(is_bit_set).select(
        "variant", "wildcard", F.col("members").alias("those")
    )
    neighbours = variants.filter(~is_bit_set).join(
        with_bit_set.hint("merge"), ["variant", "wildcard"]
    )
    multi_member_buckets = buckets.filter(F.size("members") > 1)
    return (
        neighbours.select("segment", F.array("value", "variant"), "members", "those")
        .union(
            multi_member_buckets.select(
                "segment", F.array("value"), "members", "members"
            )
        )
        .toDF("segment", "values", "these", "those")
    )


def _find_pairs_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect similar fingerprints in oversized buckets exactly, at a cost linear in bucket size.

    Two similar fingerprints reach a common midpoint by each flipping half of the differing bits.
    Every fingerprint that reaches a midpoint is within ``max_distance`` of a hub that reaches it
    in at most ``max_distance // 2`` flips. Linking each to that hub connects them without
    enumerating all pairs.
    """
    flip_masks = [
        _bit_mask(bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_flips)
    ]
    midpoints = fingerprints.select(
        "fingerprint", F.explode(F.lit(np.array(flip_masks))).alias("flip")
    ).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"),
        (F.bit_count("flip") <= max_distance // 2).alias("is_near"),
    )
    hub = F.min(F.when(F.col("is_near"), F.col("fingerprint"))).over(
        Window.partitionBy("midpoint")
    )
    edges = midpoints.select("fingerprint", hub.alias("hub"))
    return edges.filter(F.col("hub") != F.col("fingerprint"))


def _bit_mask(bits: tuple[int, ...] | np.ndarray) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _premerge_components(edges: DataFrame) -> DataFrame:
    """Merge edges within each partition so that connected components needs fewer iterations."""
    num_blocks = max(1, math.ceil(edges.count() / LINKS_PER_BLOCK))
    return edges.coalesce(num_blocks).mapInArrow(
        _merge_edge_blocks, "node long, root long"
    )


def _merge_edge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: list[np.ndarray] = []
    for batch in batches:
        block.append(np.column_stack([col.to_numpy() for col in batch.columns]))
        if sum(map(len, block)) >= LINKS_PER_BLOCK:
            yield _to_star_edges(np.concatenate(block))
            block = []
    if block:
        yield _to_star_edges(np.concatenate(block))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node in a block of edges to the smallest node in its component within the block."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
