"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from examlake.llm import queries, simhash
from examlake.sources.scratch import materialize
from tests.llm.support import (
    assert_input_preserved,
    documents,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_components(fingerprints, max_distance):
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [root] if component_ids.setdefault(root, root) == root else []
        for node in queue:
            for other, bits in fingerprints.items():
                if (
                    other not in component_ids
                    and (bits ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    component_ids[other] = root
                    queue.append(other)
    return component_ids


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_snapshot_rows(corpus_dir)
    }
    component_ids = reference_components(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_limit", "links_per_block"),
    [
        (2, 1000, 10**6),
        (2, 2, 150),
        (0, 2, 10**6),
        (1, 2, 10**6),
        (3, 3, 10**6),
        (4, 3, 10**6),
    ],
)
def test_transitive_chains_and_oversized_buckets_match_brute_force(
    spark, distance, bucket_limit, links_per_block, monkeypatch
):
    monkeypatch.setattr(simhash, "LINKS_PER_BLOCK", links_per_block)
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for positions in [range(64), range(32), range(28, 40), [0, 31, 32, 62, 63]] * 3:
        values.append(rng.getrandbits(64))
        for _ in range(30):
            flipped_bits = rng.sample(positions, rng.randint(1, min(5, distance + 1)))
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    rng.shuffle(values)
    signed_rows = [
        (doc_id, 0, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(values)
    ]
    fingerprints = spark.createDataFrame(
        signed_rows, "doc_id long, text_hash long, fingerprint long"
    )
    result = simhash.group_fingerprints(fingerprints, distance, bucket_limit)
    expected = reference_components(dict(enumerate(values)), distance)
    assert_same_rows(result.select("doc_id", "component_id"), expected.items())


def test_keeps_one_row_per_group_with_ties_duplicates_and_null_ids(spark):
    text, other_text = prose(1, 8000), prose(2)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (2, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "alone"), (7, None), (8, " ")])
    )
    result = simhash.drop_near_duplicates(docs)
    expected = [(2, text + " more"), (2, other_text), (None, "alone"), (7, None)]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_input_preserved(result, docs)


def test_variants_are_not_broadcast_even_for_small_buckets(spark):
    buckets = spark.range(50).selectExpr(
        "0 AS segment", "id AS value", "array(id) AS members"
    )
    candidate_pairs = simhash._find_candidate_bucket_pairs(
        materialize(buckets), np.array_split(np.arange(64), 2)
    )
    assert candidate_pairs.collect()
    assert (
        "Broadcast"
        not in candidate_pairs._jdf.queryExecution().executedPlan().toString()
    )


def test_component_labeling_does_not_broadcast_fingerprints(spark):
    fingerprints = spark.range(50).selectExpr(
        "id AS doc_id", "0L AS text_hash", "id AS fingerprint"
    )
    groups = simhash.group_fingerprints(materialize(fingerprints))
    assert [row.component_id for row in groups.collect()] == [0] * 50
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
