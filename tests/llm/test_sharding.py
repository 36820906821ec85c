"""Tests for rendezvous sharding: weighted distribution, rebalancing and slot assignment."""

import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from examlake.llm import queries, sharding
from examlake.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import (
    assert_input_preserved,
    documents,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_shards_by_key_without_python_udfs(spark, corpus_dir, capsys):
    result = queries.shard_assignments(spark, corpus_dir)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_snapshot_rows(corpus_dir)
    }
    expected = [
        (key, len(text) + 16, zlib.crc32(text), "key") for key, text in texts.items()
    ]
    assert_same_rows(result.select("doc_id", "size", "text_crc32", "law"), expected)
    records = collect_records(result)
    assert_contiguous_slots(records)
    assert all(
        0 <= row["shard"] < 40 and row["grown_shard"] in (row["shard"], 40)
        for row in records
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_distribution_matches_weights_and_rebalancing_is_minimal(spark):
    weights = {0: 1, 1: 2, 2: 5, 3: 0}
    variants = [weights, weights | {9: 2}, {0: 1, 2: 5}]
    shard_cols = (rendezvous_shard(F.col("id"), variant) for variant in variants)
    rows = spark.range(40_000).select(*shard_cols).collect()
    shares = {
        shard: n / len(rows) for shard, n in Counter(row[0] for row in rows).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8}, abs=0.01)
    moved_counts = Counter(
        after_add for before, after_add, _ in rows if after_add != before
    )
    assert moved_counts == pytest.approx({9: len(rows) / 5}, rel=0.05)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_handles_nulls_duplicates_and_conflicting_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES", 12)
    rows = [(n % 7 or None, f"text {n % 20}") for n in range(200)] + [(9, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    docs_with_slot = docs.withColumn("SLOT", F.lit("replaced"))
    result = assign_shards(docs_with_slot, ["doc_id"], equal_weights(3), ["text"])
    assert_input_preserved(result.drop("shard", "slot"), docs)
    assert_contiguous_slots(records := result.collect())
    assert len(records) == len(rows)
    assert len({(row.doc_id, row.shard) for row in records}) == 8

    write_shards(result, str(tmp_path / "shards"), rows_per_file=20)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows)
    assert all(slots == sorted(slots) and len(slots) <= 20 for slots in slots_per_file)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)
