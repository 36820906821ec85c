"""Tests for Grace hash deduplication."""

import pytest

from examlake.llm import exact_dedup, queries, sql
from examlake.llm.exact_dedup import (
    ContentHashTable,
    DedupRecord,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    assert_input_preserved,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_duplicate_groups_match_sql(spark, corpus_dir):
    expected = run_sql(sql.EXACT_DUPLICATE_GROUPS, corpus_dir)
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_overflowing_buckets_are_repartitioned(spark, monkeypatch):
    spills = []
    original_keep = exact_dedup.Workspace.keep
    monkeypatch.setattr(
        exact_dedup.Workspace,
        "keep",
        lambda *args: spills.append(args) or original_keep(*args),
    )
    monkeypatch.setattr(exact_dedup, "PLANNED_LOAD", 3)
    rows = [(doc_id, prose(doc_id % 100, 40)) for doc_id in range(300)] + [
        (300, "big " * 5000)
    ]
    actual = find_exact_duplicates(documents(spark, rows), table_bytes=2000)
    expected = [(doc_id, 200 + doc_id % 100, 3) for doc_id in range(300)] + [
        (300, 300, 1)
    ]
    assert_same_rows(actual.select("doc_id", "keep_id", "group_size"), expected)
    assert len(spills) >= 5


def test_hash_collisions_are_resolved_by_content(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda text: 2**64 - 1)
    table = ContentHashTable(4000)
    for doc_id, text in enumerate([b"a", b"b", b"", b"a", b"", b"ab"]):
        assert table.add(DedupRecord(doc_id, doc_id, 0, 1, text))
    assert {row.doc_id: row.keep_id for row in table.results(True)} == dict(
        enumerate([3, 1, 4, 3, 4, 5])
    )


@pytest.mark.parametrize(("fold_case", "kept"), [(True, []), (False, [(1, "A")])])
def test_keeps_one_row_per_group_with_ties_duplicates_and_null_ids(
    spark, fold_case, kept
):
    rows = [
        (1, "A"),
        (2, "a"),
        (2, "a"),
        (2, "a", "x"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "c"), (-5, None), (-6, "")])
    )
    expected = [*kept, (2, "a"), (2, "b"), (None, "c"), (-5, None)]
    flagged = find_exact_duplicates(docs, fold_case)
    assert flagged.count() == 10
    assert_same_rows(
        flagged.filter("kept").select("doc_id"), [row[:1] for row in expected]
    )
    result = drop_exact_duplicates(docs, fold_case)
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_input_preserved(result, docs)


def test_text_duplicated_across_all_tasks_does_not_skew_buckets(spark, monkeypatch):
    long_text, max_bucket_sizes = prose(1, 2000), []
    texts = [
        (long_text, long_text.upper(), prose(2, 400), f"own {n}")[n % 4]
        for n in range(120)
    ]
    original_in_buckets = exact_dedup._in_buckets

    def spy_in_buckets(spill, open_bytes, table_bytes, key):
        buckets = original_in_buckets(
            spill, min(open_bytes, table_bytes), table_bytes, key
        )
        max_bucket_sizes.append(
            buckets.groupBy(key).count().agg({"count": "max"}).first()[0]
        )
        return buckets

    monkeypatch.setattr(exact_dedup, "_in_buckets", spy_in_buckets)
    actual = find_exact_duplicates(documents(spark, enumerate(texts)), table_bytes=8000)
    groups = [
        [n for n in range(120) if texts[n].lower() == text.lower()] for text in texts
    ]
    expected = [(n, ids[-1], len(ids), n == ids[-1]) for n, ids in enumerate(groups)]
    assert_same_rows(actual.select("doc_id", "keep_id", "group_size", "kept"), expected)
    assert max(max_bucket_sizes) <= 3 * exact_dedup.MIN_FAN_IN
