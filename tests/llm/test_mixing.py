"""Tests for source mixing: targets, min-cost flow against brute force, and document sampling."""

from collections import Counter, defaultdict
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from examlake.llm import mixing, queries
from examlake.llm.mixing import mix_sources
from examlake.llm.quotas import STEPS_PER_EPOCH, solve_min_cost_flow
from tests.llm.support import (
    assert_input_preserved,
    documents,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records


def reference_targets(sizes):
    sources = sorted(sizes.keys() - {None}) + [None] * (None in sizes)
    weights, targets, remaining = (
        dict(zip(sources, cycle([5, 2, 1]))),
        {},
        sum(sizes.values()),
    )
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "ab", "bc", "ac"]), st.integers(0, 2), max_size=3
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
def test_min_cost_max_flow_matches_brute_force(sizes_by_name, quotas):
    sizes = {tuple(name): size for name, size in sizes_by_name.items()}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), words in zip(arcs, amounts):
            outflow[pattern] += words
            inflow[source] += words
        if inflow - Counter(quotas) or any(
            outflow[key] > 2 * sizes[key] for key in sizes
        ):
            return -1, 0
        costs = (
            -(-word * STEPS_PER_EPOCH // sizes[pattern])
            for pattern, words in outflow.items()
            for word in range(1, words + 1)
        )
        return sum(amounts), -sum(costs)

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    candidates = product(
        *(range(min(quotas[source], 2 * sizes[key]) + 1) for key, source in arcs)
    )
    assert score_flow([flow[key].get(source, 0) for key, source in arcs]) == max(
        map(score_flow, candidates)
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus_dir):
    doc_sizes_by_source = defaultdict(dict)
    for row in read_snapshot_rows(corpus_dir):
        doc_sizes_by_source[row["source"]][row["doc_id"]] = len(
            (row["text"] or "").encode().split()
        )
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in doc_sizes_by_source.items()}
    )
    result = collect_records(queries.source_mix(spark, corpus_dir))
    rows_by_id = {row["doc_id"]: row for row in result}
    assert len(result) == sum(map(len, doc_sizes_by_source.values()))
    for source, sizes in doc_sizes_by_source.items():
        for doc_id, size in sizes.items():
            row = rows_by_id[doc_id]
            assert (row["size"], row["source_size"]) == (size, sum(sizes.values()))
            assert row["target"] == pytest.approx(targets[source])
            assert row["taken"] in (0, size, 2 * size, 3 * size)
        copies = [rows_by_id[doc_id]["copies"] for doc_id in sizes]
        assert max(copies) - min(copies) <= 1
        sampled_words = sum(rows_by_id[doc_id]["taken"] for doc_id in sizes)
        assert abs(sampled_words - targets[source]) <= max(sizes.values()) / 2 + 0.5
    assert_same_rows(queries.source_mix(spark, corpus_dir), result)


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    patterns = [["web"]] * 200 + [["web", "books", "web"]] * 100 + [[]] * 10
    rows = [(doc_id, "two words", sources) for doc_id, sources in enumerate(patterns)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")

    def get_assignments(df, seed):
        mix = mix_sources(df, {"web": 3, "books": 1}, budget_share=280 / 310, seed=seed)
        return {
            row["doc_id"]: row["drawn_for"] for row in collect_records(mix.decisions())
        }

    assignments = get_assignments(docs, seed=1)
    assert Counter(sum(assignments.values(), [])) == {"web": 210, "books": 70}
    assert max(map(len, assignments.values())) == 1
    assert all(
        set(assignments[doc_id]) <= set(sources)
        for doc_id, sources in enumerate(patterns)
    )
    assert (
        get_assignments(docs.repartition(5), seed=1)
        == assignments
        != get_assignments(docs, seed=2)
    )


def test_mixed_corpus_matches_decisions_and_preserves_columns(spark):
    rows = [(doc_id, "a b c", "large") for doc_id in range(30)]
    rows += [
        (None, "a"),
        (None, "b"),
        (40, "a", "rare"),
        (40, "a", "rare"),
        (41, None, "mute"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, {"large": 1, "rare": 1, "mute": 1, None: 1})
    result = mix.documents()
    assert_input_preserved(result, docs)
    assert Counter(row.source for row in result.collect()) == {
        "large": 27,
        "rare": 6,
        None: 6,
    }
    expected_ids = [
        (row.doc_id,) for row in mix.decisions().collect() for _ in range(row.copies)
    ]
    assert_same_rows(result.select("doc_id"), expected_ids)


def test_rejects_too_many_membership_patterns_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_MEMBERSHIPS", 1)
    with pytest.raises(ValueError, match="2 members"):
        mix_sources(documents(spark, [(1, "a", "x"), (2, "a", "y")]), {})
