"""Tests for license scanning, and for the suffix automaton against brute-force search."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from examlake.llm import license_templates as known
from examlake.llm import queries, sql
from examlake.llm.licenses import scan_licenses
from examlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, prose, run_sql, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_records

TOKENS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def common_suffix_length(left, right):
    pairs = list(zip(reversed(left), reversed(right)))
    return next((length for length, (a, b) in enumerate(pairs) if a != b), len(pairs))


@given(st.lists(TOKENS, min_size=1, max_size=3), TOKENS)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    known_tokens = [
        (i, token) for i, token in enumerate(text) if token in sum(sequences, [])
    ]
    for position, state, length in automaton.matching_statistics(known_tokens):
        expected = {
            (sequence_id, end): suffix_length
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(sequence))
            if (
                suffix_length := common_suffix_length(
                    sequence[: end + 1], text[: position + 1]
                )
            )
        }
        assert length == max(expected.values())
        assert automaton.occurrences(state, length, 1) == expected


def test_base_phrases_match_sql_and_preserve_labels(spark, corpus_dir):
    actual = queries.license_findings(spark, corpus_dir)
    expected = run_sql(sql.LICENSE_PHRASE_PLACES, corpus_dir)
    assert_same_rows(actual.drop("labels", "score", "spans"), expected)
    for row in collect_records(actual):
        labels = row["labels"].split(",")
        assert labels == sorted(set(labels))
        assert not row["n_base"] or set(row["base_labels"].split(",")) <= set(labels)
        assert 0 <= row["score"] <= 1


def test_matches_edited_notices_and_distinguishes_similar_licenses(spark):
    words = known.MIT_GRANT.split()
    edited = " ".join(
        [*words[:20], "Made-up Ltd.", *words[23:50], "kindly", *words[50:]]
    )
    cases = {
        f"{prose(1, 16)} {edited} {prose(2)}": ["mit"],
        " ".join([*words[60:], *words[30:60], *words[:30]]): [],
        " ".join([*words[:45], prose(3, 40), *words[45:]]): [],
        known.BSD_TWO_CLAUSES: ["bsd-2-clause"],
        f"{known.BSD_TWO_CLAUSES} 3. {known.BSD_THIRD_CLAUSE}": ["bsd-3-clause"],
        known.ISC_GRANT * 2 + known.APACHE_NOTICE.upper(): ["isc", "isc", "apache-2.0"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Some Other License, Version 2.0": [],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    }
    actual = collect_records(
        scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert [[span["label"] for span in row["spans"]] for row in actual] == list(
        cases.values()
    )
    (span,) = actual[0]["spans"]
    assert (span["first_word"], span["last_word"]) == (16, actual[0]["n_words"] - 121)
    assert 0.9 < span["coverage"] == actual[0]["score"] < 1


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "cc cc by by"), (1, None), (1, None)])
    )
    expected = [(None, 4, [("cc-by", 1)], [], 1.0), *[(1, 0, [], [], 0.0)] * 2]
    assert_same_rows(scan_licenses(docs), expected)
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, templates=[("empty", "...")])
