"""Tests for sentence-span deduplication against a brute-force comparison of all spans."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from examlake.llm import queries
from examlake.llm.span_dedup import (
    SpanRule,
    remove_repeated_spans,
    find_sentence_bounds,
)
from tests.llm.support import (
    documents,
    prose,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records


def reference_span_dedup(rows, rule, longest):
    seen = set()
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        bounds = find_sentence_bounds(content)
        sentences = [content[start:end] for start, end in pairwise(bounds)]
        sentence_words = [tuple(sentence.lower().split()) for sentence in sentences]
        removed = set()
        for first in range(len(sentence_words)):
            for stop in range(first + 1, min(first + longest, len(sentence_words)) + 1):
                span = tuple(sentence_words[first:stop])
                word_count = sum(map(len, span))
                if word_count >= (
                    rule.min_words if len(span) >= rule.sentences else rule.long_words
                ):
                    removed.update(range(first, stop) if span in seen else ())
                    seen.add(span)
        remaining = [
            sentence for index, sentence in enumerate(sentences) if index not in removed
        ]
        yield doc_id, text and (
            content[: bounds[0]] + b"".join(remaining)
        ).decode(), len(removed)


def make_unpunctuated_text(seed, num_words):
    return " ".join(prose(seed, num_words).replace(".", "").lower().split())


def test_splits_sentences_at_terminal_punctuation_and_newlines():
    text = '\n "One." Two 3.5 three!\tFour\n\nfive? 六。七'.encode()
    sentences = [
        text[start:end].decode() for start, end in pairwise(find_sentence_bounds(text))
    ]
    assert sentences == [
        '"One." ',
        "Two 3.5 three!\t",
        "Four\n\n",
        "five? ",
        "六。",
        "七",
    ]


@pytest.mark.parametrize(
    "words", [make_unpunctuated_text(1, 400).split(), ["same"] * 51, ["é", "ß"] * 90]
)
def test_only_sentences_over_fifty_words_are_split_into_clauses(words):
    short_sentence = " ".join(words[:50]) + ". "
    long_sentence = " \t".join(words) + " \n"
    text = (short_sentence + long_sentence).encode()
    first, *clauses = (
        text[start:end].decode() for start, end in pairwise(find_sentence_bounds(text))
    )
    assert (first, "".join(clauses)) == (short_sentence, long_sentence)
    assert all(
        1 <= len(clause.split()) <= 10 and clause[-1].isspace() for clause in clauses
    )


def test_removes_unpunctuated_duplicate_passage_at_any_offset(spark):
    rows = []
    for seed in range(40):
        passage = " ".join(f"p{seed}x{n}" for n in range(51))
        for doc_id in (seed, 100 + seed):
            prefix = make_unpunctuated_text(1000 + doc_id, doc_id % 23)
            suffix = make_unpunctuated_text(2000 + doc_id, doc_id % 17)
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
    input_texts = dict(rows)
    for row in collect_records(remove_repeated_spans(documents(spark, rows))):
        removed_words = Counter(input_texts[row["doc_id"]].split()) - Counter(
            row["text"].split()
        )
        assert all(word.startswith("p") for word in removed_words)
        assert len(removed_words) >= 31 if row["doc_id"] >= 100 else not removed_words


def test_query_matches_brute_force_and_removed_spans_reproduce_output(
    spark, corpus_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_snapshot_rows(corpus_dir)}
    result = collect_records(queries.texts_without_repeats(spark, corpus_dir))
    assert_same_rows(
        [(row["doc_id"], row["text"], row["removed_sentences"]) for row in result],
        reference_span_dedup(texts.items(), SpanRule(), longest=21),
    )
    for row in result:
        content = bytearray((texts[row["doc_id"]] or "").encode())
        word_count = len(content.split())
        for span in reversed(row["removed_spans"]):
            del content[span["start"] : span["end"]]
        assert content.decode() == (row["text"] or "")
        assert row["removed_words"] == word_count - len(content.split())


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 5, 8), SpanRule(2, 1, 99), SpanRule(1, 1, 1)]
)
def test_dense_duplicates_match_brute_force(spark, rule):
    rng = random.Random(3)
    sentences = ["A. ", "a.\n", "B b! ", "C  c c? ", "D d d d d d d.\n", "E. ", "F f. "]
    rows = [(n, "".join(rng.choices(sentences, k=n % 12))) for n in range(80)]
    result = remove_repeated_spans(documents(spark, rows), rule)
    expected = reference_span_dedup(rows, rule, longest=12)
    assert_same_rows(result.select("doc_id", "text", "removed_sentences"), expected)


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = prose(1, 56) + "\n"
    unique_texts = [prose(seed) + "\n" for seed in range(2, 6)]
    long_sentence = " ".join(f"word{n}" for n in range(51)) + "\n"
    rows = [
        (1, passage + unique_texts[0]),
        (1, passage + unique_texts[0]),
        (2, unique_texts[1] + passage.upper() + unique_texts[2]),
    ]
    rows += [
        (None, passage),
        (3, long_sentence + unique_texts[3] + long_sentence),
        (4, None),
        (4, ""),
    ]
    result = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", "text")
    expected = [
        *rows[:2],
        (2, unique_texts[1] + unique_texts[2]),
        (None, ""),
        (3, long_sentence + unique_texts[3]),
        *rows[5:],
    ]
    assert_same_rows(result, expected)
