"""License detection in documents using a generalized suffix automaton.

The automaton indexes the word sequences of all templates. Streaming a document through it gives
the matching statistics: for each word, the longest sequence ending there that occurs in some
template. Long matches are chained when they appear in the same order in the document and the
template, so a notice is still detected with a name filled in or a few words changed. The scan is
a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from examlake.llm.batches import (
    PUNCTUATION_TRANSLATION,
    to_record_batch,
    split_batches_by_size,
    split_words,
)
from examlake.llm.corpus import select_texts
from examlake.llm.license_templates import PHRASES, TEMPLATES
from examlake.llm.suffix_automaton import SuffixAutomaton
from examlake.schemas import DOUBLE, LONG, STRING, build_schema

# Minimum match length in words. Shorter matches count only if they cover a whole template.
MIN_MATCH_WORDS = 3

# Maximum gap in words between consecutive matches in a chain, in the document or the template.
MAX_GAP_WORDS = 20

# Minimum fraction of a template that a chain must cover. Short templates are license names, where
# a single word changes the meaning, so they require full coverage.
MIN_COVERAGE = 0.7
SHORT_TEMPLATE_WORDS = 12

_PHRASE_MATCHES_TYPE = ArrayType(build_schema(label=STRING, first_word=LONG))
_TEMPLATE_SPANS_TYPE = ArrayType(
    build_schema(label=STRING, first_word=LONG, last_word=LONG, coverage=DOUBLE)
)
_SCAN_RESULT_SCHEMA = build_schema(
    doc_id=LONG,
    n_words=LONG,
    phrases=_PHRASE_MATCHES_TYPE,
    spans=_TEMPLATE_SPANS_TYPE,
    score=DOUBLE,
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each document's full text for templates and phrases, given as (label, text) pairs.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` with every
    phrase occurrence, and ``spans`` with the matched templates. Overlapping spans are resolved by
    most matched words, then highest coverage, then template order. ``score`` is the highest
    coverage of any template or phrase found, from 0 to 1.

    Null and empty texts have no words and score 0. Null ids and duplicate rows pass through
    unchanged. Other columns are ignored; empty input produces empty output.
    """
    scanner = LicenseScanner(templates, phrases, min_coverage)
    texts_df = select_texts(docs, id_col, text_col).drop("text_hash")
    return texts_df.mapInArrow(scanner.scan_batches, _SCAN_RESULT_SCHEMA)


class _MatchChain(NamedTuple):
    """A chain of matches: its matched word count and its offsets in the document and template."""

    covered: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """Matches documents against license phrases and templates using a suffix automaton."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        min_coverage: float,
    ) -> None:
        word_ids: dict[bytes, int] = {}
        sequences = []
        for _, text in (*phrases, *templates):
            words = text.encode().translate(PUNCTUATION_TRANSLATION).split()
            sequences.append(
                [word_ids.setdefault(word, len(word_ids)) for word in words]
            )
        if not all(sequences):
            raise ValueError("every template and phrase needs a word")
        self._automaton = SuffixAutomaton(sequences)
        self._vocabulary = pa.array(list(word_ids), pa.large_binary())
        self._labels = [label for label, _ in (*phrases, *templates)]
        self._sizes = list(map(len, sequences))
        self._shortest = min([MIN_MATCH_WORDS, *self._sizes])
        self._phrase_count = len(phrases)
        self._min_coverage = min_coverage

    def scan_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield scan results for batches with ``doc_id`` and ``text`` columns."""
        for batch in split_batches_by_size(batches):
            words = split_words(batch["text"].to_pylist(), PUNCTUATION_TRANSLATION)
            word_ids = (
                pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
            )
            tokens_per_doc = np.split(
                word_ids[words.codes], words.per_text.cumsum()[:-1]
            )
            rows = []
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), tokens_per_doc):
                known_positions = np.flatnonzero(tokens >= 0)
                matches = self._long_matches(
                    zip(known_positions.tolist(), tokens[known_positions].tolist())
                )
                rows.append(
                    (doc_id, len(tokens), *self._findings(matches, len(tokens)))
                )
            yield to_record_batch(rows, _SCAN_RESULT_SCHEMA)

    def _long_matches(self, tokens: Iterable[tuple[int, int]]) -> dict[int, dict]:
        """Return maximal match lengths per template, keyed by (document start, template start)."""
        matches: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
        for position, state, max_length in self._automaton.matching_statistics(tokens):
            if max_length >= self._shortest:
                occurrences = self._automaton.occurrences(
                    state, max_length, self._shortest
                )
                for (template_id, end), length in occurrences.items():
                    if length >= min(MIN_MATCH_WORDS, self._sizes[template_id]):
                        matches[template_id][
                            position + 1 - length, end + 1 - length
                        ] = length
        return matches

    def _findings(
        self, matches: dict[int, dict], n_words: int
    ) -> tuple[list, list, float]:
        phrase_matches = []
        candidate_spans = []
        score = 0.0
        for template_id, template_matches in matches.items():
            template_length = self._sizes[template_id]
            if template_id < self._phrase_count:
                starts = [
                    start
                    for (start, _), length in template_matches.items()
                    if length == template_length
                ]
                phrase_matches += [
                    (self._labels[template_id], start) for start in starts
                ]
                continue
            required_coverage = (
                1 if template_length < SHORT_TEMPLATE_WORDS else self._min_coverage
            )
            for chain in _find_best_chains(template_matches):
                score = max(score, coverage := chain.covered / template_length)
                if coverage >= required_coverage:
                    candidate_spans.append(
                        (-chain.covered, -coverage, template_id, chain.start, chain.end)
                    )
        spans = []
        occupied = np.zeros(n_words if candidate_spans else 0, bool)
        for _, neg_coverage, template_id, start, end in sorted(candidate_spans):
            if not occupied[start:end].any():
                occupied[start:end] = True
                spans.append((self._labels[template_id], start, end - 1, -neg_coverage))
        phrase_matches.sort(key=lambda match: (match[1], match[0]))
        return (
            phrase_matches,
            sorted(spans, key=lambda span: span[1]),
            1.0 if phrase_matches else score,
        )


def _find_best_chains(matches: dict[tuple[int, int], int]) -> Iterator[_MatchChain]:
    """For each match of one template, yield the highest-coverage chain that ends with it."""
    active_chains: list[_MatchChain] = []
    for (start, template_start), length in sorted(matches.items()):
        active_chains = [
            chain for chain in active_chains if start - chain.end <= MAX_GAP_WORDS
        ]
        best = _MatchChain(length, start, start + length, template_start + length)
        for chain in active_chains:
            overlap = max(0, chain.end - start, chain.template_end - template_start)
            if (
                overlap < length
                and template_start - chain.template_end <= MAX_GAP_WORDS
            ):
                covered = chain.covered + length - overlap
                best = max(best, best._replace(covered=covered, start=chain.start))
        active_chains.append(best)
        yield best
