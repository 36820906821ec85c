"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

Both models share a vocabulary of the words and stems whose frequency differs significantly between
the classes. A rare word maps to its stem if that is in the vocabulary, and otherwise to a single
out-of-vocabulary (OOV) token. Each model backs off to its own continuation counts and then to the
pooled counts of both classes, so a bigram unseen in one class has a low but nonzero probability.
A text's per-word log-likelihood ratio is converted to a probability by Platt scaling (Platt, 1999),
centred on the threshold that minimises training errors.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import (
    PUNCTUATION_TRANSLATION,
    split_batches_by_size,
    splitmix64_finalize,
    split_words,
    append_end_markers,
    hash_words,
)
from examlake.llm.corpus import select_texts, encode_utf8
from examlake.operators.columns import column
from examlake.sources.scratch import Workspace

# Limits on the number of labelled training documents and on the vocabulary size.
MAX_EXAMPLES = 30_000
MAX_VOCAB_SIZE = 2_000

# A term's G statistic must exceed the chi-squared critical value (1 degree of freedom, p = 0.01).
MIN_LIKELIHOOD_RATIO_STATISTIC = 6.63

# Vocabulary selection measures term presence in excerpts of this many words.
EXCERPT_WORDS = 100

STEM_BYTES = (4, 5, 6, 7)
KNESER_NEY_DISCOUNT = 0.75

# Added to the text length when normalising, so that very short texts do not get extreme scores.
NEUTRAL_WORDS = 50

TOXICITY_THRESHOLD = 0.5


class ToxicityModel(NamedTuple):
    """Fitted model, where ``log_ratio[a, b]`` is log P(b | a, toxic) - log P(b | a, non-toxic).

    Token ids index the vocabulary ``cues`` (most discriminative first), followed by the OOV token
    and the end-of-text token. A term that ends in a space is a whole word rather than a stem.
    """

    cues: list[bytes]
    log_ratio: np.ndarray
    slope: float = 0.0
    intercept: float = -math.inf


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_vocab_size: int = MAX_VOCAB_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_examples`` labelled ids, sampled by hash.

    ``labels`` contains the id column and a 0/1 label. Null ids, null labels and labels with no
    matching document are ignored; an id with both labels is treated as toxic. Exact duplicates and
    most near-duplicates count once. With no toxic examples, the model scores every text 0.
    Counts are aggregated in Spark, and the model size depends only on ``max_vocab_size``.
    """
    valid_labels = labels.select(
        column(id_col).cast("long").alias("doc_id"),
        column(label_col).cast("int").alias("toxic"),
    ).filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = select_texts(docs, id_col, text_col).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_signatures = labelled.select("toxic", "text").mapInArrow(
        _add_minhash_signatures, "toxic int, text binary, signature long"
    )
    with Workspace(docs.sparkSession) as work:
        deduplicated = with_signatures.groupBy("toxic", "signature").agg(
            F.min("text").alias("text")
        )
        examples = work.keep(deduplicated.drop("signature"))
        vocab = _select_vocabulary(examples, max_vocab_size)
        non_toxic_probs, toxic_probs = kneser_ney_probabilities(
            _count_bigrams(examples, vocab)
        )
        model = ToxicityModel(
            vocab, np.log(toxic_probs / non_toxic_probs).astype(np.float32)
        )
        return _calibrate_model(model, examples)


def toxicity_probability(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, scoring the full text regardless of length.

    The score depends only on the text, so duplicate rows get the same score. Null is scored as
    an empty string.
    """
    log_odds = (
        model.slope * _log_ratio_per_word(encode_utf8(text), model) + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
    return docs.filter(toxicity_probability(column(text_col), model) < threshold)


def kneser_ney_probabilities(counts: np.ndarray) -> list[np.ndarray]:
    """Estimate P(b | a) per class from ``counts[class, a, b]``, sharing the lowest-order model."""

    def interpolate(
        observed: np.ndarray, lower_order: np.ndarray | float
    ) -> np.ndarray:
        discounted = np.maximum(observed - KNESER_NEY_DISCOUNT, 0) / np.maximum(
            observed.sum(-1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(-1, keepdims=True)) * lower_order

    pooled_probs = interpolate(
        np.count_nonzero(counts.sum(0), axis=0), 1 / counts.shape[-1]
    )
    return [
        interpolate(
            class_counts,
            interpolate(np.count_nonzero(class_counts, axis=0), pooled_probs),
        )
        for class_counts in counts
    ]


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the space-terminated words, followed by their prefixes for each stem length."""
    space = pa.scalar(b" ", words.type)
    empty = pa.scalar(b"", words.type)
    full_words = pc.binary_join_element_wise(words, space, empty)
    return pa.concat_arrays(
        [full_words, *(pc.binary_slice(full_words, 0, size) for size in STEM_BYTES)]
    )


def _encode_bigrams(
    texts: Sequence[bytes], vocab: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams as flat indices into a square matrix, and each text's start offset."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    oov_id = len(vocab)
    end_id = len(vocab) + 1
    term_ids = pc.index_in(
        _expand_with_stems(words.distinct), pa.array(vocab, words.distinct.type)
    )
    best_term_ids = (
        term_ids.fill_null(oov_id)
        .to_numpy()
        .reshape(len(STEM_BYTES) + 1, -1)
        .min(axis=0)
    )
    token_ids, starts = append_end_markers(
        best_term_ids[words.codes].astype(np.int64), words.per_text, end_id
    )
    return np.roll(token_ids, 1) * (end_id + 1) + token_ids, starts


def _log_ratio_per_word(text: Column, model: ToxicityModel) -> Column:
    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        batch_ratios = [np.empty(0)]
        for batch in split_batches_by_size([pa.record_batch({"text": texts})]):
            bigrams, starts = _encode_bigrams(batch["text"].to_pylist(), model.cues)
            totals = np.add.reduceat(
                model.log_ratio.ravel()[bigrams], starts, dtype=np.float64
            )
            batch_ratios.append(
                totals / (np.diff(starts, append=len(bigrams)) + NEUTRAL_WORDS)
            )
        return pa.array(np.concatenate(batch_ratios))

    # Mark the expensive UDF nondeterministic so the optimizer does not re-evaluate it per reference.
    return F.arrow_udf(compute_log_ratios, "double").asNondeterministic()(text)


def _add_minhash_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a signature from each text's min and max trigram hash, which near-duplicates often share."""
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"].to_pylist(), PUNCTUATION_TRANSLATION)
        word_hashes, starts = append_end_markers(hash_words(words), words.per_text, 0)
        ngram_hashes = word_hashes
        for _ in range(2):
            prev_hashes = np.roll(ngram_hashes, 1)
            prev_hashes[starts] = 0
            ngram_hashes = splitmix64_finalize(prev_hashes) + word_hashes
        signatures = np.minimum.reduceat(ngram_hashes, starts) + np.maximum.reduceat(
            ngram_hashes, starts
        )
        yield batch.append_column("signature", pa.array(signatures.view(np.int64)))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each word's and stem's document frequency per batch, overall and in toxic texts.

    Long texts contain almost any word, so each text is weighted by the probability that an
    excerpt of it contains the term.
    """
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"].to_pylist(), PUNCTUATION_TRANSLATION)
        terms = _expand_with_stems(words.distinct).dictionary_encode()
        term_ids_by_word = (
            terms.indices.to_numpy().reshape(len(STEM_BYTES) + 1, -1).astype(np.int64)
        )
        text_indices = np.repeat(np.arange(len(batch)), words.per_text)
        pairs, term_counts = np.unique(
            term_ids_by_word[:, words.codes] * len(batch) + text_indices,
            return_counts=True,
        )
        pair_terms, pair_texts = np.divmod(pairs, len(batch))
        miss_prob = 1 - EXCERPT_WORDS / np.maximum(words.per_text, EXCERPT_WORDS)
        # Round to multiples of 1/1024 so that float sums are exact regardless of task order.
        presence = np.rint((1 - miss_prob[pair_texts] ** term_counts) * 1024) / 1024
        toxic_presence = presence * batch["toxic"].to_numpy()[pair_texts]
        yield pa.record_batch(
            {
                "form": terms.dictionary.cast(pa.binary()),
                "texts": np.bincount(pair_terms, presence).astype(float),
                "toxic": np.bincount(pair_terms, toxic_presence).astype(float),
            }
        )


def _select_vocabulary(examples: DataFrame, max_vocab_size: int) -> list[bytes]:
    """Select the terms most associated with the label, using a likelihood-ratio test (G-test)."""

    def log_likelihood(num_texts: Column, num_toxic: Column) -> Column:
        denominator = F.greatest(num_texts, F.lit(1))
        class_counts = (num_toxic, num_texts - num_toxic)
        return sum(
            count * F.ln(F.greatest(count, F.lit(1)) / denominator)
            for count in class_counts
        )

    totals = examples.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    (total_texts, total_toxic), doc_freq, toxic_doc_freq = (
        map(F.lit, totals),
        F.sum("texts"),
        F.sum("toxic"),
    )
    g_statistic = 2 * (
        log_likelihood(doc_freq, toxic_doc_freq)
        + log_likelihood(total_texts - doc_freq, total_toxic - toxic_doc_freq)
        - log_likelihood(total_texts, total_toxic)
    )
    top_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "form binary, texts double, toxic double"
        )
        .groupBy("form")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") > MIN_LIKELIHOOD_RATIO_STATISTIC)
        .orderBy(F.desc("evidence"), "form")
        .limit(max_vocab_size)
    )
    return top_terms.toArrow()["form"].to_pylist()


def _count_bigrams(examples: DataFrame, vocab: list[bytes]) -> np.ndarray:
    num_symbols = len(vocab) + 2

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            bigrams, starts = _encode_bigrams(batch["text"].to_pylist(), vocab)
            classes = np.repeat(
                batch["toxic"].to_numpy(), np.diff(starts, append=len(bigrams))
            )
            batch_indices, batch_counts = np.unique(
                bigrams + classes * np.int64(num_symbols**2), return_counts=True
            )
            yield pa.record_batch({"cell": batch_indices, "times": batch_counts})

    sparse_counts = (
        examples.mapInArrow(count_per_batch, "cell long, times long")
        .groupBy("cell")
        .sum("times")
    )
    flat_indices, totals = (col.to_numpy() for col in sparse_counts.toArrow().columns)
    counts = np.zeros((2, num_symbols, num_symbols), np.int64)
    counts.ravel()[flat_indices] = totals
    return counts


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the Platt scaling parameters to a histogram of the examples' log-likelihood ratios.

    The model predicts a constant if no threshold beats the majority-class baseline.
    """
    ratio = F.round(_log_ratio_per_word(F.col("text"), model), 3).alias("ratio")
    by_ratio = examples.select(ratio, "toxic").groupBy("ratio")
    histogram = (
        by_ratio.agg(F.sum("toxic"), F.sum(1 - F.col("toxic")))
        .toArrow()
        .sort_by("ratio")
    )
    ratios, toxic_counts, non_toxic_counts = (
        col.to_numpy() for col in histogram.columns
    )
    positives = toxic_counts.sum()
    negatives = non_toxic_counts.sum()
    if not positives:
        return model
    errors = toxic_counts.cumsum() + negatives - non_toxic_counts.cumsum()
    if errors.min() >= min(positives, negatives):
        return model._replace(intercept=math.log((positives + 1) / (negatives + 1)))
    best_indices = np.flatnonzero(errors == errors.min())
    threshold = ratios[best_indices[len(best_indices) // 2] :][:2].mean()
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are separable.
    targets = toxic_counts * (positives + 1) / (positives + 2) + non_toxic_counts / (
        negatives + 2
    )
    slopes = np.geomspace(0.01, 100, 400) / ratios.std()
    log_odds = np.outer(slopes, ratios - threshold)
    losses = (
        np.logaddexp(0, log_odds) @ (toxic_counts + non_toxic_counts)
        - log_odds @ targets
    )
    slope = float(slopes[losses.argmin()])
    return model._replace(slope=slope, intercept=-slope * float(threshold))
