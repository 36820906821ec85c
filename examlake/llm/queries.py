"""Queries that run the corpus operators on a snapshot, a directory of Parquet input tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``;
``embeddings`` has ``vec_id`` and ``embedding``. Every query processes its full input table.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.corpus import encode_utf8
from examlake.llm.exact_dedup import find_exact_duplicates
from examlake.llm.licenses import scan_licenses
from examlake.llm.lm_scoring import score_documents, train_language_model
from examlake.llm.mixing import Weights, mix_sources
from examlake.llm.piece_model import PieceModel
from examlake.llm.pieces import encode_documents, load_model
from examlake.llm.search import quantize_vectors, top_k_search
from examlake.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from examlake.llm.simhash import find_near_duplicates
from examlake.llm.span_dedup import remove_repeated_spans
from examlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    toxicity_probability,
)
from examlake.sources import folders
from examlake.sources.scratch import materialize

# Number of folds for each model. One fold is held out from training.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
TOKENIZER_FILE = "piece_bpe_32k.model"

# Vectors whose id is divisible by QUERY_STRIDE are used as search queries.
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a snapshot."""
    return spark.read.parquet(folders.literal(f"{data_dir}/{name}.parquet"))


def is_held_out(num_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``; false if null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def alternating_weights(sources: list[str | None]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def fit_snapshot_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the snapshot's documents, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return fit_toxicity(read_table(spark, data_dir), train_labels)


def load_tokenizer(folder: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return load_model(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, from base phrases and from covered ``spans``."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        "score",
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the full model."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("text_hash")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return encode_documents(read_table(spark, data_dir), load_tokenizer())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, including repeats, for a corpus-sized mix."""
    mix = mix_sources(read_table(spark, data_dir), alternating_weights)
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    joined = mix.decisions().join(mix.sources, join_condition)
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (keyed by id), its slot, and its shard after adding one more."""
    text_bytes = encode_utf8(F.col("text"))
    records = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = assign_shards(
        materialize(records), ["doc_id"], equal_weights(SHARDS), ["text_crc32", "size"]
    )
    scale_out_shard = rendezvous_shard(F.col("doc_id"), equal_weights(SHARDS + 1))
    return assigned_df.withColumn("grown_shard", scale_out_shard)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate spans removed, and what was removed."""
    return remove_repeated_spans(read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's nearest neighbors by integer inner product, excluding itself."""
    vectors = materialize(
        quantize_vectors(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without held-out labels."""
    scored_df = read_table(spark, data_dir).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        toxicity_probability(
            F.col("text"), fit_snapshot_toxicity_model(spark, data_dir)
        ).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
