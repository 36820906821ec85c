"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the snapshot directory. All
stages but the last preserve the input schema. See each stage's operator for how it handles nulls,
empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from examlake.llm import queries
from examlake.llm.exact_dedup import drop_exact_duplicates
from examlake.llm.mixing import mix_sources
from examlake.llm.pieces import encode_documents
from examlake.llm.simhash import drop_near_duplicates
from examlake.llm.toxicity import drop_toxic
from examlake.sources.scratch import Workspace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the snapshot's labelled texts."""
    return drop_toxic(docs, queries.fit_snapshot_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return mix_sources(docs, queries.alternating_weights).documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and check that they decode back to its text."""
    return encode_documents(docs, queries.load_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet in the shared checkpoint folder."""
    docs = queries.read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
