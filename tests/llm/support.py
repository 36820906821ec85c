"""Helpers for building test corpora. All text is synthetic, including the insults."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key key_ place plan copy salt part offset order size score kept count fingerprint text_hash "
    "pattern draw stretches position toxic vector row_no copies a.b"
).split()

INSULTS = ["blockhead", "dunderhead", "nincompoop", "numbskull"]


def prose(seed: int, words: int = 120) -> str:
    """Generate random eight-word sentences, with different text for each seed."""
    rng = random.Random(seed)
    tokens = [f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(words)]
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, words, 8)
    )


def insulting(seed: int) -> str:
    """Generate random text containing four insults."""
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(INSULTS, k=4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


LONG_TEXT = prose(-7, 500_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "TWO WORDS",
    " two  words ",
    "É İ ß ǅ K",
    "é i̇ ss ǆ k",
    "no\xa0break here\x1c\x85\x00",
    "漢字。かな！ 🙂👩‍👩‍👧",
    "CC-BY cc by, All\nRights RESERVED; the General Public Licensee's general public license",
    "x" * 20_000,
    LONG_TEXT,
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named snapshot schema. Omitted columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) or (id, text, source) tuples."""
    return spark.createDataFrame(table("documents", rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, plus a non-comparable map column."""
    extra_columns = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def assert_input_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's schema and a subset of its rows."""
    assert result_df.dtypes == input_df.dtypes
    assert set(map(repr, result_df.collect())) <= set(map(repr, input_df.collect()))


def write_snapshot(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write a snapshot and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_snapshot_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a snapshot table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(text: str, data_dir: str, **extra_tables: pa.Table) -> list[dict]:
    """Run a DuckDB query against a snapshot and any extra tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(text).to_arrow_table().to_pylist()
