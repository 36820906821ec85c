"""Shared helpers for corpus operators: document keys, projections and skew-resistant joins.

An operator reads only the specified id and text columns, so other columns cannot collide with its
internal ones. Its output identifies each document by ``doc_id`` and ``text_hash``. This composite
key joins back to the right rows even when ids are null or shared by different texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from examlake.operators.columns import column

DOCUMENT_KEY = ("doc_id", "text_hash")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` expressions that form the document key."""
    return [
        column(id_col).cast("long").alias("doc_id"),
        F.xxhash64(column(text_col)).alias("text_hash"),
    ]


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the UTF-8 encoded ``text``; null text becomes empty."""
    return docs.select(
        *key_columns(id_col, text_col), encode_utf8(column(text_col)).alias("text")
    )


def select_documents_by_key(
    docs: DataFrame, document_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each key in ``document_keys``.

    Rows with the same id and text are deduplicated deterministically, using the other columns as
    a tiebreaker.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    tiebreaker = F.to_json(
        F.struct(*(column(name) for name in docs.columns if name != text_col))
    )
    deduplicated_docs = (
        docs.withColumn(key_col, F.concat_ws(":", *key_columns(id_col, text_col)))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_col) == 1)
    )
    distinct_keys = document_keys.select(
        F.concat_ws(":", *DOCUMENT_KEY).alias(key_col)
    ).distinct()
    return deduplicated_docs.join(distinct_keys, key_col).drop(key_col, row_number_col)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a lookup table with one row per key, using salting to handle skew.

    ``df`` is salted by a hash of ``salt_cols``, and each lookup row is replicated only for the
    salts that occur with its key. Hot keys are spread across tasks without replicating rare keys
    unnecessarily.

    Both sides grow with the corpus and take many times their on-disk size in memory, so the joins
    are hinted as sort-merge joins to prevent a broadcast.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "salt"]).drop("salt")
