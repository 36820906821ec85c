"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Records are partitioned by content hash, and each bucket is loaded into a fixed-size
open-addressing hash table. Records that do not fit are spilled and repartitioned with a new hash
seed until every bucket fits. Hashes only select the bucket and the initial slot: texts are always
compared byte for byte.

Each scan task first deduplicates its own partition, so a text that makes up a third of the corpus
is shuffled once per filled hash table rather than once per row. Groups that would still overflow
a bucket are pre-aggregated further in salted buckets. Spill files are written to the shared
checkpoint directory, so they survive executor loss.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import BATCH_BYTES, to_record_batch, split_batches_by_size
from examlake.llm.corpus import select_documents_by_key, select_texts
from examlake.operators.joins import skew_aware_lookup
from examlake.schemas import BINARY, LONG, STRING, build_schema
from examlake.sources.scratch import Workspace, materialize

HASH_TABLE_BYTES = 64 << 20

# Per-record overhead in the hash table (excluding the text), and the target load per bucket.
RECORD_BYTES = 256
PLANNED_LOAD = 0.5

# A bucket may receive this many records with the same text, regardless of the text's size.
MIN_FAN_IN = 4


class DedupRecord(NamedTuple):
    """A record representing ``copies`` rows. It retains its text until its group is resolved."""

    row_no: int
    doc_id: int | None
    text_hash: int
    copies: int
    text: bytes | None
    keep_row: int | None = None
    keep_id: int | None = None
    text_sha256: str | None = None


_INPUT_COLUMNS = DedupRecord._fields[:5]
_RESULT_COLUMNS = ("keep_row", "keep_id", "copies", "text_sha256")
_SPILL_SCHEMA = build_schema(
    row_no=LONG,
    doc_id=LONG,
    text_hash=LONG,
    copies=LONG,
    text=BINARY,
    keep_row=LONG,
    keep_id=LONG,
    text_sha256=STRING,
)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    table_bytes: int = HASH_TABLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the compared text, and ``text_hash``. With ``fold_case``, A-Z are
    lowercased before comparison.

    Null text is treated as empty, and null ids rank lowest. Duplicate rows are all counted, and
    exactly one row per group is ``kept``, even when ids tie. A text larger than ``table_bytes``
    gets its own hash table. Other columns are ignored; empty input produces empty output.
    """
    spark = docs.sparkSession
    input_df = select_texts(docs, id_col, text_col).withColumns(
        {"row_no": F.monotonically_increasing_id(), "copies": F.lit(1)}
    )
    dedup_fn = partial(
        _deduplicate_partition, fold_case=fold_case, table_bytes=table_bytes
    )
    resolve_fn = partial(_resolve_bucket, table_bytes=table_bytes)
    with Workspace(spark) as work:
        members = _group_and_spill(input_df, dedup_fn, work)
        spill_df, merged_dfs = _preaggregate_skewed_groups(members, table_bytes, work)
        resolved_dfs = [members.limit(0)]
        for level in count():
            pending_bytes = spill_df.agg(F.sum("size")).first()[0]
            if not pending_bytes:
                break
            bucketed_df = _in_buckets(
                spill_df, pending_bytes, table_bytes, F.xxhash64(F.lit(level), "text")
            )
            spill_df = _group_and_spill(bucketed_df, resolve_fn, work)
            resolved_dfs.append(spill_df.filter(F.isnull("size")))
        resolved_df = reduce(DataFrame.union, resolved_dfs).select(
            "row_no", *_RESULT_COLUMNS
        )
        for merged_df in reversed(merged_dfs):
            resolved_df = work.keep(
                resolved_df.union(
                    _propagate_results(resolved_df, merged_df).select(
                        resolved_df.columns
                    )
                )
            )
        result_df = _propagate_results(resolved_df, members).select(
            "doc_id",
            "keep_id",
            F.col("copies").alias("group_size"),
            (F.col("row_no") == F.col("keep_row")).alias("kept"),
            "text_sha256",
            "text_hash",
        )
        return materialize(result_df)


def drop_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    result_df = find_exact_duplicates(docs, fold_case, id_col=id_col, text_col=text_col)
    return select_documents_by_key(docs, result_df.filter("kept"), id_col, text_col)


def _group_and_spill(
    records_df: DataFrame, group_fn: Callable, work: Workspace
) -> DataFrame:
    """Apply ``group_fn`` per partition and spill the output. ``size`` is null if the text is."""
    grouped_df = records_df.select(*_INPUT_COLUMNS).mapInArrow(group_fn, _SPILL_SCHEMA)
    size = F.octet_length("text") + F.lit(RECORD_BYTES).cast("long")
    return work.keep(
        grouped_df.withColumns({"size": size, "content": F.xxhash64("text")})
    )


def _in_buckets(
    spill_df: DataFrame, pending_bytes: int, table_bytes: int, key: Column
) -> DataFrame:
    """Repartition unresolved records by ``key`` into buckets sized to fit one hash table."""
    min_partitions = math.ceil(pending_bytes / (table_bytes * PLANNED_LOAD))
    parallelism = spill_df.sparkSession.sparkContext.defaultParallelism
    return spill_df.filter(F.isnotnull("size")).repartition(
        max(min_partitions, parallelism), key
    )


def _preaggregate_skewed_groups(
    spill_df: DataFrame, table_bytes: int, work: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Pre-aggregate skewed groups with salting until no group would overflow a bucket.

    Returns the remaining records and, for each pass, the records that were merged into another.
    Only skewed groups are shuffled, and each pass leaves one record per salt.
    """
    candidates_df = spill_df.filter(F.isnotnull("size"))
    unskewed_df = spill_df.limit(0)
    merged_dfs = []
    num_salts = F.ceil(
        F.least(F.count("*") / MIN_FAN_IN, F.sum("size") / table_bytes)
    ).alias("salts")
    # Hash collisions can look like skew but never merge, so stop once a pass merges nothing.
    while not merged_dfs or not merged_dfs[-1].isEmpty():
        group_stats_df = candidates_df.groupBy("content").agg(
            num_salts, F.sum("size").alias("bytes")
        )
        skewed_keys_df = work.keep(group_stats_df.filter(F.col("salts") > 1))
        skewed_bytes = skewed_keys_df.agg(F.sum("bytes")).first()[0]
        if not skewed_bytes:
            break
        joined_df = skew_aware_lookup(
            candidates_df, skewed_keys_df.drop("bytes"), ["content"], "left"
        )
        unskewed_df = unskewed_df.unionByName(
            joined_df.filter(F.isnull("salts")).drop("salts")
        )
        salted_key = F.xxhash64(
            "content", F.pmod(F.xxhash64("row_no", "salts"), F.col("salts"))
        )
        bucketed_df = _in_buckets(
            joined_df.filter(F.isnotnull("salts")),
            skewed_bytes,
            table_bytes,
            salted_key,
        )
        dedup_fn = partial(_deduplicate_sorted_runs, table_bytes=table_bytes)
        grouped_df = _group_and_spill(
            bucketed_df.sortWithinPartitions("content"), dedup_fn, work
        )
        merged_dfs.append(grouped_df.filter(F.isnull("size")))
        candidates_df = grouped_df.filter(F.isnotnull("size"))
    return unskewed_df.unionByName(candidates_df), merged_dfs


def _propagate_results(resolved_df: DataFrame, members: DataFrame) -> DataFrame:
    """Join each member to its representative's result. Fan-out is at most one table of rows."""
    member_keys_df = members.select(
        "row_no", "doc_id", "text_hash", F.col("keep_row").alias("record")
    )
    return member_keys_df.join(
        resolved_df.withColumnRenamed("row_no", "record"), "record"
    )


class ContentHashTable:
    """A linear-probing hash table that groups records by full text, at a load factor <= 0.5."""

    def __init__(self, max_bytes: int) -> None:
        self.free_bytes = max_bytes
        self.groups: list[tuple[bytes, list[DedupRecord]]] = []
        self._slots = [None] * (2 * (max_bytes // RECORD_BYTES + 1))

    def add(self, record: DedupRecord) -> bool:
        """Add a record to its group. Return False if the text is new and the table is full."""
        slot = xxhash.xxh3_64_intdigest(record.text) % len(self._slots)
        while (group := self._slots[slot]) and group[0] != record.text:
            slot = (slot + 1) % len(self._slots)
        if group is None:
            if self.groups and self.free_bytes <= 0:
                return False
            group = self._slots[slot] = (record.text, [])
            self.groups.append(group)
            self.free_bytes -= len(record.text)
        group[1].append(record._replace(text=None))
        self.free_bytes -= RECORD_BYTES
        return True

    def results(self, final: bool) -> Iterator[DedupRecord]:
        """Yield each record with its group's survivor, which retains the text unless ``final``."""
        for text, records in self.groups:
            survivor = max(records, key=_record_priority)
            copies = sum(record.copies for record in records)
            digest = hashlib.sha256(text).hexdigest() if final else None
            for record in records:
                retained_text = text if record is survivor and not final else None
                yield DedupRecord(
                    *record[:3],
                    copies,
                    retained_text,
                    survivor.row_no,
                    survivor.doc_id,
                    digest,
                )


def _record_priority(record: DedupRecord) -> tuple:
    return (
        record.doc_id is not None,
        record.doc_id or 0,
        record.text_hash,
        record.row_no,
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], fold_case: bool, table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group duplicates within an input partition, flushing the hash table whenever it fills."""
    table = ContentHashTable(table_bytes)
    for record in _batches_to_records(batches):
        table.add(record._replace(text=record.text.lower()) if fold_case else record)
        if table.free_bytes <= 0:
            yield from _records_to_batches(table.results(final=False))
            table = ContentHashTable(table_bytes)
    yield from _records_to_batches(table.results(final=False))


def _deduplicate_sorted_runs(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group adjacent duplicates, flushing the hash table only between distinct texts."""
    table = ContentHashTable(table_bytes)
    for record in _batches_to_records(batches):
        while not table.add(record):
            yield from _records_to_batches(table.results(final=False))
            table = ContentHashTable(table_bytes)
    yield from _records_to_batches(table.results(final=False))


def _resolve_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve the groups that fit in one hash table and spill all records of the other groups."""
    table = ContentHashTable(table_bytes)
    yield from _records_to_batches(
        record for record in _batches_to_records(batches) if not table.add(record)
    )
    yield from _records_to_batches(table.results(final=True))


def _batches_to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[DedupRecord]:
    for batch in split_batches_by_size(batches):
        yield from map(
            DedupRecord, *(batch[name].to_pylist() for name in _INPUT_COLUMNS)
        )


def _records_to_batches(records: Iterable[DedupRecord]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += len(record.text or b"") + RECORD_BYTES
        if buffer_bytes >= BATCH_BYTES:
            yield to_record_batch(buffer, _SPILL_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer, _SPILL_SCHEMA)
