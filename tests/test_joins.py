"""Tests for merge_join, checked against a nested-loop reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from examlake.operators import joins, skew
from examlake.operators.joins import (
    JOIN_TYPES,
    JoinKeyStats,
    compute_join_key_stats,
    merge_join,
)
from tests.support.compare import assert_same_rows, collect_records


def nested_loop_join(left, right, left_on, right_on, how):
    null_row = dict.fromkeys(left.columns + right.columns)
    left_rows = collect_records(left)
    right_rows = collect_records(right)

    def keys_match(left_row, right_row):
        return [left_row[key] for key in left_on] == [
            right_row[key] for key in right_on
        ]

    rows = [
        b | a if how == "right" else a | b
        for a in left_rows
        for b in right_rows
        if keys_match(a, b)
    ]
    if how in ("left", "outer"):
        rows += [a for a in left_rows if not any(keys_match(a, b) for b in right_rows)]
    if how in ("right", "outer"):
        rows += [b for b in right_rows if not any(keys_match(a, b) for a in left_rows)]
    return [null_row | row for row in rows]


@pytest.fixture(scope="module")
def sides(spark):
    """Return join inputs with keys skewed on the left, right or both sides, plus unmatched keys."""
    rng = random.Random(3)
    key_counts = {
        "a": (40, 1),
        "b": (2, 40),
        None: (9, 9),
        "": (30, 0),
        "c": (0, 30),
        "d": (1, 1),
    }
    key_counts |= {"e": (1, 0), "f": (0, 1)}

    def make_side(index, side_column):
        rows = [
            (key, 1, rng.choice([None, side_column]), rng.randrange(3))
            for key, counts in key_counts.items()
            for _ in range(counts[index])
        ]
        rows.append(("d", None, side_column, 0))
        return spark.createDataFrame(
            rows, f"k string, n int, shared string, `{side_column}` int"
        )

    return make_side(0, "only.left"), make_side(1, "only right")


def test_shared_column_precedence_by_join_type(spark):
    left = spark.createDataFrame(
        [(1, "l1"), (2, "l2"), (None, "l3")], "k int, v string"
    )
    right = spark.createDataFrame(
        [(1, "r1"), (1, None), (3, "r3"), (None, "r4")], left.schema
    )
    matched_rows = [(1, "r1"), (1, None), (None, "r4")]
    expected = {
        "inner": matched_rows,
        "left": [*matched_rows, (2, "l2")],
        "outer": [*matched_rows, (2, "l2"), (3, "r3")],
        "right": [(1, "l1"), (1, "l1"), (None, "l3"), (3, "r3")],
    }
    for how, rows in expected.items():
        assert_same_rows(merge_join(left, right, ["k"], how=how), rows)


@pytest.mark.parametrize("heavy_rows", [3, 10_000])
@pytest.mark.parametrize("hashed", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_merge_join_matches_nested_loop_join(sides, how, hashed, heavy_rows):
    joined_df = merge_join(
        *sides, ["k", "n"], how=how, left_is_smaller=hashed, heavy_rows=heavy_rows
    )
    assert_same_rows(joined_df, nested_loop_join(*sides, ["k", "n"], ["k", "n"], how))


def test_join_is_correct_when_skewed_keys_exceed_broadcast_limit(sides, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    joined_df = merge_join(*sides, ["k"], how="outer", heavy_rows=3)
    assert_same_rows(joined_df, nested_loop_join(*sides, ["k"], ["k"], "outer"))


def test_differently_named_join_keys_are_both_kept(sides):
    left = sides[0]
    right = sides[1].withColumnsRenamed({"k": "code", "n": "number"})
    join_keys = ["k", "n"], ["code", "number"]
    joined_df = merge_join(left, right, *join_keys, how="outer", heavy_rows=3)
    assert_same_rows(joined_df, nested_loop_join(left, right, *join_keys, "outer"))


def test_shuffled_hash_join_is_used_only_within_row_limit(sides, monkeypatch, capsys):
    for limit, expect_hash_join in ((1000, True), (1, False)):
        monkeypatch.setattr(joins, "MAX_HASHED_ROWS", limit)
        merge_join(*sides, ["k"], how="left", left_is_smaller=True).explain()
        assert ("ShuffledHashJoin" in capsys.readouterr().out) == expect_hash_join


def test_precomputed_key_stats_skip_count_without_changing_result(spark, sides):
    key_stats = compute_join_key_stats(*sides, ["k"], ["k"], heavy_rows=3)
    assert key_stats.left_rows == sides[0].count()
    for stats in (key_stats, JoinKeyStats()):
        joined_df = merge_join(*sides, ["k"], how="outer", census=stats)
        assert_same_rows(joined_df, nested_loop_join(*sides, ["k"], ["k"], "outer"))
    unreadable_df = spark.range(1).select(
        F.raise_error("was read").cast("string").alias("k")
    )
    merge_join(
        unreadable_df,
        unreadable_df,
        ["k"],
        how="left",
        left_is_smaller=True,
        census=key_stats,
    )


def test_self_join(sides):
    left = sides[0]
    joined_df = merge_join(left, left, ["k"], heavy_rows=3)
    assert_same_rows(joined_df, nested_loop_join(left, left, ["k"], ["k"], "inner"))


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_skewed_key_is_spread_across_partitions(spark, value, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    left = spark.range(1).select(F.lit("heavy").alias("k"))
    right = spark.range(0, 64_000, 1, 64).select(
        F.lit("heavy").alias("k"), F.expr(value)
    )
    joined_df = merge_join(left, right, ["k"], how="left", heavy_rows=1000)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 3


@pytest.mark.parametrize(
    ("left_on", "right_on", "how", "error"),
    [
        (["text"], ["text"], "cross", ValueError),
        ([], [], "inner", ValueError),
        (["text", "id"], ["text"], "inner", ValueError),
        (["text"], ["absent"], "inner", ValueError),
        ("text", "text", "inner", TypeError),
        ({"left": ["text"]}, None, "inner", TypeError),
        (["text"], ["id"], "inner", TypeError),
    ],
)
def test_invalid_arguments_raise_before_reading_data(
    spark, left_on, right_on, how, error
):
    unreadable_df = spark.range(1).withColumn(
        "text", F.raise_error("was read").cast("string")
    )
    with pytest.raises(error):
        merge_join(unreadable_df, unreadable_df, left_on, right_on, how)
