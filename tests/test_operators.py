"""Tests for the DataFrame operators, with and without key skew.

Covers cogrouping, ranking, outlier trimming, connected components, parsing and quality rules.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from examlake.operators import components, skew
from examlake.operators.cogroup import cogroup
from examlake.operators.joins import skew_aware_lookup
from examlake.operators.parsing import LineLayout, parse_lines
from examlake.operators.quality import apply_rules, passes_all_rules
from examlake.operators.ranking import histogram, order_statistics
from examlake.operators.trimming import trim_outliers
from tests.support.brute_force import nulls_first, sigma_clip
from tests.support.builders import day
from tests.support.compare import assert_same_rows

WITH_AND_WITHOUT_SKEW = pytest.mark.parametrize(
    "heavy_rows", [5, 10_000], ids=["heavy", "ordinary"]
)


@pytest.fixture(autouse=True)
def many_slices(set_conf):
    """Disable AQE coalescing, which would hide partition boundary bugs on these small inputs."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_histogram(spark, groups):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return histogram(
        spark.createDataFrame(rows, "k string, v double"), ["k"], F.col("v")
    )


@WITH_AND_WITHOUT_SKEW
def test_cogroup_pages_are_sorted_and_complete(spark, heavy_rows):
    rng = random.Random(4)
    key_counts = {"a": (100, 3), None: (7, 60), "": (0, 14), "b": (2, 0)}
    tables = [
        [
            (
                key,
                rng.choice([None, "", "x", "x", "x", "é"]),
                rng.choice([None, 1, 1, 2]),
            )
            for key, counts in key_counts.items()
            for _ in range(counts[side])
        ]
        for side in (0, 1)
    ]
    expected = []
    for key, counts in key_counts.items():
        sorted_groups = [
            sorted((r[1:] for r in rows if r[0] == key), key=nulls_first)
            for rows in tables
        ]
        for start in range(0, max(counts), 7):
            expected.append(
                (key, start // 7, *(rows[start : start + 7] for rows in sorted_groups))
            )
    left, right = (
        spark.createDataFrame(rows, "k string, s string, n int") for rows in tables
    )
    assert_same_rows(
        cogroup({"one": left, "other": right}, ["k"], 7, heavy_rows), expected
    )


@WITH_AND_WITHOUT_SKEW
def test_order_statistics_are_exact(spark, heavy_rows):
    rng = random.Random(5)
    groups = {
        None: rng.choices(range(-50, 50), k=301),
        "a": [2, 1],
        "b": [7] * 40 + [*range(9)],
    }
    ranks = {
        "least": lambda size: F.lit(1),
        "third": lambda size: F.ceil(size / 3),
        "greatest": lambda size: size,
    }
    expected = [
        (
            key,
            len(values),
            min(values),
            sorted(values)[(len(values) - 1) // 3],
            max(values),
        )
        for key, values in groups.items()
    ]
    actual_df = order_statistics(
        make_histogram(spark, groups), ["k"], ranks, heavy_rows
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("heavy_rows", [1, 10_000], ids=["heavy", "ordinary"])
def test_trim_outliers_matches_exact_sigma_clipping(spark, heavy_rows):
    rng = random.Random(6)
    groups = {
        None: [round(rng.gauss(100, 5), 1) for _ in range(300)] + [1e20, 900, -50],
        "needs more passes than allowed": [1] * 40
        + [100**power for power in range(1, 8)],
        "exactly on the limit": [0.1] * 27 + [0.7] * 3,
        "constant": [0.1] * 33,
    }
    actual_df = trim_outliers(make_histogram(spark, groups), ["k"], 3, 4, heavy_rows)
    assert_same_rows(
        actual_df,
        [(key, *sigma_clip(values, passes=4)) for key, values in groups.items()],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(7)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, node) for node in range(2000, 2400)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    component_by_node = defaultdict(set)
    for edge in edges:
        merged = component_by_node[edge[0]] | component_by_node[edge[1]] | set(edge)
        component_by_node.update(dict.fromkeys(merged, merged))
    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda e: iterations.append(1) or small_star(e)
    )

    actual_df = components.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )

    assert_same_rows(
        actual_df,
        [(node, min(ids)) for node, ids in component_by_node.items() if len(ids) > 1],
    )
    assert len(iterations) <= 12


def test_salt_is_independent_of_row_order_within_partition(spark):
    df = spark.range(0, 500, 1, 4)
    reordered_df = df.sortWithinPartitions(F.desc("id"))
    assert_same_rows(
        *(d.withColumn("salt", skew.salt(d, F.lit(7))) for d in (df, reordered_df))
    )


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "salted"])
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert skew.is_broadcastable(lookup_df) == bool(limit)
    assert not skew.is_broadcastable(lookup_df.withColumn("long", F.lit("x" * 1000)))
    expected = [("a", 1), ("a", 1), (None, 2), ("b", None)]
    assert_same_rows(skew_aware_lookup(df, lookup_df, ["k"], "left"), expected)


def test_parse_lines_supports_custom_layout(spark):
    # The last line is deliberately invalid UTF-8.
    lines = [b'"a;;1/3/2020;extra', b"a;2/3/2020;", b"a;1/3/2020;x", b"a;x", b"\xe3;"]
    df = spark.createDataFrame([(line,) for line in lines], "line binary")
    layout = LineLayout(
        ("name", "since", "until"), dates=("since", "until"), delimiter=";"
    )
    assert_same_rows(
        parse_lines(df, F.col("line"), layout).drop("line"),
        [
            ('"a', None, day(0), None),
            ("a", day(1), None, None),
            (None, None, None, "bad_date"),
            (None, None, None, "short_line"),
            (None, None, None, "bad_utf8"),
        ],
    )


def test_null_rule_result_fails_and_rejected_rows_stay_rejected(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "n int")
    rules = {"small": F.col("n") > 1}
    assert_same_rows(df.filter(passes_all_rules(rules)), [(2,), (3,)])
    assert_same_rows(
        apply_rules(apply_rules(df, rules), {"large": F.col("n") < 3}),
        [
            (1, "rejected", ["small"]),
            (2, "hot", []),
            (3, "rejected", ["large"]),
            (None, "rejected", ["small", "large"]),
        ],
    )


@WITH_AND_WITHOUT_SKEW
def test_aggregate_by_keys_matches_plain_aggregation(spark, heavy_rows):
    def count_values(input_df):
        return input_df.groupBy("key", "value").count()

    keys = [None] * 20 + ["a"] * 20 + ["b", "b", "c", ""]
    df = spark.createDataFrame(
        [(key, n // 2) for n, key in enumerate(keys)], ["key", "value"]
    )
    assert_same_rows(
        skew.aggregate_by_keys(df, ["key"], count_values, heavy_rows), count_values(df)
    )
