"""Samples of many groups, sample sizes of the tests, joins on missing keys and narrowed types, by hand or by brute force."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from marketlens.operators import basic, masters, profiling, stats


@pytest.fixture(scope="module")
def sales(spark):
    """Groups of 1 to 4,000 rows, the largest with over half of all, and rows without a group."""
    sizes = {"a": 1, "b": 2, "c": 50, "d": 51, "e": 900, "f": 4000, None: 70}
    rows = [(g, f"{g}{i}", i, float(i * i % 97)) for g, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "g string, order_id string, order_item_id long, price double").repartition(5).cache()


def smallest_hashes(rows, n):
    digest = lambda r: hashlib.md5(f"42:{r.order_id}:{r.order_item_id}".encode()).hexdigest()[:8]
    return sorted(rows, key=lambda r: (digest(r), r.order_id))[:n]


def test_samples_of_groups_hold_the_smallest_hashes(sales):
    want, got = defaultdict(list), defaultdict(set)
    for r in sales.where("g IS NOT NULL").collect():
        want[r.g].append(r)
    for r in basic.sample_groups(sales, 50, ["g"], ["order_id", "order_item_id"]).collect():
        got[r.g].add(r.order_id)
    assert got == {g: {r.order_id for r in smallest_hashes(rows, 50)} for g, rows in want.items()}


def test_sample_sizes_of_rank_test_and_trend_line(sales):
    df = sales.where("g IN ('e', 'f')").withColumn("flag", (F.col("g") == "f").cast("int"))
    few = stats.mann_whitney(df, "flag", "price", cap=1000).first()
    assert (few.n_card, few.n_other) == (1000, 900)
    line = df.withColumn("twice", F.col("price") * 2 + 1)
    row = stats.trend_line(line, "price", "twice", cap=300).first()
    assert (row.n, row.slope, row.intercept) == (300, pytest.approx(2), pytest.approx(1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_missing_keys_match_on_request_only(spark, how):
    left = spark.createDataFrame([("k", 1), (None, 2), (None, 3), ("x", 4)], "key string, a int")
    right = spark.createDataFrame([("k", 10), (None, 20), (None, 30)], "key string, b int")
    rows = lambda nulls_match: {tuple(r) for r in masters.match(left, right, "key", how, nulls_match).collect()}
    alone = {("x", 4, None)} if how == "left" else set()
    assert rows(True) == {("k", 1, 10), *((None, a, b) for a in (2, 3) for b in (20, 30))} | alone
    assert rows(False) == {("k", 1, 10)} | alone | ({(None, 2, None), (None, 3, None)} if how == "left" else set())


def test_narrowing_keeps_what_a_whole_number_type_cannot_hold(spark):
    df = spark.createDataFrame([(1.0, 1e19, float("inf"), 7), (2.0, None, 3.0, 8)], "a double, b double, c double, d long")
    narrow = profiling.apply_narrow_types(df, profiling.narrow_types(df))
    assert dict(narrow.dtypes) == {"a": "bigint", "b": "double", "c": "double", "d": "int"}
    assert [tuple(r) for r in narrow.orderBy("a").collect()] == [(1, 1e19, float("inf"), 7), (2, None, 3.0, 8)]


def test_columns_per_type_and_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 3, None), (3, None, "y")], "a long, b long, c string")
    assert [tuple(r) for r in profiling.type_counts(df).collect()] == [("bigint", 2), ("string", 1)]
    assert [(r.column_name, r.null_count) for r in profiling.null_profile(df, affected_only=True).collect()] == [("b", 2), ("c", 1)]


def test_preview_and_most_frequent_groups(spark):
    df = spark.createDataFrame([("b", 3), ("a", 1), ("b", 2), ("c", 5), ("c", 4), ("a", 0), ("b", 9), (None, 7)], "k string, v int")
    assert [r.v for r in basic.preview(df, ["v"], 3).collect()] == [0, 1, 2]
    assert {r.k for r in stats.keep_top_groups(df, "k", 2).collect()} == {"a", "b"}


def test_sketched_profiles(sales):
    row = profiling.approx_numeric_profile(sales, ["price"]).first()
    values = sorted(r.price for r in sales.collect())
    assert (row["count"], row["min"], row["max"]) == (len(values), values[0], values[-1])
    assert values[int(0.49 * len(values))] <= row.p50 <= values[int(0.51 * len(values))]
    seen = profiling.approx_distinct_overview(sales, ["order_id", "g"]).collect()
    assert [r.exact_rows for r in seen] == [5074, 5004]
    assert seen[0].approx_distinct == pytest.approx(5074, rel=0.05) and seen[1].approx_distinct == 6
