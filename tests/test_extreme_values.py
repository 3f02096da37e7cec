"""Very large and infinite values, the split bound, and inputs that change or come as folders."""

import math

import pytest
from pyspark.sql import functions as F
from marketlens.functions.numeric import exact_avg, exact_sum
from marketlens.operators.models import holdout_split
from marketlens.operators.ranks import exact_quantiles
from marketlens.plans import jobs

INF = float("inf")


def test_sums_and_means_keep_very_large_and_infinite_values(spark):
    rows = [("a", 1e27), ("a", 2.0), ("b", INF), ("b", 1.0), ("c", 0.1), ("c", 0.2), ("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s"), exact_avg("v").alias("m"))
    got = {r.k: (r.s, r.m) for r in df.collect()}
    assert got == {"a": (1e27 + 2, (1e27 + 2) / 2), "b": (INF, INF), "c": (0.3, 0.15), "d": (0.0, None)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_cover_the_whole_range_of_doubles(spark, partitions):
    values = {"large": [9e25] * 20, "tiny": [4e-13] * 4, "cents": [0.01] * 1000 + [1e11] * 3, "both ways": [1e300, 5.0, -1e300],
              "thirds": [1 / 3] * 300}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got["large"] == pytest.approx(1.8e27, rel=1e-14)
    assert got["tiny"] == pytest.approx(1.6e-12, rel=1e-14)
    assert got["cents"] == 3e11 + 10
    assert got["both ways"] in (0.0, 5.0)
    assert got["thirds"] == pytest.approx(100, rel=1e-15)


def test_quantiles_with_infinities(spark):
    df = spark.createDataFrame([(x,) for x in (-INF, 1.0, 3.0, 5.0, INF)], "v double")
    row = exact_quantiles(df, "v", {"low": 0.0, "q1": 0.25, "mid": 0.5, "high": 1.0}).first()
    assert tuple(row) == (-INF, 1.0, 3.0, INF)


def test_split_bound_is_not_cut_to_a_whole_number(spark, monkeypatch):
    monkeypatch.setattr("marketlens.operators.models.sample_hash", lambda *keys, seed: F.col("h"))
    df = spark.createDataFrame([(858993458,), (858993459,), (858993460,)], "h long")
    assert [r.split for r in holdout_split(df, ["h"]).orderBy("h").collect()] == ["test", "test", "train"]


def test_streams_read_folders_and_results_follow_their_input(spark, data_root, tmp_path):
    orders = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    path = f"{tmp_path}/shop_orders.parquet"
    orders.limit(100).repartition(3).write.parquet(path)
    first = jobs.clean_orders(spark, str(tmp_path)).count()
    assert jobs.order_stream_ingest(spark, str(tmp_path)).count() == first
    orders.write.mode("append").parquet(path)
    later = jobs.clean_orders(spark, str(tmp_path)).count()
    assert later > first
    assert jobs.order_stream_ingest(spark, str(tmp_path)).count() == later
