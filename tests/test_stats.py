import math

import pytest
from pyspark.sql import functions as F
from marketlens.operators import stats


@pytest.fixture
def xy(spark):
    x = [1.0, 2.0, 2.0, 4.0, 5.0, None, 3.0]
    y = [2.0, 1.0, 4.0, 4.0, 9.0, 3.0, None]
    return spark.createDataFrame(list(zip(x, y, [5.0] * 7)), "x double, y double, c double")


def test_pearson_and_spearman_pairwise_complete(xy):
    p = {(r.col_x, r.col_y): r.r for r in stats.pearson_matrix(xy, ["x", "y", "c"]).collect()}
    s = {(r.col_x, r.col_y): r.r for r in stats.spearman_matrix(xy, ["x", "y", "c"]).collect()}
    assert p[("x", "y")] == pytest.approx(0.839161, abs=1e-6) and p[("y", "x")] == p[("x", "y")]
    assert s[("x", "y")] == pytest.approx(0.763158, abs=1e-6)
    assert p[("x", "c")] is None and s[("c", "c")] is None


def test_anova(spark):
    rows = [(g, float(v)) for g, vs in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (6, 7, 8))) for v in vs]
    r = stats.one_way_anova(spark.createDataFrame(rows, "g string, v double"), "g", "v").first()
    assert (r.f_stat, r.df_between, r.df_within) == (pytest.approx(21.0), 2, 6)
    assert r.p_value == pytest.approx(1 / 512)


def test_chi_square(spark):
    rows = [("p", "s1", 10), ("p", "s2", 0), ("p", "s3", 10), ("q", "s1", 0), ("q", "s2", 10), ("q", "s3", 10)]
    cells = spark.createDataFrame(rows, "payment_type string, sentiment string, row_count long")
    r = stats.chi_square(cells, "payment_type", "sentiment").first()
    assert (r.statistic, r.dof) == (pytest.approx(20.0), 2)
    assert r.p_value == pytest.approx(math.exp(-10))


def test_crosstab_fills_zero_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "p string, s string")
    got = {(r.p, r.s): r.row_count for r in stats.crosstab(df, "p", "s").collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1}


def test_mann_whitney_u(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 2.0), (0, 2.0), (0, 3.0)]
    r = stats.mann_whitney(spark.createDataFrame(rows, "f int, v double"), "f", "v").first()
    assert r.u_stat == 1.0 and (r.n_card, r.n_other) == (3, 2)
    assert (r.median_card, r.median_other) == (2.0, 2.5)


def test_normality_and_qq_on_sample(spark):
    df = spark.range(0, 200).select(
        F.col("id").cast("string").alias("order_id"), F.lit(1).cast("long").alias("order_item_id"),
        F.sin(F.col("id")).alias("price"),
    )
    screen = stats.normality_screen(df, ["price"], cap=50).first()
    assert screen.n == 50 and 0 < screen.w_stat <= 1
    qq = stats.qq_points(df, ["price"], cap=40).collect()
    assert len(qq) == 40 and qq[0].theoretical < 0 < qq[-1].theoretical
