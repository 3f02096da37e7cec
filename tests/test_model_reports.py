"""Errors, scores and findings of the models, worked out by hand; group choice of the variance tests."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators import models
from marketlens.operators.findings import findings_summary
from marketlens.operators.profiling import binned_counts
from marketlens.plans import jobs


@pytest.fixture
def scaled(spark):
    """Rows whose only feature that counts is the first one, and what a fit would give."""
    z = ", ".join(f"z_{c} double" for c in models.FEATURES)
    rest = [0.0] * (len(models.FEATURES) - 1)
    rows = [("o1", 1, "test", 3, 1.0, *rest), ("o2", 1, "test", 1, -1.0, *rest), ("o3", 1, "test", 1, 0.0, *rest), ("o4", 1, "train", 9, 5.0, *rest)]
    weights = [("intercept", 1.0), (models.FEATURES[0], 2.0), *((c, 7.0) for c in models.FEATURES[1:])]
    return (spark.createDataFrame(rows, f"order_id string, order_item_id long, split string, label int, {z}"),
            spark.createDataFrame(weights, "term string, coefficient double"))


def test_residuals_and_errors_of_test_rows(scaled):
    residuals = models.regression_residuals(*scaled)
    assert {r.order_id: (r.actual, r.predicted, r.residual) for r in residuals.collect()} == {
        "o1": (3, 3.0, 0.0), "o2": (1, -1.0, 2.0), "o3": (1, 1.0, 0.0)}
    row = models.regression_metrics(residuals).first()
    assert (row.n_test, row.mse, row.rmse) == (3, pytest.approx(4 / 3), pytest.approx(math.sqrt(4 / 3)))
    assert row.r2 == pytest.approx(1 - 4 / (8 / 3))


def test_satisfaction_scores_and_their_histogram(scaled):
    data, weights = scaled
    scores = models.satisfaction_scores(data.withColumn("label", (F.col("label") > 1).cast("int")), weights)
    got = {r.order_id: (r.label, r.probability, r.prediction) for r in scores.collect()}
    chance = lambda x: pytest.approx(1 / (1 + math.exp(-x)))
    assert got == {"o1": (1, chance(3), 1), "o2": (0, chance(-1), 0), "o3": (0, chance(1), 1)}
    bins = binned_counts(scores.select("label", F.col("probability").alias("value")), ["label"], 4).collect()
    assert {k: sum(1 for r in bins if r.label == k) for k in (0, 1)} == {0: 4, 1: 4}


def test_reviewed_rows_only(spark):
    columns = ", ".join(f"{c} double" for c in models.FEATURES)
    rows = [(score, *[1.0] * len(models.FEATURES)) for score in (5.0, 2.0, None)]
    df = spark.createDataFrame(rows, f"avg_review_score double, {columns}")
    assert sorted(r.label for r in models.satisfaction_rows(df).collect()) == [0, 0, 1]
    assert sorted(r.label for r in models.satisfaction_rows(df, reviewed_only=True).collect()) == [0, 1]


def test_findings(spark):
    screen = spark.createDataFrame([("price", True), ("freight_value", False), ("avg_review_score", None)], "column_name string, normal boolean")
    pairs = spark.createDataFrame([("a", "b", 0.6), ("a", "c", -0.9), ("b", "c", 0.7), ("c", "d", 0.51)], "col_x string, col_y string, r double")
    metrics = spark.createDataFrame([(0.12345,)], "r2 double")
    assert {r.finding: r.value for r in findings_summary(screen, pairs, metrics).collect()} == {
        "normal_variables": "price", "non_normal_variables": "freight_value, avg_review_score", "strong_pair_count": "4",
        "top_strong_pairs": "a-c, b-c, a-b", "regression_r2": "0.1234"}


@pytest.mark.parametrize("job, group, value, k", [
    (jobs.anova_payment, "dominant_payment_type", "total_payment_value", 4), (jobs.anova_state, "customer_state", "avg_review_score", 5)])
def test_variance_tests_compare_the_most_frequent_groups(spark, data_root, job, group, value, k):
    data = f"{data_root}/sf0.001"
    rows = jobs.item_master(spark, data).select(group, value).toPandas()
    top = rows[group].value_counts().rename_axis("g").reset_index(name="n").sort_values(["n", "g"], ascending=[False, True])["g"][:k]
    kept = rows[rows[group].isin(top) & rows[value].notna()]
    kept = kept[kept[value] > 0] if value == "avg_review_score" else kept
    parts = [part[value] for _, part in kept.groupby(group)]
    between = sum(len(p) * (p.mean() - kept[value].mean()) ** 2 for p in parts) / (len(parts) - 1)
    within = sum(((p - p.mean()) ** 2).sum() for p in parts) / (len(kept) - len(parts))
    assert job(spark, data).first().f_stat == pytest.approx(between / within)
