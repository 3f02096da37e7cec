import numpy as np
import pandas as pd
import pytest

from marketlens.operators import models


def _scaled(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    feats = {f: rng.normal(size=n) for f in models.FEATURES}
    score = 3 + 0.5 * feats["price"] - 0.8 * feats["delivery_time_days"] + rng.normal(size=n)
    pdf = pd.DataFrame({"order_id": [f"o{i}" for i in range(n)], "order_item_id": 1, **feats})
    pdf["label"] = score
    df = models.standardize(models.holdout_split(spark.createDataFrame(pdf)))
    return df, df.toPandas()


def test_ols_matches_least_squares(spark):
    df, pdf = _scaled(spark)
    coef = {r.term: r.coefficient for r in models.fit_linear(df, "label").collect()}
    train = pdf[pdf.split == "train"]
    X = np.column_stack([np.ones(len(train))] + [train[f"z_{f}"] for f in models.FEATURES])
    beta = np.linalg.lstsq(X, train["label"], rcond=None)[0]
    assert [coef[t] for t in ["intercept", *models.FEATURES]] == pytest.approx(beta, abs=1e-8)


def test_logistic_matches_newton_solution(spark):
    df, pdf = _scaled(spark)
    df = df.withColumn("label", (df["label"] > 3).cast("int"))
    coef = {r.term: r.coefficient for r in models.fit_logistic(df, "label").collect()}
    train = pdf[pdf.split == "train"]
    X = np.column_stack([np.ones(len(train))] + [train[f"z_{f}"] for f in models.FEATURES])
    y = (train["label"] > 3).astype(float).to_numpy()
    b = np.zeros(X.shape[1])
    pen = np.diag([0.0] + [1.0] * (X.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (p - y) + pen @ b
        hess = X.T @ (X * (p * (1 - p))[:, None]) + pen
        b -= np.linalg.solve(hess, grad)
    assert [coef[t] for t in ["intercept", *models.FEATURES]] == pytest.approx(b, abs=1e-4)


def test_no_fit_with_too_few_rows(spark):
    df, _ = _scaled(spark, n=100)
    assert models.fit_linear(df, "label").count() == 0


def test_classification_report(spark):
    rows = [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)]
    scores = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.class_label: r for r in models.classification_report(scores).collect()}
    assert got["1"].precision == pytest.approx(2 / 3) and got["1"].recall == pytest.approx(2 / 3)
    assert got["0"].precision == pytest.approx(1 / 2) and got["0"].support == 2
    assert got["accuracy"].f1 == pytest.approx(3 / 5) and got["weighted avg"].support == 5
