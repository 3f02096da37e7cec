"""Correlations of many columns, comment sentiment, row audit and CSV extracts, over small rows made up for the test."""

import json

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import audit, lanes, stats
from marketlens.operators.comments import comment_sentiment
from marketlens.plans import jobs


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5)) + [0, 1e6, 5, 0, 0]
    x[:, 2] += x[:, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 4] = 7.0
    frame = pd.DataFrame(x, columns=list("abcde"))
    frame["f"] = frame["a"]
    frame.loc[frame.index[frame["b"].notna()][0], "f"] = np.inf
    rows = stats.correlations(spark.createDataFrame(frame).repartition(7), list("abcdef")).toPandas()
    assert len(rows) == 36
    expected = frame.drop(columns="f").corr()
    for row in rows.itertuples():
        assert row.n == (frame[row.col_x].notna() & frame[row.col_y].notna()).sum()
        if "e" in (row.col_x, row.col_y) or {row.col_x, row.col_y} in ({"f"}, {"f", "b"}):
            assert pd.isna(row.r)
        elif "f" not in (row.col_x, row.col_y):
            assert row.r == pytest.approx(expected.loc[row.col_x, row.col_y], abs=1e-9)
    assert stats.correlations(spark.createDataFrame(frame).limit(0), ["a", "b"]).where("n = 0 AND r IS NULL").count() == 4


def test_comment_sentiment_is_the_penalized_optimum(spark):
    texts = [("Bom, muito BOM!", 5.0), ("ruim", 1.0), ("muito ruim", 2.0), ("bom", 4.0), ("bom ruim", 3.0), ("", 5.0), ("novo bom", None), ("...", None)]
    rows = [(str(i), "o", s, t) for i, (t, s) in enumerate(texts)]
    schema = "review_id string, order_id string, review_score double, review_comment_message string"
    got = {int(r.review_id): r.satisfaction for r in comment_sentiment(spark.createDataFrame(rows, schema)).collect()}
    words = [{"bom", "muito"}, {"ruim"}, {"muito", "ruim"}, {"bom"}, {"bom", "ruim"}, set(), {"bom"}, set()]
    x = np.array([[1, *(w in have for w in ("bom", "muito", "ruim"))] for have in words], dtype=float)
    y, b, ridge = np.array([1, 0, 0, 1, 0, 1]), np.zeros(4), np.diag([0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[:6] @ b))
        b -= np.linalg.solve(x[:6].T @ (x[:6] * (p * (1 - p))[:, None]) + ridge, x[:6].T @ (p - y) + ridge @ b)
    assert [got[i] for i in range(8)] == pytest.approx(list(1 / (1 + np.exp(-x @ b))), abs=1e-5)
    assert comment_sentiment(spark.createDataFrame(rows[:1], schema)).first().satisfaction is None


def test_audit_lists_each_failing_row_once_per_check(spark, data_root):
    from marketlens.plans.catalog import clean_tables
    from marketlens.sources.schemas import RAW_TABLES

    tables = clean_tables(spark, f"{data_root}/sf0.001", RAW_TABLES)
    order = tables["orders"].limit(1).toPandas().iloc[0]
    tables["customers"] = tables["customers"].where(tables["customers"].customer_id != order.customer_id)
    rows = [r for r in audit.failing_rows(tables).where("check_name = 'order_customer'").collect() if json.loads(r.row_key) == {"order_id": order.order_id}]
    assert len(rows) == 1 and rows[0].table_name == "orders"


def test_distance_of_a_quarter_circle(spark):
    row = spark.sql("SELECT struct(0D AS lat, 0D AS lng) AS a, struct(0D AS lat, 90D AS lng) AS b, cast(null AS struct<lat: double, lng: double>) AS c")
    near, none = row.select(lanes.great_circle_km(row.a, row.b), lanes.great_circle_km(row.a, row.c)).first()
    assert near == pytest.approx(6371 * np.pi / 2) and none is None


def test_dashboard_dates_reach_the_scan(spark, data_root, capsys):
    jobs.dashboard_slice(spark, f"{data_root}/sf0.001").explain("formatted")
    assert "GreaterThanOrEqual(order_purchase_timestamp" in capsys.readouterr().out
