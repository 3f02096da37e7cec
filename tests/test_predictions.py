"""Churn and lateness models against a plain Newton solution, over small rows made up for the test."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens.operators import predictions
from marketlens.operators.comments import comment_sentiment

ORDERS = ("order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz, is_delivered_clean int, is_late_delivery int, order_status string")
T = datetime(2022, 12, 31, 12)


def newton(x, y):
    """Weights, intercept first, of a logistic model with a penalty of half the sum of squared weights."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ b)
    return b


def order(key, person, days_ago, delivered=None, late=0, promised=10, status="delivered"):
    bought = T - timedelta(days=days_ago)
    arrived = None if delivered is None else bought + timedelta(days=delivered)
    return (key, person, bought, arrived, bought + timedelta(days=promised), int(arrived is not None), late, status)


def histories(spark, orders, payments=(), reviews=()):
    make = spark.createDataFrame
    persons = make([(c, c[0]) for c in sorted({o[1] for o in orders})], "customer_id string, customer_unique_id string")
    return predictions.customer_histories(
        make(orders, ORDERS), persons, make(list(payments), "order_id string, total_payment_value double"),
        make(list(reviews), "order_id string, review_creation_date timestamp_ntz, is_negative_review int"))


def test_histories_count_what_had_happened(spark):
    orders = [order("1", "a1", 200, delivered=30, late=1), order("2", "a2", 10), order("3", "b", 0)]
    reviews = [("1", T - timedelta(days=190), 1), ("1", T - timedelta(days=1), 1), ("1", T + timedelta(days=1), 1), ("2", T, 0)]
    found = {r[0]: (tuple(r.past), tuple(r.now)) for r in histories(spark, orders, [("1", 5.0), ("2", 7.0)], reviews).collect()}
    assert found == {"a": ((1, 20, 5, 0, 1), (2, 10, 12, 1, 2)), "b": ((0, None, 0, 0, 0), (1, 0, 0, 0, 0))}


def test_churn_matches_a_plain_solution(spark):
    rng = np.random.default_rng(5)
    orders, payments = [order("last", "z", 0)], []
    for i in range(60):
        for k in range(rng.integers(1, 5)):
            orders.append(order(f"{i}-{k}", chr(200 + i) + str(k), int(rng.integers(0, 700)), delivered=5, late=int(rng.integers(0, 2))))
            payments.append((f"{i}-{k}", float(rng.integers(1, 90))))
    frame = histories(spark, orders, payments)
    rows = frame.collect()
    train = [r for r in rows if r.past.orders]
    x, y = np.array([tuple(r.past) for r in train]), np.array([float(r.past.orders == r.now.orders) for r in train])
    mean, std = x.mean(0), np.where(x.std(0) == 0, 1, x.std(0))
    b = newton((x - mean) / std, y)
    expected = {r[0]: 1 / (1 + np.exp(-b[0] - (np.array(tuple(r.now)) - mean) / std @ b[1:])) for r in rows}
    got = {r.customer_unique_id: r.churn_probability for r in predictions.customer_churn(frame).collect()}
    assert got.keys() == expected.keys() and got == pytest.approx(expected, abs=1e-6)


def test_nothing_to_learn_gives_no_probability(spark):
    rows = predictions.customer_churn(histories(spark, [order("1", "a", 0)])).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 0.0, None)]
    assert predictions.customer_churn(histories(spark, [order("1", "a", 0)]).limit(0)).count() == 0


def test_lateness_matches_a_plain_solution_and_unseen_values_weigh_nothing(spark):
    rng = np.random.default_rng(6)
    orders, lines = [], []
    for i in range(150):
        open_ = i % 5 == 0
        status = [" Canceled", "shipped", "unavailable "][i // 5 % 3] if open_ else "delivered"
        orders.append(order(str(i), f"c{i % 3}", i, None if open_ else 5, int(rng.random() < 0.3 + 0.1 * (i % 4)), int(rng.integers(9, 12)), status))
        lines += [(str(i), f"s{i % 4}")] * 2
    orders.append(order("new", "c1", 3, promised=99, status="shipped"))
    lines.append(("new", "unseen"))
    make = spark.createDataFrame
    sent = predictions.shipments(
        make(orders, ORDERS), make(lines, "order_id string, seller_id string"),
        make([("c0", "SP"), ("c1", "RJ"), ("c2", "SP")], "customer_id string, customer_state string"),
        make([("s0", "SP"), ("s1", "MG"), ("s2", "SP"), ("s3", None), ("unseen", "XX")], "seller_id string, seller_state string"))
    rows = sent.collect()
    train = [r for r in rows if r.is_delivered_clean]
    values = sorted({(t, r[t]) for r in train for t in predictions.TRAITS})
    code = lambda r: np.array([float(r[t] == v) for t, v in values])
    b = newton(np.array([code(r) for r in train]), np.array([float(r.is_late_delivery) for r in train]))
    expected = {(r.order_id, r.seller_id): 1 / (1 + np.exp(-b[0] - code(r) @ b[1:])) for r in rows if r.status == "shipped"}
    got = {(r[0], r[1]): r[2] for r in predictions.late_delivery_risk(sent).collect()}
    assert len(got) == 11 and got == pytest.approx(expected, abs=1e-6)


def test_lateness_takes_few_passes_with_many_sellers(spark):
    rng = np.random.default_rng(7)
    sent = [(str(i), f"s{i % 300}", f"{i % 300 % 5}>{rng.integers(5)}", str(rng.integers(1, 13)), str(rng.integers(5, 40)), 1,
             int(rng.random() < 0.05 + 0.1 * (i % 5)), "delivered") for i in range(6000)]
    frame = spark.createDataFrame(sent + [(f"open {r[0]}", *r[1:5], 0, 0, "shipped") for r in sent], "order_id string, seller_id string, lane string, "
                                  "month string, promised_days string, is_delivered_clean int, is_late_delivery int, status string")
    spark.sparkContext.setJobGroup("lateness", "lateness")
    try:
        chances = predictions.late_delivery_risk(frame).agg(F.avg("late_probability")).first()[0]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert chances == pytest.approx(sum(r[6] for r in sent) / len(sent), abs=1e-9)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("lateness")) < 60


def test_models_work_once_a_table_was_observed(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count("id").alias("n")).collect()
    assert counted.get == {"n": 3}
    orders = [order("1", "a", 400), order("2", "a", 10), order("3", "b", 300), order("4", "c", 0)]
    assert all(0 < r.churn_probability < 1 for r in predictions.customer_churn(histories(spark, orders)).collect())
    sent = [("1", "s", "x>y", "1", "9", 1, 1, "delivered"), ("2", "s", "x>y", "1", "9", 1, 0, "delivered"), ("3", "s", "x>y", "1", "9", 0, 0, "shipped")]
    frame = spark.createDataFrame(sent, "order_id string, seller_id string, lane string, month string, promised_days string, "
                                        "is_delivered_clean int, is_late_delivery int, status string")
    assert [round(r.late_probability, 6) for r in predictions.late_delivery_risk(frame).collect()] == [0.5]
    reviews = spark.createDataFrame([("1", "1", 5, "bom"), ("2", "2", 1, "ruim")], "review_id string, order_id string, review_score int, review_comment_message string")
    assert {r.review_id: r.satisfaction > 0.5 for r in comment_sentiment(reviews).collect()} == {"1": True, "2": False}
