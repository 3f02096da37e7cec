"""Order-grain reports over small rows made up for the test, with results worked out by hand."""

from datetime import datetime

import pytest

from marketlens.operators import basic, order_views, stats

ORDERS = ("order_id string, customer_id string, is_delivered_clean int, is_late_delivery int, delivery_time_days long, "
          "order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


@pytest.fixture
def shop(spark):
    orders = [
        ("o1", "c1", 1, 1, 9, datetime(2022, 1, 31, 12), datetime(2022, 2, 5)),
        ("o2", "c2", 1, 0, None, datetime(2022, 2, 1), datetime(2022, 2, 11)),
        ("o3", "c3", 0, 0, None, datetime(2022, 4, 1), None),
        ("o4", "c4", 1, 0, 2, None, None),
    ]
    lines = [("o1", "toy"), ("o1", "toy"), ("o1", "gone"), ("o2", "toy"), ("o3", "odd"), (None, "toy")]
    make = spark.createDataFrame
    categories = order_views.order_categories(
        make(lines, "order_id string, product_id string"),
        make([("toy", "jogos"), ("odd", None)], "product_id string, product_category_name string"),
        make([("jogos", "games"), ("jogos", "toys"), ("jogos", None)], "product_category_name string, product_category_name_english string"))
    payments = make([("o1", 10.0, "card"), ("o2", 5.0, None)], "order_id string, total_payment_value double, dominant_payment_type string")
    return make(orders, ORDERS), categories, payments


def test_category_delivery_counts_an_order_once_per_category(shop):
    orders, categories, _ = shop
    rows = {r[0]: tuple(r[1:]) for r in order_views.category_delivery_report(orders, categories).collect()}
    assert rows == {"games": (2, 1, 1, 50.0, 9.0, 7.0), "toys": (2, 1, 1, 50.0, 9.0, 7.0), "unknown": (1, 1, 0, 100.0, 9.0, 4.0)}


def test_order_values_by_category_month_and_payment_type(spark, shop):
    orders, categories, payments = shop
    reviews = spark.createDataFrame([("o1", 2.0), ("o2", 5.0)], "order_id string, avg_review_score double")
    rows = {(r[0], r[1]): tuple(r[2:]) for r in order_views.order_value_report(orders, categories, payments, reviews).collect()}
    assert rows == {
        ("category", "games"): (2, 15.0, 7.5, 3.5), ("category", "toys"): (2, 15.0, 7.5, 3.5), ("category", "unknown"): (2, 10.0, 10.0, 2.0),
        ("month", "2022-01"): (1, 10.0, 10.0, 2.0), ("month", "2022-02"): (1, 5.0, 5.0, 5.0), ("month", "2022-04"): (1, 0.0, None, None),
        ("payment_type", "card"): (1, 10.0, 10.0, 2.0)}


def test_cohorts_count_persons_by_calendar_month(spark, shop):
    orders, _, payments = shop
    customers = spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "q"), ("c4", "q")], "customer_id string, customer_unique_id string")
    rows = sorted(map(tuple, order_views.cohort_retention(orders, customers, payments).collect()))
    assert rows == [("2022-01", 0, 1, 1, 1, 10.0, 1.0), ("2022-01", 1, 1, 1, 1, 5.0, 1.0), ("2022-04", 0, 1, 1, 1, 0.0, 1.0)]


def test_samples_are_cut_by_hash_before_rows_meet(spark):
    rows = spark.range(200_000).selectExpr("id as order_id", "1 as order_item_id", "cast(id as double) as v").repartition(40)
    hashed = rows.withColumn("h", basic.sample_hash("order_id", "order_item_id"))
    assert 50 <= basic.below_hash_cut(hashed, "h", 50).count() <= 60
    best = [r.order_id for r in hashed.orderBy("h", "order_id").limit(50).collect()]
    assert [r.order_id for r in basic.sample_rows(rows, 50, ["order_id", "order_item_id"]).collect()] == best
    assert sorted(r.value for r in stats.hashed_sample(rows, ["v"], 50).collect()) == sorted(map(float, best))
