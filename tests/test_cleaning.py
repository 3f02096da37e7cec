from pyspark.sql import functions as F

from marketlens.operators import cleaning
from marketlens.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS


def test_clean_orders_days_stage_and_lateness(spark):
    rows = [
        # bought 23:00, delivered 01:00 next day; estimate midnight before delivery
        ("o1", "c1", "delivered", "2022-01-01 23:00:00", "2022-01-01 23:30:00",
         "2022-01-01 23:45:00", "2022-01-02 01:00:00", "2022-01-02 00:00:00"),
        # delivered two hours before purchase
        ("o2", "c2", "delivered", "2022-01-05 10:00:00", None, None, "2022-01-05 08:00:00",
         "2022-02-01 00:00:00"),
        # only a purchase time and an estimate
        ("o3", "c3", "created", "2022-01-05 10:00:00", None, None, None, "2022-02-01 00:00:00"),
        ("o3", "c3", "created", "2022-01-05 10:00:00", None, None, None, "2022-02-01 00:00:00"),
        ("o4", "c4", "shipped", "2022-02-30 10:00:00", "2022-01-06 10:00:00", "2022-01-07 10:00:00",
         None, None),
    ]
    out = {r.order_id: r for r in cleaning.clean_orders(spark.createDataFrame(rows, ORDERS)).collect()}
    assert len(out) == 4
    assert (out["o1"].delivery_time_days, out["o1"].is_late_delivery, out["o1"].order_stage) == (0, 1, "delivered")
    assert out["o2"].delivery_time_days is None and out["o2"].is_delivered_clean == 1
    assert (out["o3"].order_stage, out["o3"].is_completed_order, out["o3"].is_late_delivery) == ("created_only", 0, 0)
    assert out["o4"].order_purchase_timestamp is None and out["o4"].order_stage == "shipped_not_delivered"


def test_clean_order_lines_threshold_is_interpolated_95th_percentile(spark):
    rows = [("o", i, "p", "s", "2022-01-01 00:00:00", price, 1.0)
            for i, price in enumerate([10.0, 20.0, 50.0, 100.0, None, float("nan")])]
    out = cleaning.clean_order_lines(spark.createDataFrame(rows, ITEMS))
    flagged = [r.price for r in out.where(F.col("is_expensive_item") == 1).collect()]
    assert flagged == [100.0]
    totals = sorted((r.order_item_id, r.item_total_value) for r in out.collect())
    assert totals[4][1] == 1.0 and totals[5][1] == 1.0


def test_clean_products_median_fill_and_volume(spark):
    rows = [(f"p{i}", c, 1.0, 1.0, 1.0, w, 2.0, 3.0, None)
            for i, (c, w) in enumerate([(" Toys\t", 1.0), (None, 2.0), ("toys", 3.0), ("x", 10.0), ("y", None)])]
    out = {r.product_id: r for r in cleaning.clean_products(spark.createDataFrame(rows, PRODUCTS)).collect()}
    assert out["p4"].product_weight_g == 2.5
    assert out["p0"].product_category_name == "toys" and out["p1"].product_category_name == "unknown"
    assert out["p0"].product_width_cm is None and out["p0"].product_volume_cm3 == 0.0


def test_clean_customers_dedups_before_normalizing(spark):
    rows = [("c1", "u1", 1, "rio", "SP"), ("c1", "u1", 1, "rio", "sp"), ("c1", "u1", 1, "rio", "SP")]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()
    assert len(out) == 2 and out[0] == out[1] and out[0].state_city == "sp_rio"


def test_clean_payments_per_installment_and_flags(spark):
    rows = [("o", 1, " Credit_Card", 3, 90.0), ("o", 2, "voucher", 0, 90.0), ("o", 3, None, None, 90.0),
            ("o", 4, "boleto", 1, float("nan"))]
    out = {r.payment_sequential: r for r in cleaning.clean_payments(spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert [out[i].payment_value_per_installment for i in (1, 2, 3)] == [30.0, 90.0, 90.0]
    assert (out[1].payment_type, out[1].is_credit_card, out[3].is_credit_card) == ("credit_card", 1, 0)
    assert out[4].payment_value is None and out[4].is_full_payment == 1


def test_clean_reviews_sentiment_and_negative_flag(spark):
    rows = [(f"r{i}", "o", s, None, None, "2022-01-01 00:00:00", "2022-01-02 00:00:00")
            for i, s in enumerate(["4", "3", "2.0", None, "abc", " 5"])]
    out = {r.review_id: r for r in cleaning.clean_reviews(spark.createDataFrame(rows, REVIEWS)).collect()}
    got = [(out[f"r{i}"].sentiment, out[f"r{i}"].is_negative_review) for i in range(6)]
    assert got == [("positive", 0), ("neutral", 0), ("negative", 1), ("negative", 0),
                   ("negative", 0), ("positive", 0)]
    assert out["r0"].review_comment_title == "no_title" and out["r0"].review_comment_message == "no_comment"
