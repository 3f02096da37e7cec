import re

from marketlens.operators import cleaning, reports
from marketlens.operators.masters import (
    BI_FEATURE_COLUMNS,
    ITEM_MASTER_COLUMNS,
    bi_table,
    detail_master,
    item_master,
)
from marketlens.operators.rollups import item_rollup
from marketlens.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
)


def _tables(spark):
    orders = [("a", "ca", "delivered", "2022-01-01 10:00:00", None, None, "2022-01-03 10:00:00",
               "2022-01-10 00:00:00"),
              ("b", "cb", "canceled", "2022-01-02 10:00:00", None, None, None, None)]
    items = [("a", 1, "p1", "s1", None, 100.0, 10.0), ("a", 2, "p2", "s1", None, 50.0, 5.0)]
    payments = [("a", 1, "credit_card", 1, 100.0), ("a", 2, "voucher", 1, 65.0)]
    reviews = [("r1", "a", "5", None, None, None, None), ("r2", "a", "4", None, None, None, None)]
    customers = [("ca", "u1", 1, "rio", "SP"), ("ca", "u1", 1, "rio", "sp"), ("cb", "u2", 2, "x", "RJ")]
    products = [("p1", "toys", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("p2", "Toys", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    translation = [("toys", "toys_en")]
    raw = {
        "orders": (orders, ORDERS), "items": (items, ITEMS), "payments": (payments, PAYMENTS),
        "reviews": (reviews, REVIEWS), "customers": (customers, CUSTOMERS),
        "products": (products, PRODUCTS), "translation": (translation, TRANSLATION),
    }
    return {n: cleaning.CLEANERS[n](spark.createDataFrame(r, s)) for n, (r, s) in raw.items()}


def test_item_master_grain_columns_and_rollups(spark):
    m = item_master(_tables(spark))
    assert tuple(m.columns) == ITEM_MASTER_COLUMNS and len(ITEM_MASTER_COLUMNS) == 61
    rows = m.collect()
    assert len(rows) == 2  # order b has no lines; customer rows made equal by normalizing collapse
    r = rows[0]
    assert (r.order_item_count, r.order_items_total_value, r.total_payment_value) == (2, 165.0, 165.0)
    assert (r.dominant_payment_type, r.avg_review_score, r.product_category_name_english) == (
        "credit_card", 4.5, "toys_en")


def test_detail_master_is_items_x_payments_x_reviews(spark):
    d = detail_master(_tables(spark))
    counts = {r.order_id: r["count"] for r in d.groupBy("order_id").count().collect()}
    assert counts == {"a": 8, "b": 1}


def test_bi_table_features(spark):
    bi = bi_table(item_master(_tables(spark)))
    assert len(bi.columns) == 72 and tuple(bi.columns[61:]) == BI_FEATURE_COLUMNS
    r = bi.first()
    assert (r.order_total_with_freight, r.shipping_cost_percentage) == (180.0, 9.09)
    assert (r.item_price_variance, r.review_quality, r.order_month) == (50.0, "excellent", "2022-01")


def test_row_and_order_grain_revenue(spark):
    m = item_master(_tables(spark))
    o = reports.business_overview(m).first()
    assert (o.total_revenue, o.total_revenue_orders, o.total_orders) == (330.0, 165.0, 1)
    rate = reports.repeat_rate(reports.customer_profile(m)).first()
    assert (rate.repeat_customers, rate.repeat_customers_orders) == (1, 0)


def test_order_grain_counts_each_order_once(spark):
    m = item_master(_tables(spark))
    row = reports.state_report(m, grain="order").first()
    assert (row.order_count, row.total_revenue) == (1, 165.0)
    assert reports.state_report(m).first().total_revenue == 330.0


def test_seller_report(spark):
    from marketlens.operators.sellers import seller_report
    from marketlens.sources.schemas import SELLERS

    t = _tables(spark)
    sellers = cleaning.clean_sellers(spark.createDataFrame([("s1", 1, "Rio ", "RJ")], SELLERS))
    r = seller_report(t["items"], t["orders"], sellers).first()
    assert (r.seller_id, r.line_count, r.order_count, r.item_revenue) == ("s1", 2, 1, 150.0)
    assert (r.seller_state, r.pct_late, r.line_share) == ("rj", 0.0, 100.0)


def test_wide_rows_are_not_shuffled(spark, tmp_path):
    tables = {}
    for name, df in _tables(spark).items():
        df.write.parquet(f"{tmp_path}/{name}")
        tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    found = lambda df, what: re.findall(what, df._jdf.queryExecution().executedPlan().toString())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert found(item_rollup(tables["items"]), r"Exchange hashpartitioning\((\w+)#") == ["order_id"]
        for master, last in ((item_master(tables), 4), (detail_master(tables), 3)):
            joins = found(master, r"SortMergeJoin \[(\w+)#")  # from the last join to the first
            assert joins[:last] == ["order_id"] * last and sorted(joins[last:]) == ["customer_id", "product_category_name", "product_id"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
