"""The order table that is kept current from arriving files; all rows are made up for the test."""

from marketlens.sources.schemas import RAW_TABLES
from marketlens.streaming.order_totals import current_orders, load_arrived


def deliver(spark, inbox, **rows):
    for name in inbox:
        schema = RAW_TABLES[name][1]
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows.get(name, [])]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(inbox[name])


def state(spark, root):
    return {r.order_id: tuple(r)[1:] for r in current_orders(spark, root).collect()}


def test_lines_wait_for_their_order_and_repeats_count_once(spark, tmp_path):
    inbox = {name: str(tmp_path / name) for name in ("orders", "items", "payments", "reviews")}
    root = str(tmp_path / "table")
    line = {"order_id": "a", "order_item_id": 1, "price": 10.0, "freight_value": 2.0}
    order = {"order_id": "a", "order_purchase_timestamp": "2022-01-01 10:00:00"}
    deliver(spark, inbox, items=[line, line], orders=[{"order_id": "b"}], payments=[{"order_id": "gone", "payment_value": 1.0}])
    load_arrived(spark, inbox, root)
    first = state(spark, root)
    assert set(first) == {"b"} and first["b"][2:] == (None, None, None, None, None)
    deliver(spark, inbox, items=[line, line | {"order_item_id": 2}], orders=[order, order],
            payments=[{"order_id": "a", "payment_sequential": 1, "payment_value": 24.0}],
            reviews=[{"order_id": "a", "review_id": "x", "review_score": "4"}, {"order_id": "a", "review_id": "y", "review_score": "bad"}])
    load_arrived(spark, inbox, root)
    second = state(spark, root)
    assert set(second) == {"a", "b"}
    assert second["a"][2:] == (2, 24.0, 24.0, 4.0, 2)
    load_arrived(spark, inbox, root)
    assert state(spark, root) == second


def test_a_long_history_is_loaded_in_batches_and_merged(spark, tmp_path):
    inbox = {name: str(tmp_path / name) for name in ("orders", "items", "payments", "reviews")}
    root = str(tmp_path / "table")
    for n in range(5):
        deliver(spark, inbox, orders=[{"order_id": f"o{n}"}], items=[{"order_id": "o0", "order_item_id": n, "price": 1.0, "freight_value": 1.0}])
    load_arrived(spark, inbox, root, files_per_batch=1, merge_every=2)
    written = spark.read.parquet(f"{root}/orders")
    assert written.agg({"batch": "max"}).first()[0] >= 4
    last = written.where("whole = 1").agg({"batch": "max"}).first()[0]
    whole = written.where(f"batch = {last}")
    assert whole.count() == whole.select("order_id").distinct().count()
    got = state(spark, root)
    assert set(got) == {f"o{n}" for n in range(5)} and got["o0"][2:4] == (5, 10.0)
