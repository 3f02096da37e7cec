"""Checks of the cleaned tables against each other: broken references and contradictory values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.rollups import item_rollup, payment_rollup

#: Columns that name a row of each table.
ROW_KEYS = {
    "orders": ("order_id",), "items": ("order_id", "order_item_id"), "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"), "products": ("product_id",), "customers": ("customer_id",), "sellers": ("seller_id",),
}
#: Per check: the table, its column, and the table and column that must hold the same value.
REFERENCES = {
    "order_customer": ("orders", "customer_id", "customers", "customer_id"),
    "line_order": ("items", "order_id", "orders", "order_id"),
    "payment_order": ("payments", "order_id", "orders", "order_id"),
    "review_order": ("reviews", "order_id", "orders", "order_id"),
    "line_product": ("items", "product_id", "products", "product_id"),
    "line_seller": ("items", "seller_id", "sellers", "seller_id"),
    "product_category": ("products", "product_category_name", "translation", "product_category_name"),
    "customer_zip": ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    "seller_zip": ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
}


def _checks(tables: Mapping[str, DataFrame], tolerance: float) -> dict[str, tuple[str, DataFrame, DataFrame]]:
    """Per check: the table it is about, the rows it looks at, and those that fail."""
    found = {}
    for name, (table, column, other, key) in REFERENCES.items():
        rows = tables[table]
        known = tables[other].select(F.col(key).alias("_known")).distinct()
        found[name] = table, rows, rows.join(known, F.col(column) == F.col("_known"), "left_anti")
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    timed = tables["orders"].where(bought.isNotNull() & arrived.isNotNull())
    found["delivery_time"] = "orders", timed, timed.where(arrived < bought)
    totals = (
        tables["orders"].select("order_id")
        .join(item_rollup(tables["items"]).select("order_id", "order_items_total_value"), "order_id")
        .join(payment_rollup(tables["payments"]).select("order_id", "total_payment_value"), "order_id")
    )
    paid, owed = F.col("total_payment_value"), F.col("order_items_total_value")
    found["payment_total"] = "orders", totals, totals.where((paid != owed) & (F.abs(paid - owed) > tolerance))
    return found


def failing_rows(tables: Mapping[str, DataFrame], tolerance: float = 0.005) -> DataFrame:
    """``(check_name, table_name, row_key)``: each failing row once per check that it fails.

    ``row_key`` is a JSON object of the row's key columns. References that are
    null fail. ``tolerance`` is how far an order's payments may be from the value of its lines.
    """
    parts = [
        failed.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                      F.to_json(F.struct(*ROW_KEYS[table]), {"ignoreNullFields": "false"}).alias("row_key"))
        for name, (table, _, failed) in _checks(tables, tolerance).items()]
    return reduce(DataFrame.unionAll, parts)


def audit_counts(tables: Mapping[str, DataFrame], failures: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """``(check_name, rows_checked, rows_failed)``, one row per check; ``failures`` comes from :func:`failing_rows`."""
    checked = reduce(DataFrame.unionAll, [
        rows.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("rows_checked"))
        for name, (_, rows, _) in _checks(tables, tolerance).items()])
    failed = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    return checked.join(failed, "check_name", "left").select(
        "check_name", "rows_checked", F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed"))


def _audit_sql() -> str:
    from marketlens.operators import cleaning
    from marketlens.operators.rollups import ITEM_ROLLUP_SQL, PAYMENT_ROLLUP_SQL

    tables = {
        "orders": cleaning.CLEAN_ORDERS_SQL, "items": cleaning.CLEAN_ORDER_LINES_SQL, "products": cleaning.CLEAN_PRODUCTS_SQL,
        "customers": cleaning.CLEAN_CUSTOMERS_SQL, "payments": cleaning.CLEAN_PAYMENTS_SQL, "reviews": cleaning.CLEAN_REVIEWS_SQL,
        "translation": cleaning.CLEAN_TRANSLATION_SQL, "sellers": cleaning.CLEAN_SELLERS_SQL, "geolocation": cleaning.CLEAN_GEOLOCATION_SQL,
        "line_sums": ITEM_ROLLUP_SQL.format(source="items"), "payment_sums": PAYMENT_ROLLUP_SQL.format(source="payments"),
    }
    checks = [
        f"SELECT '{name}' AS check_name, count(*) AS rows_checked, count(*) FILTER (WHERE NOT EXISTS "
        f"(SELECT 1 FROM {other} o WHERE o.{key} = t.{column})) AS rows_failed FROM {table} t"
        for name, (table, column, other, key) in REFERENCES.items()]
    return "WITH " + ", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items()) + " UNION ALL ".join(["\n" + c for c in checks]) + """
UNION ALL SELECT 'delivery_time', count(*), count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)
FROM orders WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
UNION ALL SELECT 'payment_total', count(*), count(*) FILTER (WHERE abs(total_payment_value - order_items_total_value) > 0.005)
FROM orders JOIN line_sums USING (order_id) JOIN payment_sums USING (order_id)
"""


#: Reference SQL (DuckDB) of the audit's counts.
AUDIT_SQL = _audit_sql()
