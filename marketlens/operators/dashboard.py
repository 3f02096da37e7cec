"""Dashboard queries over the BI table, counting each order once.

The BI table repeats order-level columns on every line of an order, so each
query first reduces it to one row per order (one shuffle by ``order_id``)
and aggregates from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_sum, whole_days

ORDER_MEASURES = (
    "order_purchase_timestamp", "order_estimated_delivery_date", "total_payment_value", "delivery_time_days",
    "is_delivered_clean", "is_late_delivery", "avg_review_score",
)
ORDER_TEXTS = ("customer_state", "order_stage", "dominant_payment_type", "dominant_sentiment")


def per_order(bi: DataFrame, columns: Sequence[str] = ORDER_MEASURES, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per order (order-level columns agree across an order's lines).

    Text columns belong in ``by``, not in ``columns``: as grouping keys they
    are hashed, while an aggregate of text would sort all lines.
    """
    keys = list(by)
    rest = [c for c in columns if c not in keys]
    orders = bi.where(F.col("order_id").isNotNull())
    if not rest:
        return orders.select(*keys).distinct()
    return orders.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in rest])


def kpis(orders: DataFrame) -> DataFrame:
    """Orders, revenue, average order value, average delivery days of delivered orders, % delivered."""
    n = F.count(F.lit(1))
    delivered = F.col("is_delivered_clean") == 1
    revenue = exact_sum("total_payment_value")
    return orders.agg(
        n.alias("orders"),
        revenue.cast("double").alias("revenue"),
        F.try_divide(revenue, n).cast("double").alias("avg_order_value"),
        F.avg(F.when(delivered, F.col("delivery_time_days"))).alias("avg_delivery_days"),
        F.try_divide(F.count_if(delivered) * 100.0, n).alias("pct_delivered"),
    )


def dashboard_kpis(bi: DataFrame) -> DataFrame:
    return kpis(per_order(bi))


def revenue_trend(bi: DataFrame, unit: str = "day") -> DataFrame:
    """Orders and revenue per purchase day (or ``unit="month"``); empty periods are absent."""
    ts = F.col("order_purchase_timestamp")
    period = F.to_date(ts) if unit == "day" else F.to_date(F.date_trunc(unit, ts))
    return (
        per_order(bi).where(ts.isNotNull())
        .groupBy(period.alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum("total_payment_value").alias("revenue"),
        )
    )


def _mix(bi: DataFrame, key: str, extra=()) -> DataFrame:
    grouped = per_order(bi, by=("order_id", key)).groupBy(key).agg(F.count(F.lit(1)).alias("orders"), *extra)
    total = F.sum("orders").over(Window.partitionBy())
    return grouped.withColumn("pct_orders", F.col("orders") * 100.0 / total)


def stage_distribution(bi: DataFrame) -> DataFrame:
    """Orders per lifecycle stage and their share of all orders."""
    return _mix(bi, "order_stage")


def payment_mix(bi: DataFrame) -> DataFrame:
    """Orders per dominant payment type (``unknown`` when unpaid) and their share."""
    return _mix(bi, "dominant_payment_type")


def sentiment_mix(bi: DataFrame) -> DataFrame:
    """Orders and mean score per dominant sentiment, with their share of all orders."""
    return _mix(bi, "dominant_sentiment", [F.avg("avg_review_score").alias("avg_score")]).select(
        "dominant_sentiment", "orders", "avg_score", "pct_orders"
    )


def delivery_report(bi: DataFrame, by: str | None = "customer_state") -> DataFrame:
    """Delivered, late and on-time orders, late share, actual and estimated days.

    One row per ``by`` value (customer state by default), or one overall row
    when ``by`` is None; only delivered orders count, each once.
    """
    keys = ("order_id", by) if by else ("order_id",)
    orders = per_order(bi, by=keys).where(F.col("is_delivered_clean") == 1)
    est = whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    late = F.count_if(F.col("is_late_delivery") == 1)
    n = F.count(F.lit(1))
    return orders.groupBy(*([by] if by else [])).agg(
        n.alias("delivered_orders"),
        late.alias("late_orders"),
        (n - late).alias("on_time_orders"),
        (late * 100.0 / n).alias("pct_late"),
        F.avg("delivery_time_days").alias("avg_actual_days"),
        F.avg(est).alias("avg_estimated_days"),
    )


def dashboard_slice(
    bi: DataFrame,
    start: str = "2022-01-01",
    end: str = "2022-12-31",
    top_states: int = 3,
    stages: Sequence[str] = ("delivered", "shipped_not_delivered"),
) -> DataFrame:
    """Dashboard KPIs under a date range, the busiest states and a set of stages."""
    states = (
        per_order(bi, columns=(), by=("order_id", "customer_state")).where(F.col("customer_state").isNotNull())
        .groupBy("customer_state").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("customer_state").asc()).limit(top_states)
        .select("customer_state")
    )
    # Date and stage are order-level (equal on every line of an order), so
    # filtering lines before the per-order reduction keeps the same orders
    # and lets the filters reach the scan. Times are compared as they are stored, so
    # that a table kept by purchase time is read only where the range lies.
    at = F.col("order_purchase_timestamp")
    first, last = (F.lit(day).cast("date") for day in (start, end))
    lines = bi.where(
        (at >= first.cast("timestamp_ntz")) & (at < F.date_add(last, 1).cast("timestamp_ntz"))
        & F.col("order_stage").isin(*stages)
    ).join(F.broadcast(states), "customer_state", "left_semi")
    return kpis(per_order(lines))


# Reference SQL (DuckDB) of the dashboard queries over the BI table built by
# ``BI_TABLE_SQL``; money is summed through decimals as in the jobs.
def _on_orders(body: str) -> str:
    from marketlens.operators.masters import BI_TABLE_SQL

    cols = ", ".join(f"max({c}) AS {c}" for c in ORDER_MEASURES + ORDER_TEXTS)
    return (
        f"WITH bi AS ({BI_TABLE_SQL}),\n"
        f"orders AS (SELECT order_id, {cols} FROM bi WHERE order_id IS NOT NULL GROUP BY order_id)\n"
        + body
    )


_KPIS = """
SELECT count(*) AS orders,
       CAST(coalesce(sum(CAST(total_payment_value AS DECIMAL(38, 12))), 0) AS DOUBLE) AS revenue,
       CASE WHEN count(*) > 0 THEN
         CAST(coalesce(sum(CAST(total_payment_value AS DECIMAL(38, 12))), 0) AS DOUBLE) / count(*) END
         AS avg_order_value,
       avg(CASE WHEN is_delivered_clean = 1 THEN delivery_time_days END) AS avg_delivery_days,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_delivered_clean = 1) * 100.0 / count(*) END
         AS pct_delivered
FROM {source}
"""

DASHBOARD_KPIS_SQL = _on_orders(_KPIS.format(source="orders"))

REVENUE_TREND_SQL = _on_orders("""
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS orders,
       CAST(coalesce(sum(CAST(total_payment_value AS DECIMAL(38, 12))), 0) AS DOUBLE) AS revenue
FROM orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
""")


def _mix_sql(key: str, extra: str = "") -> str:
    return _on_orders(f"""
SELECT {key}, count(*) AS orders{extra},
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_orders
FROM orders GROUP BY {key}
""")


STAGE_DISTRIBUTION_SQL = _mix_sql("order_stage")
PAYMENT_MIX_SQL = _mix_sql("dominant_payment_type")
SENTIMENT_MIX_SQL = _mix_sql("dominant_sentiment", ", avg(avg_review_score) AS avg_score")

DELIVERY_REPORT_SQL = """
WITH bi AS ({bi}),
o AS (
  SELECT order_id, customer_state, max(is_late_delivery) AS is_late_delivery,
         max(delivery_time_days) AS delivery_time_days,
         max(CAST(floor(date_diff('microsecond', order_purchase_timestamp,
                  order_estimated_delivery_date) / 86400000000) AS BIGINT)) AS est_days
  FROM bi WHERE order_id IS NOT NULL AND is_delivered_clean = 1 GROUP BY order_id, customer_state
)
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE is_late_delivery = 1) AS late_orders,
       count(*) - count(*) FILTER (WHERE is_late_delivery = 1) AS on_time_orders,
       count(*) FILTER (WHERE is_late_delivery = 1) * 100.0 / count(*) AS pct_late,
       avg(delivery_time_days) AS avg_actual_days, avg(est_days) AS avg_estimated_days
FROM o GROUP BY customer_state
"""


def _delivery_report_sql() -> str:
    from marketlens.operators.masters import BI_TABLE_SQL

    return DELIVERY_REPORT_SQL.format(bi=BI_TABLE_SQL)


DELIVERY_REPORT_FULL_SQL = _delivery_report_sql()


DASHBOARD_SLICE_SQL = _on_orders("""
, top_states AS (
  SELECT customer_state FROM orders WHERE customer_state IS NOT NULL
  GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 3
), kept AS (
  SELECT * FROM orders
  WHERE CAST(order_purchase_timestamp AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    AND order_stage IN ('delivered', 'shipped_not_delivered')
    AND customer_state IN (SELECT customer_state FROM top_states)
)
""" + _KPIS.format(source="kept"))
