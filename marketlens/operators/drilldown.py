"""Dashboard figures at every level of purchase time, customer place and order stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_sum
from marketlens.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_ORDERS_SQL, CLEAN_PAYMENTS_SQL

_UNKNOWN, _ALL = "unknown", "all"
_PERIODS = {"year": 4, "month": 7, "day": 10}


def _levels(names: list[str], *levels: tuple[Column | str, ...]) -> Column:
    """One row per level, each a struct of ``names``; text stands for itself."""
    value = lambda v: F.lit(v) if isinstance(v, str) else v
    return F.inline(F.array(*[F.struct(*[value(v).alias(n) for n, v in zip(names, level)]) for level in levels]))


def dashboard_drilldown(orders: DataFrame, lines: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """KPIs of orders that have lines, with all subtotals, each order counted once.

    ``payments`` is the per-order rollup; the other inputs are cleaned tables.
    Orders are summed per day, city and stage first, so only those sums, not
    the orders, are repeated for the 24 combinations of levels.
    """
    day = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM-dd"), F.lit(_UNKNOWN))
    place = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state", "customer_city")
    delivered = F.col("is_delivered_clean") == 1
    finest = (
        orders.join(lines.select("order_id"), "order_id", "left_semi")
        .join(payments.select("order_id", "total_payment_value"), "order_id", "left")
        .join(place, "customer_id", "left")
        .groupBy(day.alias("day"), F.coalesce("customer_state", F.lit(_UNKNOWN)).alias("state"),
                 F.coalesce("customer_city", F.lit(_UNKNOWN)).alias("city"), F.col("order_stage").alias("stage"))
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("total_payment_value").alias("value"), F.count_if(delivered).alias("arrived"),
             F.sum(F.when(delivered, F.coalesce("delivery_time_days", F.lit(0)))).alias("days"))
    )
    sums = ["n", "value", "arrived", "days"]
    period = lambda length: F.when(F.col("day") == _UNKNOWN, _UNKNOWN).otherwise(F.substring("day", 1, length))
    times = _levels(["time_level", "period"], (_ALL, _ALL), *[(level, period(length)) for level, length in _PERIODS.items()])
    state, city = F.col("state"), F.col("city")
    places = _levels(["place_level", "customer_state", "customer_city"], (_ALL, _ALL, _ALL), ("state", state, _ALL), ("city", state, city))
    rows = finest.select("state", "city", "stage", *sums, times)
    rows = rows.select("time_level", "period", "stage", *sums, places)
    rows = rows.select("time_level", "period", "place_level", "customer_state", "customer_city", *sums,
                       _levels(["order_stage"], (_ALL,), (F.col("stage"),)))
    keys = [c for c in rows.columns if c not in sums]
    n, revenue, arrived = F.sum("n"), exact_sum("value"), F.sum("arrived")
    return rows.groupBy(*keys).agg(
        n.alias("orders"), revenue.alias("revenue"), (revenue / n).alias("avg_order_value"),
        F.try_divide(F.sum("days"), arrived).alias("avg_delivery_days"), (arrived * 100.0 / n).alias("pct_delivered"))


DASHBOARD_DRILLDOWN_SQL = f"""
WITH paid AS (SELECT order_id, sum(payment_value) AS value FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY order_id),
place AS (SELECT customer_id, min(customer_state) AS state, min(customer_city) AS city FROM ({CLEAN_CUSTOMERS_SQL}) GROUP BY customer_id),
o AS (
  SELECT order_purchase_timestamp AS t, coalesce(state, 'unknown') AS state, coalesce(city, 'unknown') AS city, order_stage AS stage,
         coalesce(value, 0) AS value, is_delivered_clean AS done, coalesce(delivery_time_days, 0) AS days
  FROM ({CLEAN_ORDERS_SQL}) LEFT JOIN place USING (customer_id) LEFT JOIN paid USING (order_id)
  WHERE order_id IN (SELECT order_id FROM ({CLEAN_ORDER_LINES_SQL}))),
times(time_level, length) AS (VALUES ('all', 0), ('year', 4), ('month', 7), ('day', 10)),
places(place_level) AS (VALUES ('all'), ('state'), ('city')),
stages(of_stage) AS (VALUES (true), (false))
SELECT time_level, CASE time_level WHEN 'all' THEN 'all' ELSE coalesce(left(strftime(t, '%Y-%m-%d'), length), 'unknown') END AS period,
       place_level, CASE place_level WHEN 'all' THEN 'all' ELSE state END AS customer_state,
       CASE place_level WHEN 'city' THEN city ELSE 'all' END AS customer_city,
       CASE WHEN of_stage THEN stage ELSE 'all' END AS order_stage,
       count(*) AS orders, sum(value) AS revenue, sum(value) / count(*) AS avg_order_value,
       avg(days) FILTER (WHERE done = 1) AS avg_delivery_days, 100.0 * count(*) FILTER (WHERE done = 1) / count(*) AS pct_delivered
FROM o, times, places, stages GROUP BY 1, 2, 3, 4, 5, 6
"""
