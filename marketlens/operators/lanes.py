"""Shipping lanes: how goods travel from seller states to customer states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_avg, exact_sum
from marketlens.operators.ranks import exact_quantiles

EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two points with fields ``lat`` and ``lng`` in degrees (haversine formula)."""
    lat, lng = F.radians(b["lat"] - a["lat"]), F.radians(b["lng"] - a["lng"])
    h = F.sin(lat / 2) ** 2 + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * F.sin(lng / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def zip_places(geolocation: DataFrame) -> DataFrame:
    """``(zip, place)``: the median latitude and longitude of each zip prefix's valid fixes."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    axes = F.array(F.struct(F.lit("lat").alias("axis"), lat.alias("value")), F.struct(F.lit("lng").alias("axis"), lng.alias("value")))
    fixes = geolocation.where((F.abs(lat) <= 90) & (F.abs(lng) <= 180)).select(F.col("geolocation_zip_code_prefix").alias("zip"), F.inline(axes))
    middles = exact_quantiles(fixes, "value", {"middle": 0.5}, keys=["zip", "axis"])
    of = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("middle"))).alias(axis)
    return middles.groupBy("zip").agg(F.struct(of("lat"), of("lng")).alias("place"))


def shipping_lane_report(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per seller state and customer state: shipments, lateness, days, freight and distance.

    A shipment is all that one seller sends for one delivered order. Inputs
    are cleaned tables. Lines are summed per shipment before they meet the
    other tables; quantiles of days come from counts per lane and day.
    """
    places = zip_places(geolocation)
    located = lambda who, side: who.dropDuplicates([f"{side}_id"]).join(
        places, F.col(f"{side}_zip_code_prefix") == F.col("zip"), "left"
    ).select(f"{side}_id", f"{side}_state", F.col("place").alias(f"{side}_place"))
    delivered = orders.where(F.col("is_delivered_clean") == 1).select("order_id", "customer_id", "is_late_delivery", "delivery_time_days")
    lane = ["seller_state", "customer_state"]
    shipments = (
        lines.groupBy("order_id", "seller_id").agg(exact_sum("freight_value").alias("freight"))
        .join(delivered, "order_id")
        .join(located(customers, "customer"), "customer_id")
        .join(located(sellers, "seller"), "seller_id")
        .select(*lane, "freight", "is_late_delivery", "delivery_time_days",
                great_circle_km(F.col("seller_place"), F.col("customer_place")).alias("km"))
    )
    days = exact_quantiles(shipments, "delivery_time_days", {"median_days": 0.5, "p90_days": 0.9}, keys=lane)
    n = F.count(F.lit(1))
    return shipments.groupBy(*lane).agg(
        n.alias("shipments"), (F.count_if(F.col("is_late_delivery") == 1) * 100.0 / n).alias("pct_late"),
        exact_avg("freight").alias("avg_freight"), F.avg("km").alias("avg_distance_km"),
    ).join(days, lane, "left").select(*lane, "shipments", "pct_late", "median_days", "p90_days", "avg_freight", "avg_distance_km")


def _shipping_lanes_sql() -> str:
    from marketlens.operators import cleaning

    return f"""
WITH places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng,
         [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS place
  FROM ({cleaning.CLEAN_GEOLOCATION_SQL}) WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY 1
), shipments AS (
  SELECT order_id, seller_id, sum(coalesce(freight_value, 0)) AS freight FROM ({cleaning.CLEAN_ORDER_LINES_SQL}) GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS shipments, 100.0 * count(*) FILTER (WHERE is_late_delivery = 1) / count(*) AS pct_late,
       quantile_cont(delivery_time_days, 0.5) AS median_days, quantile_cont(delivery_time_days, 0.9) AS p90_days, avg(freight) AS avg_freight,
       avg(2 * 6371 * asin(least(1, list_distance(a.place, b.place) / 2)))
         FILTER (WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL) AS avg_distance_km
FROM shipments
JOIN (SELECT DISTINCT ON (order_id) * FROM ({cleaning.CLEAN_ORDERS_SQL}) WHERE is_delivered_clean = 1) USING (order_id)
JOIN (SELECT DISTINCT ON (customer_id) * FROM ({cleaning.CLEAN_CUSTOMERS_SQL})) USING (customer_id)
JOIN (SELECT DISTINCT ON (seller_id) * FROM ({cleaning.CLEAN_SELLERS_SQL})) USING (seller_id)
LEFT JOIN places a ON a.zip = seller_zip_code_prefix
LEFT JOIN places b ON b.zip = customer_zip_code_prefix
GROUP BY seller_state, customer_state
"""


#: Reference SQL (DuckDB) of the lane report; distances from the straight line through the sphere.
SHIPPING_LANES_SQL = _shipping_lanes_sql()
