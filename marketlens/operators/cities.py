"""One standard name for the many spellings of a city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import strip_edges
from marketlens.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_GEOLOCATION_SQL, CLEAN_SELLERS_SQL

#: The tables with places, and what their state and city columns start with.
PLACES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def city_base(city: Column) -> Column:
    """A city's text before the first ``/`` or `` - ``, which a state or country often follows."""
    return strip_edges(F.regexp_replace(city, r"(?s)(/| - ).*", ""))


def _decomposed() -> Column:
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    return decompose("base")


def standard_cities(tables: dict[str, DataFrame]) -> DataFrame:
    """``(state, city, standard_city, row_count)`` for every state and city in the cleaned ``tables``.

    Cities of one state are the same if their letters and digits agree, accents
    aside; the most frequent spelling becomes the standard one, ties to
    the smallest. Text without letters or digits stays as it is. Rows are counted
    per spelling first, so all later steps handle different spellings only.
    """
    rows = None
    for name, side in PLACES.items():
        part = tables[name].select(F.col(f"{side}_state").alias("state"), F.col(f"{side}_city").alias("city"))
        rows = part if rows is None else rows.unionAll(part)
    spelled = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("row_count")).withColumn("base", city_base(F.col("city")))
    formed = spelled.withColumn("form", F.regexp_replace(_decomposed(), r"[^\p{L}\p{Nd}]", ""))
    best = (
        formed.where(F.col("form") != "").groupBy("state", "form", "base").agg(F.sum("row_count").alias("n"))
        .groupBy(F.col("state").alias("s"), F.col("form").alias("f")).agg(F.min(F.struct(-F.col("n"), F.col("base").alias("base")))["base"].alias("best"))
    )
    return formed.join(best, F.col("state").eqNullSafe(F.col("s")) & (F.col("form") == F.col("f")), "left").select(
        "state", "city", F.coalesce("best", "city").alias("standard_city"), "row_count")


def with_standard_city(table: DataFrame, side: str, cities: DataFrame) -> DataFrame:
    """``table`` with ``<side>_standard_city`` from the rows of :func:`standard_cities`."""
    names = cities.select(F.col("state").alias("_state"), F.col("city").alias("_city"), F.col("standard_city").alias(f"{side}_standard_city"))
    same = F.col(f"{side}_state").eqNullSafe(F.col("_state")) & F.col(f"{side}_city").eqNullSafe(F.col("_city"))
    return table.join(names, same, "left").drop("_state", "_city")


STANDARD_CITIES_SQL = rf"""
WITH spelled AS (
  SELECT state, city, count(*) AS row_count, trim(regexp_replace(city, '(/| - ).*', '', 's')) AS base FROM (
    SELECT customer_state AS state, customer_city AS city FROM ({CLEAN_CUSTOMERS_SQL})
    UNION ALL SELECT seller_state, seller_city FROM ({CLEAN_SELLERS_SQL})
    UNION ALL SELECT geolocation_state, geolocation_city FROM ({CLEAN_GEOLOCATION_SQL})) GROUP BY ALL),
formed AS (SELECT *, regexp_replace(strip_accents(base), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS form FROM spelled),
best AS (
  SELECT state, form, base AS best FROM (SELECT state, form, base, sum(row_count) AS n FROM formed WHERE form <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY state, form ORDER BY n DESC, base) = 1)
SELECT f.state, f.city, coalesce(best, f.city) AS standard_city, row_count
FROM formed f LEFT JOIN best b ON f.state IS NOT DISTINCT FROM b.state AND f.form = b.form
"""
