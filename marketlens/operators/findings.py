"""Summary of the statistics run as (finding, value) text rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.stats import SCREEN_MEASURES


def _position(col: str, names: Sequence[str]):
    return F.array_position(F.array(*[F.lit(c) for c in names]), F.col(col))


def _joined(df: DataFrame, order: list, text) -> DataFrame:
    """Text of each row joined by ', ' in the given order (over a small result)."""
    items = F.array_sort(F.collect_list(F.struct(*order, text.alias("_t"))))
    return df.agg(F.coalesce(F.array_join(F.transform(items, lambda s: s["_t"]), ", "), F.lit("")).alias("value"))


def findings_summary(screen: DataFrame, pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Normal and non-normal measures, strong pairs and the regression R^2.

    ``screen`` is a normality screen, ``pairs`` the strong correlation
    pairs and ``metrics`` the regression test metrics.
    """
    pos = _position("column_name", SCREEN_MEASURES).alias("_pos")
    normal = _joined(screen.where(F.col("normal")), [pos], F.col("column_name"))
    other = _joined(screen.where(~F.coalesce(F.col("normal"), F.lit(False))), [pos], F.col("column_name"))
    count = pairs.agg(F.count(F.lit(1)).cast("string").alias("value"))
    ranked = pairs.orderBy(F.abs("r").desc(), "col_x", "col_y").limit(3)
    top = _joined(
        ranked,
        [(-F.abs(F.col("r"))).alias("_a"), F.col("col_x").alias("_x"), F.col("col_y").alias("_y")],
        F.concat_ws("-", "col_x", "col_y"),
    )
    r2 = metrics.agg(F.max(F.format_string("%.4f", F.bround("r2", 4))).alias("value"))
    parts = [
        ("normal_variables", normal), ("non_normal_variables", other),
        ("strong_pair_count", count), ("top_strong_pairs", top), ("regression_r2", r2),
    ]
    out = None
    for name, part in parts:
        row = part.select(F.lit(name).alias("finding"), F.col("value").cast("string").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out
