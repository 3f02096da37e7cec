"""Which customers will stop ordering, and which shipments will arrive late.

Both models are logistic, with a penalty of half the sum of squared weights and none on the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_sum, flag
from marketlens.functions.text import normalize_text
from marketlens.plans.catalog import written, written_model

HISTORY = ("orders", "days_since_last", "paid", "late", "complaints")
TRAITS = ("seller_id", "lane", "month", "promised_days")
_DAY = 86_400_000_000
#: Most steps of a fit, and the rows of a partition and sellers of a block that bound a task's memory.
_STEPS, _ROWS, _SELLERS = 100, 500_000, 1_000


def _logistic(rows: float, **columns: str) -> LogisticRegression:
    """MLlib divides the loss by the number of rows, so the penalty is divided too."""
    return LogisticRegression(regParam=1.0 / rows, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12, **columns)


def _chance(column: str = "probability") -> Column:
    return F.get(vector_to_array(column), F.lit(1))


# --- customers ---------------------------------------------------------------


def customer_histories(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame, days: int = 180) -> DataFrame:
    """``(customer_unique_id, past, now)``: what was known of each person ``days`` before the last order, and at it.

    Both are structs of :data:`HISTORY`: orders, days since the last one, amount
    paid, late deliveries and bad reviews, each counted only once it had
    happened. ``payments`` is the per-order rollup; the rest are cleaned tables.
    """
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(persons, "customer_id")
    last = bought.agg(F.max("order_purchase_timestamp")).first()[0]
    now = F.lit(None if last is None else str(last)).cast("timestamp_ntz")
    times = {"past": now - F.make_dt_interval(F.lit(days)), "now": now}
    bad = reviews.where(F.col("is_negative_review") == 1).groupBy("order_id").agg(
        *[F.count_if(F.col("review_creation_date") <= t).alias(f"bad_{name}") for name, t in times.items()])
    rows = bought.join(payments.select("order_id", "total_payment_value"), "order_id", "left").join(bad, "order_id", "left")

    def known(name: str, time: Column) -> Column:
        by_then = F.col("order_purchase_timestamp") <= time
        late = by_then & (F.col("is_late_delivery") == 1) & (F.col("order_delivered_customer_date") <= time)
        since = F.timestamp_diff("MICROSECOND", F.max(F.when(by_then, F.col("order_purchase_timestamp"))), time) / _DAY
        values = (F.count_if(by_then), since, exact_sum(F.when(by_then, F.col("total_payment_value"))), F.count_if(late),
                  F.coalesce(F.sum(F.when(by_then, F.col(f"bad_{name}"))), F.lit(0)))
        return F.struct(*[v.cast("double").alias(h) for h, v in zip(HISTORY, values)]).alias(name)

    return rows.groupBy("customer_unique_id").agg(*[known(name, t) for name, t in times.items()])


def customer_churn(histories: DataFrame) -> DataFrame:
    """``(customer_unique_id, orders, days_since_last, churn_probability)`` for every person.

    ``histories`` comes from :func:`customer_histories` and should be a written
    table. The model learns from persons who had ordered by the earlier time
    whether they ordered again. If all or none did, nothing
    can be learned and the probability is null.
    """
    train = histories.where(F.col("past.orders") > 0).withColumn("label", flag(F.col("past.orders") == F.col("now.orders")).cast("double"))
    seen = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("left"), *[
        f(F.col("past")[h]).alias(f"{name}_{h}") for h in HISTORY for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    columns = ["customer_unique_id", F.col("now.orders").cast("bigint").alias("orders"), F.col("now.days_since_last").alias("days_since_last")]
    if not seen["n"] or seen["left"] in (0, seen["n"]):
        return histories.select(*columns, F.lit(None).cast("double").alias("churn_probability"))
    scaled = lambda at: array_to_vector(F.array(*[(F.col(at)[h] - seen[f"mean_{h}"]) / (seen[f"std_{h}"] or 1.0) for h in HISTORY]))
    model = written_model(_logistic(seen["n"]).fit(train.select("label", scaled("past").alias("features"))))
    return model.transform(histories.withColumn("features", scaled("now"))).select(*columns, _chance().alias("churn_probability"))


# --- shipments ---------------------------------------------------------------


def shipments(orders: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """All that one seller sends for one order, with its four :data:`TRAITS` as text and the order's outcome."""
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    dated = orders.where(bought.isNotNull() & promised.isNotNull()).select(
        "order_id", "customer_id", "is_delivered_clean", "is_late_delivery", normalize_text("order_status").alias("status"),
        F.month(bought).cast("string").alias("month"),
        F.floor(F.timestamp_diff("MICROSECOND", bought, promised) / _DAY).cast("string").alias("promised_days"))
    state = lambda who, side: who.select(f"{side}_id", F.coalesce(f"{side}_state", F.lit("")).alias(f"{side}_state")).dropDuplicates([f"{side}_id"])
    return (
        lines.select("order_id", "seller_id").distinct().join(dated, "order_id")
        .join(state(customers, "customer"), "customer_id").join(state(sellers, "seller"), "seller_id")
        .withColumn("lane", F.concat_ws(">", "seller_state", "customer_state")).drop("customer_id", "seller_state", "customer_state")
    )


def _by_seller(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[tuple]:
    """The sellers of one partition with their best weights, if all other ``weights`` stay as given.

    Yields names, weights, each seller's curvature and number per row, and the rows' columns
    in ``weights``, slopes and curvatures; nothing for an empty partition.
    """
    rows = pd.concat([pd.DataFrame({"seller_id": []}), *batches])
    if rows.empty:
        return
    rows = rows.sort_values("seller_id")
    seller, names = pd.factorize(rows["seller_id"])
    columns = np.column_stack([*[rows[f"{t}_place"] for t in TRAITS[1:]], np.full(len(rows), len(weights) - 1)]).astype(np.int64)
    others, label, weight = weights[columns].sum(axis=1), rows["label"].to_numpy(), rows["weight"].to_numpy()
    own = np.zeros(len(names))
    for _ in range(_STEPS):
        chance = (1 + np.tanh((others + own[seller]) / 2)) / 2
        slope, curve = weight * (chance - label), weight * chance * (1 - chance)
        bend = np.bincount(seller, curve, len(names)) + 1
        step = (np.bincount(seller, slope, len(names)) + own) / bend
        own -= np.sign(step) * np.log1p(np.abs(step))
        if np.abs(step).max() < 1e-10:
            break
    yield names, own, bend, seller, columns, slope, curve


def _slope_and_curve(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """One partition's share of the loss's first and second derivatives by ``weights``, sellers following them."""
    size = len(weights)
    for names, _, bend, seller, columns, slope, curve in _by_seller(batches, weights):
        first = sum(np.bincount(c, slope, size) for c in columns.T)
        second = sum(np.bincount(a * size + b, curve, size * size) for a in columns.T for b in columns.T).reshape(size, size)
        for start in range(0, len(names), _SELLERS):
            n = min(_SELLERS, len(names) - start)
            rows = slice(*np.searchsorted(seller, [start, start + n]))
            shared = sum(np.bincount((seller[rows] - start) * size + c, curve[rows], n * size) for c in columns[rows].T).reshape(n, size)
            second -= shared.T @ (shared / bend[start:start + n, None])
        yield pd.DataFrame({"sums": [np.concatenate([first, second.ravel()]).tobytes()]})


def _fit_lateness(known: DataFrame, values: dict[str, list[str]], rows: int, start: float) -> tuple[np.ndarray, DataFrame]:
    """Weights of all ``values`` with the intercept last, and ``(seller_id, seller_weight)``.

    Newton's method over the few values of the other traits. Every seller's weight
    follows from them and is found where the seller's rows are, so about ten
    passes are enough for any number of sellers. Steps are shortened so that none overshoots.
    """
    spark, first = known.sparkSession, 0
    starts = []
    for trait, found in values.items():
        places = spark.createDataFrame([(v, first + i) for i, v in enumerate(found)], f"{trait} string, {trait}_place int")
        known = known.join(F.broadcast(places), trait).drop(trait)
        starts.append(first)
        first += len(found)
    penalty = np.append(np.ones(first), 0.0)
    weights = np.append(np.zeros(first), start)
    parts = max(spark.sparkContext.defaultParallelism, rows // _ROWS)
    known = known.repartition(parts, "seller_id").persist()
    for _ in range(_STEPS):
        at = weights.copy()
        sums = known.mapInPandas(lambda batches: _slope_and_curve(batches, at), "sums binary").rdd.map(
            lambda r: np.frombuffer(r.sums)).treeReduce(np.add)
        step = np.linalg.solve(sums[len(at):].reshape(len(at), -1) + np.diag(penalty), sums[:len(at)] + penalty * at)
        reach = 2 * np.maximum.reduceat(np.abs(step), [*starts, first]).sum()
        weights -= step * (np.log1p(reach) / reach if reach else 1.0)
        if reach < 1e-8:
            break
    sellers = written(known.mapInPandas(
        lambda batches: (pd.DataFrame({"seller_id": names, "seller_weight": own}) for names, own, *_ in _by_seller(batches, weights)),
        "seller_id string, seller_weight double"), "seller-weights")
    known.unpersist()
    return weights, sellers


def late_delivery_risk(sent: DataFrame) -> DataFrame:
    """``(order_id, seller_id, late_probability)`` for every shipment still under way.

    ``sent`` comes from :func:`shipments` and should be a written table. Delivered
    shipments are counted per combination of traits, and the model has one weight for
    each value of a trait; values that it has not seen weigh nothing. Spark's driver
    holds the weights of lanes, months and promised days, and those of sellers stay in a
    table. Without both late and punctual deliveries the probability is null.
    """
    known = written(sent.where(F.col("is_delivered_clean") == 1).groupBy(*TRAITS, F.col("is_late_delivery").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "deliveries")
    open_ = sent.where((F.col("is_delivered_clean") == 0) & ~F.coalesce(F.col("status").isin("canceled", "unavailable"), F.lit(False)))
    seen = known.agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("late"),
                     *[F.sort_array(F.collect_set(t)).alias(t) for t in TRAITS[1:]]).first()
    if not seen["n"] or seen["late"] in (0, seen["n"]):
        return open_.select("order_id", "seller_id", F.lit(None).cast("double").alias("late_probability"))
    values = {t: seen[t] for t in TRAITS[1:]}
    weights, sellers = _fit_lateness(known, values, seen["rows"], float(np.log(seen["late"] / (seen["n"] - seen["late"]))))
    score, left = F.lit(float(weights[-1])) + F.coalesce("seller_weight", F.lit(0.0)), iter(weights.tolist())
    open_ = open_.join(sellers, "seller_id", "left")
    for trait, found in values.items():
        known_values = sent.sparkSession.createDataFrame([(v, next(left)) for v in found], f"{trait} string, {trait}_weight double")
        open_ = open_.join(F.broadcast(known_values), trait, "left")
        score += F.coalesce(f"{trait}_weight", F.lit(0.0))
    return open_.select("order_id", "seller_id", (1 / (1 + F.exp(-score))).alias("late_probability"))
