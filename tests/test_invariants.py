import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import stats
from marketlens.operators.ranks import exact_quantiles, midranks
from marketlens.operators.rollups import item_rollup, payment_rollup

values = st.lists(
    st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(values)
def test_quantiles_match_numpy_and_ignore_partitioning(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    probs = {"a": 0.1, "b": 0.5, "c": 0.9}
    one = exact_quantiles(df.repartition(1), "v", probs).first()
    many = exact_quantiles(df.repartition(7), "v", probs).first()
    for name, q in probs.items():
        assert one[name] == many[name]
        assert np.isclose(one[name], np.quantile(np.array(xs), q), rtol=1e-12, atol=1e-9)


@settings(max_examples=8, deadline=None)
@given(values)
def test_midranks_sum_to_triangular_number(spark, xs):
    counts = pd.Series(xs).value_counts().rename_axis("v").reset_index(name="n")
    ranked = midranks(spark.createDataFrame(counts), [], "v")
    total = ranked.agg(F.sum(F.col("midrank") * F.col("n"))).first()[0]
    n = len(xs)
    assert total == n * (n + 1) / 2


def test_rollups_conserve_totals(spark):
    rng = np.random.default_rng(11)
    lines = pd.DataFrame({
        "order_id": rng.integers(0, 40, 300).astype(str),
        "order_item_id": np.arange(300),
        "product_id": rng.integers(0, 9, 300).astype(str),
        "seller_id": rng.integers(0, 4, 300).astype(str),
        "price": rng.integers(100, 10_000, 300) / 100,
        "freight_value": rng.integers(0, 3_000, 300) / 100,
    })
    lines["item_total_value"] = lines.price + lines.freight_value
    df = spark.createDataFrame(lines)
    r = item_rollup(df.repartition(5)).agg(
        F.sum("order_items_total_value"), F.sum("order_item_count")
    ).first()
    assert round(r[0], 6) == round(lines.item_total_value.sum(), 6) and r[1] == 300
    pays = spark.createDataFrame(
        lines[["order_id", "order_item_id", "price"]].rename(
            columns={"order_item_id": "payment_sequential", "price": "payment_value"}
        ).assign(payment_type="credit_card", payment_installments=1,
                 payment_value_per_installment=lambda d: d.payment_value,
                 is_credit_card=1, is_full_payment=1)
    )
    p = payment_rollup(pays).agg(F.sum("total_payment_value"), F.sum("payment_row_count")).first()
    assert round(p[0], 6) == round(lines.price.sum(), 6) and p[1] == 300


def test_mann_whitney_u_statistics_add_up(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 2, 200), rng.integers(0, 30, 200))]
    df = spark.createDataFrame(rows, "f int, v double")
    swapped = df.withColumn("f", 1 - F.col("f"))
    a = stats.mann_whitney(df, "f", "v").first()
    b = stats.mann_whitney(swapped, "f", "v").first()
    assert a.u_stat + b.u_stat == a.n_card * a.n_other
    assert a.p_value == b.p_value
