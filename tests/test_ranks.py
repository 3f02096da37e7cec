import numpy as np
import pandas as pd

from marketlens.operators.ranks import exact_quantiles, midranks


def test_exact_quantiles_match_numpy_with_ties_signs_and_groups(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([
        rng.normal(0, 1e3, 300), rng.integers(-5, 5, 200).astype(float), [0.0, -0.0, 1e-300, -1e300],
    ])
    groups = rng.integers(0, 3, vals.size)
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": vals}))
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.95, "e": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, keys=["g"]).collect()}
    for g in range(3):
        x = vals[groups == g]
        for name, q in probs.items():
            assert np.isclose(got[g][name], np.quantile(x, q), rtol=1e-12, atol=1e-9)


def test_exact_quantiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    assert exact_quantiles(df, "v", {"m": 0.5}).first()["m"] == 2.5


def test_midranks_match_pandas_average_rank(spark):
    values = [3.0, 1.0, 2.0, 2.0, 5.0, 5.0, 5.0, -1.0]
    counts = pd.Series(values).value_counts().rename_axis("v").reset_index(name="n")
    df = spark.createDataFrame(counts)
    got = {r["v"]: r["midrank"] for r in midranks(df, [], "v").collect()}
    expected = dict(zip(values, pd.Series(values).rank(method="average")))
    assert got == expected
