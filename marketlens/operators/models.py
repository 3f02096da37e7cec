"""Regression and classification models of review scores.

Rows are split 80/20 by a seeded key hash (stable under any partitioning),
features are standardized with training means and population standard
deviations, and both models are fitted with Spark MLlib: ordinary least
squares with the normal-equation solver (one distributed pass for the Gram
matrix), and L2-penalized logistic regression by L-BFGS. Only the five
coefficients reach the driver; scoring is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import sample_hash

FEATURES = ("price", "freight_value", "delivery_time_days", "order_item_count")
TEST_SHARE = 0.2
MIN_ROWS = 100
COEFFICIENT_SCHEMA = "term string, coefficient double, n_train bigint"


def holdout_split(
    df: DataFrame, keys: Sequence[Column | str] = ("order_id", "order_item_id"), seed: int = 42,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Add ``split``: ``test`` when the seeded key hash falls in the lowest ``test_share``."""
    h = sample_hash(*keys, seed=seed)
    return df.withColumn(
        "split", F.when(h < F.lit(test_share * 16**8), "test").otherwise("train")
    )


def regression_rows(master: DataFrame) -> DataFrame:
    """Complete rows for the score regression: all features and a positive score."""
    cond = F.col("avg_review_score") > 0
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return master.where(cond)


def satisfaction_rows(master: DataFrame, reviewed_only: bool = False) -> DataFrame:
    """Rows for the satisfaction model; the label is set before any row is dropped.

    ``label`` = 1 when the average score is at least 4, else 0, so rows
    without reviews count as unsatisfied; ``reviewed_only`` leaves them out.
    """
    if reviewed_only:
        master = master.where(F.col("avg_review_score").isNotNull())
    labelled = master.withColumn(
        "label", F.when(F.col("avg_review_score") >= 4, 1).otherwise(0).cast("int")
    )
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return labelled.where(cond)


def standardize(split: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``z_<feature>`` from training-row means and population std (0 taken as 1).

    The statistics are one aggregate over the training rows, joined back as a
    single broadcast row.
    """
    train = split.where(F.col("split") == "train")
    stats = train.agg(
        F.struct(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
        )
    ).scalar()
    joined = split.withColumn("_stats", stats)
    z = []
    for c in features:
        sd = F.col("_stats")[f"s_{c}"]
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        z.append(((F.col(c).cast("double") - F.col("_stats")[f"m_{c}"]) / sd).alias(f"z_{c}"))
    return joined.select(*split.columns, *z)


def _vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="_features").transform(df)


def _coefficients(spark: SparkSession, terms: Sequence[str], values, n_train: int) -> DataFrame:
    return spark.createDataFrame(
        [(t, float(v), int(n_train)) for t, v in zip(terms, values)], COEFFICIENT_SCHEMA
    )


def _empty_coefficients(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], COEFFICIENT_SCHEMA)


def _row_counts(scaled: DataFrame) -> tuple[int, int]:
    """All rows and training rows, from one pass."""
    row = scaled.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("n_train")
    ).first()
    return int(row["n"]), int(row["n_train"])


def fit_linear(scaled: DataFrame, label: str, features: Sequence[str] = FEATURES, min_rows: int = MIN_ROWS) -> DataFrame:
    """OLS with intercept on the training rows; five coefficient rows, or none below ``min_rows``."""
    spark = scaled.sparkSession
    n_rows, n_train = _row_counts(scaled)
    if n_rows <= min_rows:
        return _empty_coefficients(spark)
    train = _vectors(scaled.where(F.col("split") == "train"), features)
    lr = LinearRegression(
        featuresCol="_features", labelCol=label, fitIntercept=True, regParam=0.0,
        elasticNetParam=0.0, standardization=False, solver="normal",
    )
    model = lr.fit(train)
    values = [model.intercept, *model.coefficients.toArray().tolist()]
    return _coefficients(spark, ["intercept", *features], values, n_train)


def fit_logistic(scaled: DataFrame, label: str, features: Sequence[str] = FEATURES, min_rows: int = MIN_ROWS) -> DataFrame:
    """Logistic regression minimizing log-loss + ||b||^2 / 2 (intercept not penalized).

    MLlib scales the loss by 1 / n, so ``regParam = 1 / n_train`` gives the
    same minimizer.
    """
    spark = scaled.sparkSession
    n_rows, n_train = _row_counts(scaled)
    if n_rows <= min_rows:
        return _empty_coefficients(spark)
    train = _vectors(scaled.where(F.col("split") == "train"), features)
    lr = LogisticRegression(
        featuresCol="_features", labelCol=label, fitIntercept=True, regParam=1.0 / n_train,
        elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10,
    )
    model = lr.fit(train.withColumn(label, F.col(label).cast("double")))
    values = [model.intercept, *model.coefficients.toArray().tolist()]
    return _coefficients(spark, ["intercept", *features], values, n_train)


def linear_score(scaled: DataFrame, coefficients: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``_score`` = b0 + sum(b_i * z_i) using a coefficient table (a scalar subquery).

    Without coefficients (no model was fitted) no row is scored.
    """
    terms = ["intercept", *features]
    b = coefficients.agg(
        F.struct(*[F.max(F.when(F.col("term") == t, F.col("coefficient"))).alias(t) for t in terms])
    ).scalar()
    joined = scaled.withColumn("_b", b).where(F.col("_b")["intercept"].isNotNull())
    score = F.col("_b")["intercept"]
    for c in features:
        score = score + F.col("_b")[c] * F.col(f"z_{c}")
    return joined.select(*scaled.columns, score.alias("_score"))


def regression_residuals(scaled: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Actual, predicted and residual label for each test row."""
    scored = linear_score(scaled.where(F.col("split") == "test"), coefficients)
    return scored.select(
        "order_id", "order_item_id",
        F.col("label").alias("actual"), F.col("_score").alias("predicted"),
        (F.col("label") - F.col("_score")).alias("residual"),
    )


def regression_metrics(residuals: DataFrame) -> DataFrame:
    """Test MSE, RMSE and R^2 = 1 - SSE / SST (not the squared correlation); no row when empty."""
    agg = residuals.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.col("residual") ** 2).alias("mse"),
        F.sum(F.col("residual") ** 2).alias("_sse"),
        F.var_pop("actual").alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    return agg.where(F.col("n_test") > 0).select(
        "n_test", "mse", F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )


def satisfaction_scores(scaled: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Probability and class (probability > 0.5) of high satisfaction for each test row."""
    scored = linear_score(scaled.where(F.col("split") == "test"), coefficients)
    prob = 1.0 / (1.0 + F.exp(-F.col("_score")))
    return scored.select(
        "order_id", "order_item_id", F.col("label").cast("int").alias("label"),
        prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


INSTALLMENT_FEATURES = ("price", "freight_value", "delivery_time_days", "payment_installments")


def installment_models(detail: DataFrame) -> DataFrame:
    """``(model, term, value)``: score and satisfaction explained with the number of installments.

    ``detail`` is the detail master. ``linear`` predicts the review score where there is one,
    ``logistic`` whether it is at least 4 (no score counts as not). Terms are
    the coefficients on scaled features and the errors, or the accuracy, on the test rows. A model with
    too few rows gives no terms.
    """
    rows = detail.dropna(subset=list(INSTALLMENT_FEATURES))
    keys = ["order_id", "order_item_id", "payment_sequential", F.coalesce("review_id", F.lit(""))]
    scored, satisfied = rows.where(F.col("review_score").isNotNull()), F.when(F.col("review_score") >= 4, 1).otherwise(0)
    scaled = {
        "linear": standardize(holdout_split(scored.withColumn("label", F.col("review_score").cast("double")), keys), INSTALLMENT_FEATURES),
        "logistic": standardize(holdout_split(rows.withColumn("label", satisfied), keys), INSTALLMENT_FEATURES),
    }
    fits = {"linear": fit_linear(scaled["linear"], "label", INSTALLMENT_FEATURES),
            "logistic": fit_logistic(scaled["logistic"], "label", INSTALLMENT_FEATURES)}
    test = {m: linear_score(scaled[m].where(F.col("split") == "test"), fits[m], INSTALLMENT_FEATURES) for m in fits}
    errors = regression_metrics(test["linear"].select(F.col("label").alias("actual"), (F.col("label") - F.col("_score")).alias("residual")))
    right = F.avg(((F.col("_score") > 0) == (F.col("label") == 1)).cast("int"))
    terms = [fits[m].select(F.lit(m).alias("model"), "term", F.col("coefficient").alias("value")) for m in fits]
    terms.append(errors.select(F.lit("linear").alias("model"), F.inline(F.array(
        *[F.struct(F.lit(c).alias("term"), F.col(c).alias("value")) for c in ("mse", "rmse", "r2")]))))
    terms.append(test["logistic"].agg(F.lit("logistic").alias("model"), F.lit("accuracy").alias("term"), right.alias("value")).where("value is not null"))
    return reduce(DataFrame.unionAll, terms)


def classification_report(scores: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Built from the 2 x 2 confusion counts (one aggregate); 0/0 is 0.
    """
    y, p = F.col("label"), F.col("prediction")
    c = scores.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if((y == a) & (p == b)).alias(f"_c{a}{b}") for a in (0, 1) for b in (0, 1)],
    )

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    per_class = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"_c{k}{k}"), F.col(f"_c{o}{k}"), F.col(f"_c{k}{o}")
        prec, rec = div(tp, tp + fp), div(tp, tp + fn)
        per_class += [
            prec.alias(f"_p{k}"), rec.alias(f"_r{k}"),
            div(2 * prec * rec, prec + rec).alias(f"_f{k}"), (tp + fn).alias(f"_s{k}"),
        ]
    c = c.select("*", *per_class)
    acc = div(F.col("_c00") + F.col("_c11"), F.col("_all"))

    def wavg(m):
        return div(F.col(f"_{m}0") * F.col("_s0") + F.col(f"_{m}1") * F.col("_s1"), F.col("_all"))

    rows = [
        F.struct(F.lit("0").alias("class_label"), F.col("_p0").alias("precision"),
                 F.col("_r0").alias("recall"), F.col("_f0").alias("f1"), F.col("_s0").alias("support")),
        F.struct(F.lit("1").alias("class_label"), F.col("_p1").alias("precision"),
                 F.col("_r1").alias("recall"), F.col("_f1").alias("f1"), F.col("_s1").alias("support")),
        F.struct(F.lit("accuracy").alias("class_label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("_all").alias("support")),
        F.struct(F.lit("macro avg").alias("class_label"),
                 ((F.col("_p0") + F.col("_p1")) / 2).alias("precision"),
                 ((F.col("_r0") + F.col("_r1")) / 2).alias("recall"),
                 ((F.col("_f0") + F.col("_f1")) / 2).alias("f1"), F.col("_all").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), wavg("p").alias("precision"),
                 wavg("r").alias("recall"), wavg("f").alias("f1"), F.col("_all").alias("support")),
    ]
    return c.select(F.explode(F.array(*rows)).alias("_r")).select(
        "_r.class_label", "_r.precision", "_r.recall", "_r.f1",
        F.col("_r.support").cast("bigint").alias("support"),
    )


# Reference SQL (DuckDB) of the split and the scaling.
def _hash_sql() -> str:
    return "CAST(('0x' || substr(md5('42:' || order_id || ':' || CAST(order_item_id AS VARCHAR)), 1, 8)) AS BIGINT)"


def _split_rows_sql() -> str:
    from marketlens.operators.masters import ITEM_MASTER_SQL

    cond = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    return f"""WITH item_master AS ({ITEM_MASTER_SQL}),
split AS (
  SELECT *, CASE WHEN {_hash_sql()} < {TEST_SHARE * 16**8} THEN 'test' ELSE 'train' END AS split
  FROM item_master WHERE {cond} AND avg_review_score > 0
)
"""


HOLDOUT_SPLIT_SQL = _split_rows_sql() + "SELECT order_id, order_item_id, split FROM split"

STANDARDIZE_FEATURES_SQL = _split_rows_sql() + ", stats AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) IS NULL OR stddev_pop({c}) = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}) END AS s_{c}"
    for c in FEATURES
) + " FROM split WHERE split = 'train')\nSELECT order_id, order_item_id, split, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS z_{c}" for c in FEATURES
) + ", avg_review_score AS label FROM split JOIN stats ON TRUE"
