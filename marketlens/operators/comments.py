"""How satisfied review comments sound, learned from the scores of other comments."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans.catalog import written_model


def comment_words(message: Column) -> Column:
    """The different words of a message: runs of letters and combining marks, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(message, F.lit(r"([\p{L}\p{M}]+)")), F.lower))


def comment_sentiment(reviews: DataFrame) -> DataFrame:
    """``(review_id, order_id, review_score, satisfaction)`` for every row of cleaned ``reviews``.

    A logistic model with a weight per word learns from scored comments
    whether the score is at least 4; its penalty is half the sum of squared weights.
    Messages without known words get the chance that the intercept gives.
    Without scores of both kinds nothing can be learned and satisfaction is null. The
    driver holds one weight for each different word, whatever the number of comments.
    """
    rows = reviews.select("review_id", "order_id", "review_score", comment_words(F.col("review_comment_message")).alias("_words"))
    train = rows.where(F.col("review_score").isNotNull()).withColumn("label", (F.col("review_score") >= 4).cast("double"))
    seen = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).first()
    n_words = train.select(F.explode("_words")).distinct().count()
    columns = ["review_id", "order_id", "review_score"]
    if not seen["n"] or seen["good"] in (0, seen["n"]):
        return rows.select(*columns, F.lit(None).cast("double").alias("satisfaction"))
    if not n_words:
        return rows.select(*columns, F.lit(seen["good"] / seen["n"]).alias("satisfaction"))
    words = CountVectorizer(inputCol="_words", outputCol="_vector", binary=True, vocabSize=n_words).fit(train)
    model = written_model(LogisticRegression(
        featuresCol="_vector", regParam=1.0 / seen["n"], elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12,
    ).fit(words.transform(train)))
    return model.transform(words.transform(rows)).select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("satisfaction"))
