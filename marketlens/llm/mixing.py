"""Mixing sources to target weights without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written

#: A document's place in its source's order: three digits of 12 bits each.
_DIGIT, _DIGITS = 12, 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(text: Column) -> Column:
    """A fixed pseudo-random place from 0 to 2^36 - 1; it depends on the id and the text only."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - _DIGIT * _DIGITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from one row per source.

    Sources in code-point order, null last, take the weights in turn and
    share the sum of all sizes. A target stops at ``most`` times the source's
    size; what is over goes to the others by weight. In the order of cap per
    weight, the sources that reach their cap come first, so one running sum
    finds the common rate of all others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")).alias("weight"))
    rows = rows.withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("rate", rate).withColumn("open", F.col("cap") > F.col("rate") * F.col("weight"))
    common = F.max(F.when(F.col("open"), F.col("rate"))).over(every)
    return rows.select("source", "source_size", F.when(F.col("open"), common * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole ``copies`` of every document and the place below which one more is taken.

    A histogram of words by source and first digit of the place finds the
    digit in which the budget runs out; the next digits refine that cell alone.
    What is left is less than the words of one cell of 2^-36 of the source.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    cuts = targets.select("*", copies.alias("copies")).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("cut"))
    cuts = written(cuts, "cuts")
    for digit in range(_DIGITS):
        shift = _DIGIT * (_DIGITS - 1 - digit)
        open_cell = cuts.select(F.col("source").alias("s"), "cut")
        inside = sized.join(open_cell, sized["source"].eqNullSafe(F.col("s")) & (F.shiftrightunsigned("place", shift + _DIGIT) == F.col("cut")))
        cells = inside.groupBy("s", F.shiftrightunsigned("place", shift).alias("cell")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("cell"))
        cells = cells.withColumn("before", upto - F.col("words"))
        joined = cells.join(cuts.select("source", "left"), F.col("s").eqNullSafe(F.col("source")))
        last = joined.filter("before <= left").groupBy("s").agg(F.max(F.struct("cell", "before", "words")).alias("at"))
        # With the last digit the cell itself is taken if that comes nearer to the target.
        nearer = (F.col("left") - F.col("at.before") > F.col("at.words") / 2).cast("long") if digit == _DIGITS - 1 else F.lit(0)
        cuts = written(cuts.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("left") - F.coalesce("at.before", F.lit(0))).alias("left"),
            F.coalesce(F.col("at.cell") + nearer, F.shiftleft("cut", _DIGIT)).alias("cut")), "cuts")
    return cuts.drop("left")


def mixture(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and, per source, the cut that mixes them to ``weights``.

    The text is read once; all later steps use the narrow table of sizes.
    """
    sized = written(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _place(F.col("text")).alias("place")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, _cuts(sized, source_targets(sizes, weights, most))


def _copies() -> Column:
    return F.col("copies") + (F.col("place") < F.col("cut")).cast("long")


def mixed_sizes(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``taken`` is the number of words that the mix takes from it: all of them,
    as often as the document is taken, or none. Empty texts have size 0 and
    take part with 0 words; rows that repeat both id and text are taken or
    left together. The same input gives the same mix.
    """
    sized, cuts = mixture(documents, weights, most)
    cuts = cuts.withColumnRenamed("source", "s")
    return sized.join(cuts, sized["source"].eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def take_mixture(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The documents that the mix takes, each once, with how often it is taken in a last column ``mix_copies``.

    If they have a column of that name, it stays and the new one is called ``mix_copies_1``. An empty table gives no rows.
    """
    name = "mix_copies"
    while name in documents.columns:
        name += "_1"
    _, cuts = mixture(documents, weights, most)
    cuts = cuts.select(F.col("source").alias("s"), "copies", "cut")
    rows = documents.select(F.struct("*").alias("doc"), F.col("source").alias("own"), _place(F.col("text")).alias("place"))
    taken = rows.join(cuts, F.col("own").eqNullSafe(F.col("s"))).select("doc", _copies().alias("n")).filter("n > 0")
    return taken.select("doc.*", F.col("n").alias(name))
