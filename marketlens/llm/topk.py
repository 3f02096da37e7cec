"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written

#: Vectors in a range, queries searched together, and vectors in a block of a range.
RANGE_ROWS, QUERY_ROWS, BLOCK_ROWS = 4096, 1024, 32
_NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(row, vec_id, x)``: a row number, the id, and the components times ``scale``, rounded down, as whole numbers.

    Vectors that are null or hold null, NaN or infinite components are left
    out, as are rows without an id.
    """
    good = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.filter(good & F.col("vec_id").isNotNull()).select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("x"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows as a matrix; vectors that are too short are filled with zeros."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def search_range(queries: np.ndarray, query_ids: np.ndarray, docs: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (queries x k) of the best vectors of one range; missing ones score the least number.

    The range is cut into blocks of vectors with the same leading component.
    A block's bound for a query is the sum, over components, of the query's value
    times the block's maximum, or minimum where the query is negative. Each query takes
    the blocks by falling bound, scores them through their stored vectors, and stops when the
    next bound is below its k-th score.
    """
    lead = np.abs(docs).argmax(axis=1) if docs.shape[1] else np.zeros(len(docs), dtype=int)
    value = docs[np.arange(len(docs)), lead] if docs.shape[1] else np.zeros(len(docs))
    order = np.lexsort((-np.abs(value), value < 0, lead))
    order = np.concatenate((order, np.repeat(order[-1:], -len(order) % BLOCK_ROWS)))
    block_ids = ids[order].reshape(-1, BLOCK_ROWS).copy()
    spare = len(order) - len(ids)
    largest = [int(np.abs(m).max(initial=0)) for m in (queries, docs)]
    kind = np.float64 if largest[0] * largest[1] * max(1, docs.shape[1]) < 2**53 else np.int64  # both exact
    blocks = docs[order].reshape(len(block_ids), BLOCK_ROWS, -1).astype(kind)
    asked = queries.astype(kind)
    bounds = np.maximum(asked, 0) @ blocks.max(axis=1).T + np.minimum(asked, 0) @ blocks.min(axis=1).T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), _NONE)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(blocks)):
        at = turn[active, step]
        going = bounds[active, at] >= scores[active, -1]
        active, at = active[going], at[going]
        if not len(active):
            break
        new = (blocks[at] @ asked[active][:, :, None])[:, :, 0].astype(np.int64)
        new_ids = block_ids[at]
        new[new_ids == query_ids[active][:, None]] = _NONE
        if spare:
            new[at == len(blocks) - 1, BLOCK_ROWS - spare:] = _NONE
        new, new_ids = np.hstack((scores[active], new)), np.hstack((best[active], new_ids))
        first = np.lexsort((new_ids, ~new), axis=1)[:, :k]  # ~x falls as x grows
        scores[active], best[active] = np.take_along_axis(new, first, 1), np.take_along_axis(new_ids, first, 1)
    return scores, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row its ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``embedding``. The score is the inner
    product of the scaled, rounded vectors, as a 64-bit number; ties go to the smaller id. Rows that
    repeat an id are vectors of their own: each is found, and each one that is a query has its own ranks.
    An empty table gives no rows. The stated
    queries, in groups of a fixed size, meet every range of vectors of a fixed
    size once; a task holds one group and one range. Only ``k`` rows per query
    and range are shuffled for the final ranking.
    """
    whole = written(whole_vectors(vectors, scale), "vectors")
    queries = whole.filter(is_query)
    n_ranges = max(1, math.ceil(whole.count() / RANGE_ROWS))
    n_groups = max(1, math.ceil(queries.count() / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    docs = whole.select("row", "vec_id", "x", part(n_ranges).alias("range"), every(n_groups).alias("group"))
    asked = queries.select("row", "vec_id", "x", part(n_groups).alias("group"), every(n_ranges).alias("range"))

    def search(query_rows: pd.DataFrame, doc_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(query_rows) or not len(doc_rows):
            return pd.DataFrame({c: [] for c in ("query_row", "query_id", "row", "vec_id", "score")}, dtype="int64")
        width = max(map(len, [*query_rows["x"], *doc_rows["x"]]))
        doc_rows = doc_rows.sort_values(["vec_id", "row"])  # so that places break ties as ids do
        own = pd.Index(doc_rows["row"]).get_indexer(query_rows["row"])
        scores, at = search_range(_matrix(query_rows["x"], width), own, _matrix(doc_rows["x"], width), np.arange(len(doc_rows)), k)
        query, nth = np.nonzero(scores != _NONE)
        best = doc_rows[["row", "vec_id"]].iloc[at[query, nth]]
        return pd.DataFrame({"query_row": query_rows["row"].to_numpy()[query], "query_id": query_rows["vec_id"].to_numpy()[query],
                             "row": best["row"].to_numpy(), "vec_id": best["vec_id"].to_numpy(), "score": scores[query, nth]})

    found = asked.groupBy("range", "group").cogroup(docs.groupBy("range", "group")).applyInPandas(
        search, "query_row long, query_id long, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
