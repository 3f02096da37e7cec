"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import in_order, numbered, written

BITS = 64
#: Shingles whose bits are counted at once; bounds the memory for very long texts.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the XXH64 values of a text's word shingles."""
    import xxhash

    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:].tolist()
    digest, first = xxhash.xxh64_intdigest, starts[:n].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, n, _BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first[k:k + _BLOCK], last[k:k + _BLOCK])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash column: a bit is 1 if over half of the shingle hashes have it.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time. Fewer words than ``shingle`` make one shingle;
    null and empty texts get 0.
    """

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return of(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """``(offset, width)`` of one segment more than the bits that may differ."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _chain_masks(parts: list[tuple[int, int]], length: int) -> list[str]:
    """For each segment, the bits of the ``length`` segments that start with it, as signed SQL numbers."""
    masks = []
    for i in range(len(parts)):
        mask = sum(((1 << width) - 1) << offset for offset, width in ((parts * 2)[i:i + length]))
        masks.append(f"CAST({mask - (1 << BITS) if mask >> (BITS - 1) else mask} AS BIGINT)")
    return masks


def _by_segments(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame, str]:
    """``prints`` under the keys at which close fingerprints meet, for both sides of a join, and the condition on a pair.

    The 64 bits form a ring of ``max_bits + 1`` segments. If two fingerprints
    differ in at most ``max_bits`` bits, some segment starts a chain in which
    the first k segments together differ in at most ``k * max_bits /
    (max_bits + 1)`` bits, rounded down: k - 1. So the first segment is equal
    and the second differs in at most one bit; both go into the key, one
    side of the join listing every such change. The condition checks longer chains
    before the full distance. No pair is missed.
    """
    parts = _segments(max_bits)
    ring = len(parts)
    segment = [f"shiftrightunsigned(fingerprint, {offset}) & {(1 << width) - 1}L" for offset, width in parts]
    chains = F.expr("inline(array({}))".format(", ".join(
        f"struct({i} AS i, {segment[i]} AS a, {segment[(i + 1) % ring]} AS b)" for i in range(ring))))
    flips = ", ".join(f"{flip}L" for flip in [0, *(1 << bit for bit in range(max(width for _, width in parts)))])
    rest = [c for c in prints.columns if c != "fingerprint"]
    plain = prints.select(F.col("fingerprint").alias("u"), *[F.col(c).alias(f"u_{c}") for c in rest], chains)
    flipped = prints.select(F.col("fingerprint").alias("v"), *[F.col(c).alias(f"v_{c}") for c in rest], chains)
    flipped = flipped.withColumn("flip", F.expr(f"explode(array({flips}))")).withColumn("b", F.expr("b ^ flip")).drop("flip")
    near = " AND ".join([*(
        f"bit_count((u ^ v) & element_at(array({', '.join(_chain_masks(parts, length))}), i + 1)) < {length}"
        for length in range(3, ring)), f"bit_count(u ^ v) <= {max_bits}"])
    return plain, flipped, near


_KEY = ["i", "a", "b"]


def _under_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join what lies under the same keys, always by sorting.

    The planner takes the listed keys for as small as the table they are made from,
    and would send many millions of rows through the driver to every worker.
    """
    return left.join(right.hint("merge"), _KEY)


def groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(fingerprint, root)``: distinct fingerprints, and the smallest one that links of up to ``max_bits`` bits lead to.

    A family of n similar fingerprints has up to n * n / 2 links, but n - 1
    of them hold it together. So each fingerprint is first compared with the smallest one
    under each key. That joins nearly all families. What may be missing
    are links between different groups. To find them, the largest group under a key is
    not compared with itself, only with the others, and these with each other.
    """
    if max_bits < 1:
        return prints.select("fingerprint", F.col("fingerprint").alias("root"))
    plain, flipped, near = _by_segments(prints, max_bits)
    first = plain.groupBy(*_KEY).agg(F.min("u").alias("u"))
    placed = written(_rooted(prints, _under_keys(first, flipped).filter(f"u != v AND {near}").select("u", "v")), "groups")

    plain, flipped, near = _by_segments(placed, max_bits)
    sizes = plain.groupBy(*_KEY, F.col("u_root").alias("root")).agg(F.count("*").alias("n"))
    largest = sizes.groupBy(*_KEY).agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    plain, flipped = _under_keys(plain, largest), _under_keys(flipped, largest).withColumnRenamed("largest", "v_largest")
    others = _under_keys(plain.filter("u_root != largest"), flipped).unionByName(
        _under_keys(plain.filter("u_root = largest"), flipped.filter("v_root != v_largest")))
    between = others.filter(f"u_root != v_root AND {near}").select(F.col("u_root").alias("u"), F.col("v_root").alias("v"))
    roots = _rooted(placed.select(F.col("root").alias("fingerprint")).distinct(), between)
    return placed.join(roots.select(F.col("fingerprint").alias("root"), F.col("root").alias("last")), "root").select(
        "fingerprint", F.col("last").alias("root"))


def _rooted(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(fingerprint, root)`` of all nodes under some links."""
    roots = connected_components(links)
    return nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def _linked(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``(fingerprint, first, root)`` for each different fingerprint: an aggregate of its rows, and its group."""
    nodes = written(prints.groupBy("fingerprint").agg(first.alias("first")), "nodes")
    return nodes.join(groups(nodes.select("fingerprint"), max_bits), "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included. Equal fingerprints are one node of the link
    search, so thousands of copies cost no more than one. Texts without words
    have fingerprint 0 and link like any other. Rows without an id take part;
    their group's id is null only if nobody in it has one.
    """
    prints = written(
        documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    placed = _linked(prints, F.min("doc_id"), max_bits)
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(names, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without near-duplicates: of each group one row stays.

    It is the one with the smallest ``doc_id``; rows that repeat an id or have
    none are told apart by a row number, and those without an id come last.
    """
    rows = numbered(documents)
    prints = written(rows.select("row", "doc.doc_id", fingerprint(F.col("doc.text"), shingle).alias("fingerprint")), "fingerprints")
    groups = _linked(prints, F.min(in_order()), max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(groups.select("first.row"), "row", "left_semi").select("doc.*")
