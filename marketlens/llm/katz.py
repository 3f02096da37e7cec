"""A Katz backoff language model of word pairs, and the texts' probability under it.

Texts are read once, into blocks of tokens. What a block must know about the
whole corpus (counts of its words and pairs, backoff weights of its
histories) it asks for by hash: questions are grouped by ranges of hashes,
each range adds up what all blocks say about its hashes, and the answers are
written as a table from which they return to the blocks. No table is held
whole by a task or the driver, so the model grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written

#: Bytes of text in a block (a longer text is a block by itself), and about how many hashes a range answers for.
BLOCK_BYTES, RANGE_KEYS = 16 << 20, 1_000_000
#: Counts up to this one are discounted by Good-Turing estimates.
_DISCOUNTED = 5
#: Places, in every block's word list, of the end of a text and of what stands before its first word.
_END, _START = 0, 1

_BLOCK = "held array<boolean>, sizes array<int>, tokens array<int>, words array<long>, n array<int>"
_ANSWER = "block long, part int, totals array<long>, own array<boolean>, seen array<long>"
_SCORED = ("block long, sizes array<int>, known array<int>, base array<double>, score array<double>, backed array<int>, "
           "histories array<int>, words array<long>, n array<long>, mass array<double>, lower array<double>")


def read_block(texts: list[bytes | None], held: np.ndarray) -> dict[str, np.ndarray]:
    """Tokens per text, each token's place in the word list, the words' hashes and their counts in texts not held out.

    A-Z are lower-cased, words are split at ASCII white space, and each text
    has an end token. Null counts as empty. The start's count is that of texts.
    """
    import xxhash

    places = {b"": _END, b" ": _START}
    tokens = []
    for text in texts:
        words = text.lower().split() if text else []
        tokens.append(np.fromiter((places.setdefault(w, len(places)) for w in words), dtype=np.int32, count=len(words)))
        tokens.append(np.array([_END], dtype=np.int32))
    sizes = np.array([len(t) + 1 for t in tokens[::2]], dtype=np.int32)
    tokens = np.concatenate(tokens)
    n = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(places))
    n[_START] = (~held).sum()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in places), dtype=np.uint64, count=len(places))
    return {"sizes": sizes, "tokens": tokens, "words": hashes.view(np.int64), "n": n.astype(np.int32)}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block; ids stay in Arrow, so that large and null ones keep their values."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        block = np.cumsum([len(t or b"") for t in texts]) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            held = batch.column("held").slice(a, b - a)
            read = read_block(texts[a:b], held.to_numpy(zero_copy_only=False).astype(bool))
            columns = {"doc_ids": batch.column("doc_id").slice(a, b - a), "held": held, **{k: pa.array(v) for k, v in read.items()}}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()], names=list(columns))


def pairs_of(tokens: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's history, as a place in the word list, and the hash of history and token."""
    before = np.concatenate(([_START], tokens[:-1]))
    before[np.cumsum(sizes) - sizes] = _START
    return before, words[before] * np.int64(0x5851F42D4C957F2D) + words[tokens]


def _by_range(block: int, keys: np.ndarray, n_ranges: int, **values: np.ndarray) -> pd.DataFrame:
    """Sorted hashes of a block and their values, one row for each range that has some."""
    cuts = np.searchsorted(keys, np.array([i * (2**64 // n_ranges) - 2**63 for i in range(1, n_ranges)], dtype=np.int64))
    cuts = [0, *cuts.tolist(), len(keys)]
    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    columns = {name: [v[a:b] for _, a, b in parts] for name, v in {"keys": keys, **values}.items()}
    return pd.DataFrame({"block": block, "part": [i for i, _, _ in parts], **columns})


def _ask_words(n_ranges: int):
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                order = np.argsort(row.words)
                yield _by_range(row.block, row.words[order], n_ranges, n=row.n[order])

    return ask


def _ask_pairs(n_ranges: int):
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                _, pairs = pairs_of(row.tokens, row.sizes, row.words)
                keys, at = np.unique(pairs, return_inverse=True)
                learned = at[np.repeat(~row.held.astype(bool), row.sizes)]
                yield _by_range(row.block, keys, n_ranges, n=np.bincount(learned, minlength=len(keys)).astype(np.int32))

    return ask


def _add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts for one range of hashes.

    ``own`` marks one of the places where a hash is asked for, and ``seen``,
    in the first row, says how many hashes have the counts 0 to 6 and more.
    """
    _, first, at = np.unique(np.concatenate(asked["keys"].tolist()), return_index=True, return_inverse=True)
    totals = np.bincount(at, np.concatenate(asked["n"].tolist())).astype(np.int64)
    own = np.zeros(len(at), dtype=bool)
    own[first] = True
    cuts = np.cumsum(asked["keys"].map(len).to_numpy())[:-1]
    seen = np.zeros((len(asked), _DISCOUNTED + 3), dtype=np.int64)
    seen[0] = np.bincount(np.minimum(totals, _DISCOUNTED + 2), minlength=_DISCOUNTED + 3)
    return pd.DataFrame({"block": asked["block"], "part": asked["part"], "totals": np.split(totals[at], cuts),
                         "own": np.split(own, cuts), "seen": list(seen)})


def _weigh(asked: pd.DataFrame) -> pd.DataFrame:
    """Logarithms of the backoff weights for one range of histories.

    A weight makes its history's distribution sum to 1: what the discounted
    pairs leave, over what the single-word distribution gives to all other words.
    """
    keys, n, mass, lower = (np.concatenate(asked[c].tolist()) for c in ("keys", "n", "mass", "lower"))
    _, first, at = np.unique(keys, return_index=True, return_inverse=True)
    weights = np.log10((1 - np.bincount(at, mass) / (n[first] + 0.5)) / (1 - np.bincount(at, lower))) if len(at) else np.zeros(0)
    cuts = np.cumsum(asked["keys"].map(len).to_numpy())[:-1]
    return pd.DataFrame({"block": asked["block"], "part": asked["part"], "weights": np.split(weights[at], cuts)})


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing discount ratios for the counts 0 to 5; ``seen[r]`` pairs have the count r.

    Where the corpus gives no estimate between 0 and 1, half an occurrence is taken off.
    """
    ratios = np.array([1.0] + [(r - 0.5) / r for r in range(1, _DISCOUNTED + 1)])
    rest = (_DISCOUNTED + 1) * seen[_DISCOUNTED + 1] / seen[1] if seen[1] else 1.0
    for r in range(1, _DISCOUNTED + 1):
        if seen[r] and rest < 1:
            ratio = ((r + 1) * seen[r + 1] / seen[r] / r - rest) / (1 - rest)
            ratios[r] = ratio if 0 < ratio < 1 else ratios[r]
    return ratios


def _score(ratios: np.ndarray, total: float):
    """Scores of a block's texts but for backoff weights, and what its own pairs add to those weights."""

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = blocks.iloc[0]
        sizes, tokens, words = row["sizes"], row["tokens"], row["words"]
        answers = answers.sort_values("part")
        of_words, of_pairs = answers[~answers["pair"]], answers[answers["pair"]]
        n = np.empty(len(words), dtype=np.int64)
        n[np.argsort(words)] = np.concatenate(of_words["totals"].tolist())
        single = np.log10(n + 0.5) - math.log10(total)

        before, pairs = pairs_of(tokens, sizes, words)
        _, first, at = np.unique(pairs, return_index=True, return_inverse=True)
        times = np.concatenate(of_pairs["totals"].tolist())
        kept = times * np.where(times <= _DISCOUNTED, ratios[np.minimum(times, _DISCOUNTED)], 1.0)
        chance = np.log10(np.where(times > 0, kept, 1) / (n[before[first]] + 0.5))
        own = np.concatenate(of_pairs["own"].tolist()).astype(bool) & (times > 0)
        history, word = before[first][own], tokens[first][own]
        mass = np.bincount(history, kept[own], minlength=len(words))
        lower = np.bincount(history, (n[word] + 0.5) / total, minlength=len(words))

        starts = np.cumsum(sizes) - sizes
        by_text = lambda values: np.add.reduceat(values, starts)
        found = times[at] > 0
        return pd.DataFrame([{
            "block": row["block"], "sizes": sizes, "known": by_text((n[tokens] > 0).astype(np.int32)), "base": by_text(single[tokens]),
            "score": by_text(np.where(found, chance[at], single[tokens])), "backed": by_text((~found).astype(np.int32)),
            "histories": before[~found].astype(np.int32), "words": words, "n": n, "mass": mass, "lower": lower}])

    return score


def _ask_weights(n_ranges: int):
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                order = np.argsort(row.words)
                yield _by_range(row.block, row.words[order], n_ranges, n=row.n[order], mass=row.mass[order], lower=row.lower[order])

    return ask


def _back_off(scored: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Scores with the backoff weights of the tokens whose pairs the model has not seen."""
    row = scored.iloc[0]
    weights = np.empty(len(row["words"]))
    weights[np.argsort(row["words"])] = np.concatenate(answers.sort_values("part")["weights"].tolist())
    sums = np.concatenate(([0.0], np.cumsum(weights[row["histories"]])))
    ends = np.cumsum(row["backed"])
    return pd.DataFrame([{"block": row["block"], "n_tokens": row["sizes"], "n_known": row["known"], "base_score": row["base"],
                          "score": row["score"] + sums[ends] - sums[ends - row["backed"]]}])


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    The model learns from all documents for which ``held_out`` is false, and
    keeps every word and pair. Pair counts up to 5 are discounted by
    Good-Turing estimates; half an occurrence is added to each history's count, so
    that something is left for other words. Scores are decimal logarithms;
    ``base_score`` is that of single words. Repeated and null ids do no harm.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", held_out.alias("held"), "text").mapInArrow(_blocks, f"doc_ids array<{kind}>, {_BLOCK}")
    blocks = written(texts.withColumn("block", F.monotonically_increasing_id()), "blocks", large_rows=True)
    learned = F.aggregate(F.arrays_zip("held", "sizes"), F.lit(0).cast("long"), lambda s, x: s + F.when(x["held"], 0).otherwise(x["sizes"]))
    n_words, n_all, n_learned = blocks.agg(*[
        F.coalesce(F.sum(c), F.lit(0)) for c in (F.size("words"), F.size("tokens"), learned)]).first()
    word_ranges, pair_ranges = (math.ceil((n + 1) / RANGE_KEYS) for n in (n_words, n_all))

    def answers(asked: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
        found = written(asked.groupBy("part").applyInPandas(_add_up, _ANSWER), name)
        seen = found.agg(*[F.coalesce(F.sum(F.col("seen")[r]), F.lit(0)) for r in range(_DISCOUNTED + 3)]).first()
        return found.drop("seen"), list(seen)

    question = "block long, part int, keys array<long>, n array<int>"
    words, seen_words = answers(blocks.select("block", "words", "n").mapInPandas(_ask_words(word_ranges), question), "words")
    pairs, seen_pairs = answers(
        blocks.select("block", "held", "sizes", "tokens", "words").mapInPandas(_ask_pairs(pair_ranges), question), "pairs")
    different = max(0, sum(seen_words[1:]) - 1)  # the start is no word
    total = n_learned + 0.5 * (different + 1)

    counts = words.withColumn("pair", F.lit(False)).unionByName(pairs.withColumn("pair", F.lit(True)))
    scored = written(blocks.select("block", "sizes", "tokens", "words").groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        _score(discounts(seen_pairs), total), _SCORED), "scores", large_rows=True)
    weights = scored.select("block", "words", "n", "mass", "lower").mapInPandas(
        _ask_weights(word_ranges), "block long, part int, keys array<long>, n array<long>, mass array<double>, lower array<double>",
    ).groupBy("part").applyInPandas(_weigh, "block long, part int, weights array<double>")
    final = scored.drop("n", "mass", "lower").groupBy("block").cogroup(weights.groupBy("block")).applyInPandas(
        _back_off, "block long, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>")
    rows = blocks.select("block", F.col("doc_ids").alias("doc_id"), F.col("held").alias("held_out")).join(final, "block")
    return rows.select(F.inline(F.arrays_zip("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_learned).cast("long").alias("train_tokens"), "base_score", "score")
