"""Which tokens of two tokenizers cover the same bytes, and how often they do so in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.llm.tokens import byte_bpe, byte_tokens, piece_bpe, piece_tokens, tokenizer_folder

#: Characters of text that are aligned together; a longer document is aligned by itself.
BLOCK_CHARS = 1 << 20
#: A tokens in a stretch: longer documents are merged from several places at once.
STRETCH = 512
#: What a link advances: the A token ends, the B token ends, or both, which cuts the document there.
_A, _B, _CUT = 1, 2, 3


def merge(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A and B token of each link, in order, and which of the two end with it.

    ``a_ends`` and ``b_ends`` hold where the tokens end in the joined bytes of
    all documents; both tokenizers cover the same bytes. The A tokens are dealt
    into stretches. One vector holds each stretch's place in A, another its place in B.
    A step links the tokens at all places, moves past those that end first, and drops
    finished stretches, so the steps do not grow with the number or length of documents.
    """
    a = np.arange(0, len(a_ends), STRETCH)
    last = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.append(0, a_ends)[a], side="right")
    at_a, at_b = (np.full(len(a_ends) + len(b_ends), -1, dtype=np.int32) for _ in range(2))
    moves = np.zeros(len(at_a), dtype=np.int8)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        ends_a, ends_b = a_end <= b_end, b_end <= a_end
        place = a + b  # grows along each document, so links come out in order
        at_a[place], at_b[place], moves[place] = a, b, ends_a * _A + ends_b * _B
        a, b = a + ends_a, b + ends_b
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    linked = at_a >= 0
    return at_a[linked], at_b[linked], moves[linked]


def _count_pairs(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each link's place among the different pairs, these pairs, and how many documents have each."""
    order = np.argsort(keys, kind="stable")
    keys, document = keys[order], document[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    new_document = new | np.append(True, document[1:] != document[:-1])[:len(keys)]
    places = np.empty(len(keys), dtype=np.int32)
    places[order] = np.cumsum(new) - 1
    return places, keys[new], np.add.reduceat(new_document, np.flatnonzero(new), dtype=np.int32) if len(keys) else np.zeros(0, np.int32)


def align_texts(texts: list[str | None], folder: str) -> dict[str, np.ndarray]:
    """Links of some documents: how many each has, the pair of each link and what it ends, and the pairs' document counts."""
    a_bytes, b_bytes = byte_tokens(folder), piece_tokens(folder)
    encode, pieces = byte_bpe(folder, plain_specials=True), piece_bpe(folder).encode([text or "" for text in texts], num_threads=1)
    a_ids, b_ids, owner = [], [], []
    for i, (text, b) in enumerate(zip(texts, pieces)):
        # the byte-level tokenizer keeps every byte; the other one may not
        if text and b"".join(map(b_bytes.__getitem__, b)) == b" " + text.encode():
            a_ids.append(encode(" " + text).astype(np.int64))
            b_ids.append(np.array(b, dtype=np.int64))
            owner.append(np.full(len(a_ids[-1]), i))
    a_ids, b_ids, owner = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (a_ids, b_ids, owner))
    ends = lambda ids, tokens: np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[ids])
    a, b, moves = merge(ends(a_ids, a_bytes), ends(b_ids, b_bytes))
    links, pairs, documents = _count_pairs(a_ids[a] << 32 | b_ids[b], owner[a])
    return {"sizes": np.bincount(owner[a], minlength=len(texts)), "links": links, "moves": moves, "pairs": pairs, "documents": documents}


def _blocks(folder: str):
    """One row per block; Spark only carries the long lists of links, so they are packed."""
    import zstandard

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            block = np.cumsum([len(text or "") for text in texts]) // BLOCK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start < end:
                    found = align_texts(texts[start:end], folder)
                    packed = {name: pa.array([zstandard.compress(found.pop(name).tobytes())]) for name in ("links", "moves")}
                    lists = {"doc_ids": batch.column("doc_id").slice(start, end - start), **{name: pa.array(v) for name, v in found.items()}}
                    yield pa.RecordBatch.from_pydict(packed | {
                        name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in lists.items()})

    return blocks


def _notation(a: np.ndarray, b: np.ndarray, moves: np.ndarray, ends: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each document; ``ends`` holds the number of links up to its end."""
    cut = moves == _CUT
    group = np.cumsum(cut) - cut
    of_a, of_b = np.flatnonzero(moves & _A), np.flatnonzero(moves & _B)
    n_a, n_b = (np.append(0, np.cumsum(np.bincount(group[own], minlength=cut.sum()))) for own in (of_a, of_b))
    place_a, place_b = np.arange(len(of_a)) + n_b[group[of_a]], np.arange(len(of_b)) + n_a[group[of_b] + 1]
    digits = np.arange(max(a.max(initial=0), b.max(initial=0)) + 1).astype("S")
    digits = digits.view(np.uint8).reshape(len(digits), -1)
    written_ids = np.zeros((len(of_a) + len(of_b), digits.shape[1] + 1), dtype=np.uint8)
    written_ids[place_a, :-1], written_ids[place_b, :-1] = digits[a[of_a]], digits[b[of_b]]
    written_ids[place_a, -1] = np.where(cut[of_a], ord("|"), ord(","))
    written_ids[place_b, -1] = np.where(cut[of_b], ord(";"), ord(","))
    tokens = np.append(0, np.cumsum((moves & _A > 0).astype(np.int64) + (moves & _B > 0)))[ends]
    filled = written_ids != 0
    stops = np.append(0, np.cumsum(filled.sum(axis=1)))[tokens].tolist()
    text = written_ids[filled].tobytes().decode()
    return [text[start:max(start, stop - 1)] for start, stop in zip([0, *stops], stops)]


def _describe(block: pa.Table, counts: pa.Table) -> pa.Table:
    """One row per document of a block, with the corpus-wide counts of its pairs."""
    import zstandard

    unpacked = lambda name, kind: np.frombuffer(zstandard.decompress(block.column(name)[0].as_py()), dtype=kind)
    doc_ids, sizes, pairs = (block.column(name).combine_chunks().flatten() for name in ("doc_ids", "sizes", "pairs"))
    links, moves, sizes, pairs = unpacked("links", np.int32), unpacked("moves", np.int8), sizes.to_numpy(), pairs.to_numpy()
    n, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
    place = counts.column("place").to_numpy()
    n[place], best[place] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
    ends = np.cumsum(sizes)
    total = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, ends)])
    keys = pairs[links]
    return pa.table({
        "doc_id": doc_ids, "n_a": total(moves & _A > 0), "n_b": total(moves & _B > 0), "n_groups": total(moves == _CUT),
        "n_links": sizes, "n_best": total(best[links]), "count_sum": total(n[links]),
        "groups": _notation(keys >> 32, keys & 0xFFFFFFFF, moves, ends)})


def align_tokenizers(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every document.

    A is the byte-level BPE vocabulary, B the one with byte fallback; both
    read the text after a space, and the names of special tokens are ordinary text. A link is a
    token of A and one of B that share bytes. Where tokens of both end, the
    document is cut into groups, which ``groups`` lists as
    ``a1,a2|b1;a3|b2,b3``. The count of a pair of ids is the number of documents that
    have it linked; ``count_sum`` adds the counts of all links, and ``n_best``
    says how many links have the highest count of their A id.

    Null and empty texts, and those that B does not keep byte by byte, have no
    tokens: zeros and an empty text. Rows that repeat an id or have none are
    documents of their own. An empty table gives no rows.

    Documents are aligned in blocks of about a megabyte. A block asks for the
    corpus-wide counts of its different pairs, so far fewer rows are shuffled than there
    are links.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    aligned = documents.select("doc_id", "text").mapInArrow(
        _blocks(tokenizer_folder(tokenizers)),
        f"links binary, moves binary, doc_ids array<{kind}>, sizes array<long>, pairs array<long>, documents array<int>")
    blocks = written(aligned.withColumn("block", F.monotonically_increasing_id()), "alignments")
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of")).select("asker", "place", "of.*")
    of_a = Window.partitionBy(F.shiftright("pairs", 32))  # never more rows than B has ids
    counts = asked.groupBy("pairs").agg(F.sum("documents").alias("n")).withColumn("best", F.col("n") == F.max("n").over(of_a))
    answers = asked.join(counts, "pairs").select("asker", "place", "n", "best")
    return blocks.drop("documents").groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        _describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
