"""Training sequences of equal length and similar cost, packed from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlens.llm.tokens import byte_bpe, tokenizer_folder

#: Tokens that are packed together; a longer document is packed by itself.
GROUP_TOKENS = 1 << 20
#: Length at which attention within a piece costs as much as everything else, for layers 4,096 wide.
EVEN_LENGTH = 24_576


def assign(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece.

    A piece costs its length plus a quadratic share for attention. The longest
    pieces go first, each to the cheapest sequence that has room for it. What
    fits nowhere whole is cut to fill the largest gap. Sequences take
    ``capacity`` tokens; those left over fill shorter ones, each a power
    of two long, so no sequence needs padding.
    """
    full, rest = divmod(sum(lengths), capacity)
    room = np.array([capacity] * full + [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1])
    size, cost = room.copy(), np.zeros(len(room))
    pieces = [(min(capacity, n - start), document, start) for document, n in enumerate(lengths) for start in range(0, n, capacity)]
    for length, document, start in sorted(pieces, key=lambda piece: -piece[0]):
        while length:
            fits = room >= length
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(length, int(room[at]))
            yield document, start, taken, at, int(size[at] - room[at])
            room[at] -= taken
            cost[at] += taken + taken * taken / EVEN_LENGTH
            start, length = start + taken, length - taken


def pack(documents: DataFrame, tokenizers: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """``(doc_id, start, ids, doc_tokens, sequence_id, offset)``: one row per piece of a document.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts
    the document's ids before them, ``offset`` those before them in their
    sequence. Each document ends with ``end_id``, so null and empty texts have
    one token. Rows are packed with their neighbours in the table, about a
    million tokens at a time: nothing is shuffled, and no task holds more than
    one such group. Rows that repeat an id or have none are documents of their own.
    An empty table gives no rows.
    """
    folder = tokenizer_folder(tokenizers)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder)
        end = np.array([end_id], dtype="<u4")
        first = TaskContext.get().partitionId() << 33

        def packed(doc_ids: list[pa.Array], tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal first
            columns = list(zip(*assign([len(t) for t in tokens], capacity)))
            document, start, length, sequence, offset = columns
            ids = [tokens[d][a:a + n].tobytes() for d, a, n in zip(document, start, length)]
            sequences = np.array(sequence) + first
            first = int(sequences.max()) + 1
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays(doc_ids).take(pa.array(document)), pa.array(start, pa.int64()), pa.array(ids, pa.binary()),
                pa.array([len(tokens[d]) for d in document], pa.int64()), pa.array(sequences), pa.array(offset, pa.int64()),
            ], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        doc_ids, tokens, n = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                doc_ids.append(batch.column("doc_id").slice(i, 1))
                tokens.append(np.concatenate((encode(text or "").astype("<u4"), end)))
                n += len(tokens[-1])
                if n >= GROUP_TOKENS:
                    yield packed(doc_ids, tokens)
                    doc_ids, tokens, n = [], [], 0
        if tokens:
            yield packed(doc_ids, tokens)

    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
