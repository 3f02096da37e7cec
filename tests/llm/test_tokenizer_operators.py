"""Packing and tokenizer alignment against plain versions over small rows made up for the test."""

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

pytest.importorskip("marketlens.llm")

from marketlens.llm.alignment import align_tokenizers
from marketlens.llm.packing import assign, pack
from marketlens.llm.tokens import byte_bpe, byte_tokens, piece_bpe, piece_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

DOCS = "doc_id long, text string, sizes string, ids int, block string"
#: Texts of many kinds; the control strings and words are made up for the test.
TEXTS = ["Plain words, twice over. Plain words!", None, "", " ", "  two  spaces\n\nand\tlines ", "naïve café – 日本語 😀", "a</s><|endoftext|>b <s>",
         "a▁b", "x" * 3000, "word " * 5000, "the cat. the dog's 1234 cats", "the cat. the dog's 1234 cats", "\x00\x01 control", "\r\n"]


def docs(spark, texts):
    rows = [(i, text, "own", 1, "own") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, "same id", "own", 1, "own"), (None, "no id", "own", 1, "own")], DOCS).repartition(3)


def printable_bytes():
    """How the vocabulary's other file writes bytes: printable ones as they are, the rest as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(other)}}


def test_both_files_of_the_byte_level_vocabulary_merge_alike():
    """Merging by rank rebuilds each token from the very pair that the other file lists for it."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as file:
        model = json.load(file)["model"]
    ranks = {token: i for i, token in enumerate(byte_tokens(FOLDER))}
    table = printable_bytes()
    byte_level = lambda name: bytes(map(table.__getitem__, name))
    assert {byte_level(name): i for name, i in model["vocab"].items() if i < len(ranks)} == ranks
    for merge in model["merges"]:
        pair = [byte_level(part) for part in (merge.split(" ") if isinstance(merge, str) else merge)]
        token = b"".join(pair)
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
            assert rank < ranks[token]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        assert parts == pair


def test_texts_the_rank_file_cannot_split_are_encoded_all_the_same():
    assert (byte_bpe(FOLDER)(" " * 1_000_000 + "a") == [220] * 999_999 + [257]).all()


def test_packed_pieces_give_back_every_document(spark):
    table = docs(spark, TEXTS)
    pieces = pack(table, capacity=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_document[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    encode = byte_bpe(FOLDER)
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids = [token for _, part, _ in sorted(by_document[i]) for token in part]
            assert ids == [*encode(text or "").tolist(), 1]
            assert {n for _, _, n in by_document[i]} == {len(ids)}
    assert {n for _, _, n in by_document[3]} == {2, 3} and None in by_document
    for parts in by_sequence.values():
        length = 0
        for offset, n in sorted(parts):
            assert offset == length
            length += n
        assert length <= 256 and length & (length - 1) == 0
    assert pack(table.limit(0)).count() == 0


def test_sequences_are_full_and_cost_about_the_same():
    pick = np.random.default_rng(4)
    lengths = [int(x) for x in pick.lognormal(5.5, 1, 3000)]
    filled, cost = Counter(), Counter()
    for document, start, n, sequence, offset in assign(lengths, 2048):
        filled[sequence] += n
        cost[sequence] += n * n
    full = [s for s, n in filled.items() if n == 2048]
    assert len(full) == sum(lengths) // 2048 and sum(filled.values()) == sum(lengths)
    whole = [cost[s] for s in full if cost[s] < 1500 ** 2]
    assert np.std(whole) < 0.5 * np.mean(whole)


def plain_alignment(text):
    """Byte ranges of both token lists, compared pair by pair within reach."""
    if not text:
        return [], [], [], []
    a, b = byte_bpe(FOLDER, True)(" " + text).tolist(), piece_bpe(FOLDER).encode(text)
    if b"".join(piece_tokens(FOLDER)[i] for i in b) != b" " + text.encode():
        return [], [], [], []
    ranges = []
    for ids, tokens in ((a, byte_tokens(FOLDER)), (b, piece_tokens(FOLDER))):
        ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
        ranges.append(list(zip([0, *ends], ends)))
    links, first = [], 0
    for i, (start, end) in enumerate(ranges[0]):
        while ranges[1][first][1] <= start:
            first += 1
        j = first
        while j < len(b) and ranges[1][j][0] < end:
            links.append((a[i], b[j]))
            j += 1
    cuts = sorted({end for _, end in ranges[0]} & {end for _, end in ranges[1]})
    groups, before = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (_, end) in zip(ids, spans) if before < end <= cut)
                               for ids, spans in ((a, ranges[0]), (b, ranges[1]))))
        before = cut
    return a, b, links, groups


def test_alignment_equals_a_plain_comparison_of_byte_ranges(spark):
    texts = [text if text is None else text[:4000] for text in TEXTS]
    got = {r.doc_id: r for r in align_tokenizers(docs(spark, texts)).collect() if r.doc_id not in (3, None)}
    plain = {i: plain_alignment(text) for i, text in enumerate([*texts, "same id", "no id"])}
    count = Counter(pair for _, _, links, _ in plain.values() for pair in set(links))
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for i, row in got.items():
        a, b, links, groups = plain[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups == ";".join(groups)
        assert row.count_sum == sum(count[pair] for pair in links)
        assert row.n_best == sum(count[pair] == highest[pair[0]] for pair in links)
    assert got[7].n_links == 0 and got[9].n_links > 512
    assert align_tokenizers(docs(spark, []).limit(0)).count() == 0
