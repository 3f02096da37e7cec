"""Public tokenizers, read once per Python process from a folder of vocabulary files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache

import numpy as np

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or what the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@cache
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of each token of the byte-level BPE vocabulary but its end-of-text token, by id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines]


@cache
def byte_bpe(folder: str, plain_specials: bool = False) -> Callable[[str], np.ndarray]:
    """Encoder of the byte-level BPE vocabulary; ``plain_specials`` makes the name of its end-of-text token ordinary text.

    It reads the rank file, which gives the same ids as ``byte_bpe_50k.json``
    in a seventh of the time. Its splitter gives up on about a million white-space
    characters in a row; such a text is encoded from the other file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokens = byte_tokens(folder)
    ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks={token: i for i, token in enumerate(tokens)},
                              special_tokens={} if plain_specials else {END_OF_TEXT: len(tokens)})

    def encode(text: str) -> np.ndarray:
        try:
            return ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            slow.encode_special_tokens = plain_specials
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


@cache
def piece_bpe(folder: str):
    """Encoder of the BPE vocabulary with byte fallback, which puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@cache
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes that each piece stands for, by id."""
    model = piece_bpe(folder)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]
