"""Exact byte-level BPE encoding of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

END_OF_TEXT = "<|endoftext|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def encoding(folder: str) -> tiktoken.Encoding:
    """The encoding of the rank file in ``folder``."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, known: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text as little-endian unsigned 32-bit integers.

    No special tokens are added; where the text itself holds the end-of-text
    mark, it becomes that token's id. A null text has no ids.
    """
    if not text:
        return np.empty(0, dtype="<u4")
    if END_OF_TEXT in text:
        return np.array(known.encode(text, allowed_special="all"), dtype="<u4")
    return np.array(known.encode_ordinary(text), dtype="<u4")
