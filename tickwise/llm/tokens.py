"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ID = np.dtype("<u4")
BLANKS = 100_000
LONG_BLANK = re.compile(rf"\s{{{BLANKS}}}")


@lru_cache(maxsize=4)
def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """A function from text to ids, for the vocabulary of a rank file (a base64 token and its id per line).

    ``<|endoftext|>`` in a text is one token, with the first id after those of the file. Loaded once
    per process. The fast encoder can't take about a million white-space characters in a row, so
    texts with very many go to a slower one, which reads the JSON file of the same name and gives
    the same ids.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(ranks_path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    slow = lru_cache(lambda: Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json"))

    def encode(text: str) -> list[int]:
        if len(text) >= BLANKS and LONG_BLANK.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode
