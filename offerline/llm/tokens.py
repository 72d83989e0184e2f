"""Byte-level BPE token ids of long texts, with remembered words.

Byte-level BPE never merges across a space that has a visible character on
either side, so a text can be encoded word by word, and each distinct word is
encoded once per Python worker. Texts with white space on both sides of a space
are encoded whole. Merging is done by ``tiktoken`` from the vocabulary of the
``tokenizers`` file, whose ids must follow the order of its merges; texts that
hold one of the file's special tokens go to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

MEMORY_WORDS = 200_000
# How the byte-level pre-tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNSAFE = re.compile(r"\s \s")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encode texts to bytes of little-endian 32-bit ids. Encoded words are
    remembered, each with the space before it, and forgotten when too many."""

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.largest = max(self.tokenizer.get_vocab().values())
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"] for t in stored["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        symbol = byte_symbols()
        ranks = {bytes(symbol[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.after_space = np.zeros(max(ranks.values()) + 1, bool)
        self.after_space[[i for t, i in ranks.items() if t.startswith(b" ")]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.merge(text), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode new words in one go: of a word's tokens, only the first
        starts with a space."""
        odd = {w for w in words if not w or w[0].isspace()}
        self.known.update((w, self.whole(" " + w)) for w in odd)
        words = list(words - odd)
        if words:
            ids = np.array(self.merge(" " + " ".join(words)), "<u4")
            at = (4 * np.flatnonzero(self.after_space[ids])).tolist() + [4 * len(ids)]
            data = ids.tobytes()
            self.known.update((w, data[i:j]) for w, i, j in zip(words, at[:-1], at[1:]))

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        if not rest or _UNSAFE.search(text):
            return self.whole(text)
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        new = set(rest).difference(self.known)
        if new:
            self.learn(new)
        return self.whole(first) + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once per process."""
    return TokenIds(path)
