"""Token ids of texts under a byte-level BPE tokenizer, with each frequent word encoded once per worker."""

from __future__ import annotations

import json
import re
import struct

import tiktoken
from tokenizers import Tokenizer

# The tokenizer splits texts by this pattern and encodes each part on its own.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A single space always starts a part, so what stands between two can be encoded on its own.  Not so with three
# white-space characters in a row or two at the end, nor for certain beyond the blocks whose letters, digits and
# spaces every Unicode version classes alike.
NOT_BY_WORD = re.compile(r"\s\s(?:\s|\Z)|[^\t\n\r\x20-\x7E\xA0-ɏЀ-џ‐-‧€]")

# How the vocabulary writes bytes: visible characters as they are, the others as letters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_OF = {0x100 + n: b for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return token.translate(_BYTE_OF).encode("latin-1")


#: Words remembered before a worker starts afresh.
MOST_WORDS = 300_000


class Encoder(dict):
    """Maps a word with the space before it to its ids, as little-endian unsigned 32-bit numbers.

    ``definition`` is the text of a tokenizer file whose merges are in the order of their ids.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = json.loads(definition)["model"]["vocab"]
        ranks = {token_bytes(t): i for t, i in vocabulary.items() if t not in self.special}
        self.fast = tiktoken.Encoding("words", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        ids = self.fast.encode_ordinary(word)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def plain_ids(self, text: str) -> list[int]:
        """The ids of ``text`` with the strings of special tokens taken as plain text."""
        if NOT_BY_WORD.search(text):
            self.tokenizer.encode_special_tokens = True
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = False
            return ids
        return self.fast.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizer gives for ``text``."""
        if any(s in text for s in self.special) or NOT_BY_WORD.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
