"""Hashes of the words of many texts at once, straight from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

# Letters and digits of ASCII, and every byte of a longer sequence.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _separators(data: np.ndarray) -> np.ndarray:
    """Whether each byte lies outside words: ASCII other than letters and digits, and punctuation beyond ASCII."""
    outside = ~_IN_WORD[data]
    latin = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    outside[latin] = True
    outside[np.minimum(latin + 1, len(data) - 1)] = True
    general = np.flatnonzero(data[:-2] == 0xE2)
    general = general[(data[general + 1] == 0x80) | (data[general + 1] == 0x81)]  # U+2000 to U+207F
    for k in range(3):
        outside[general + k] = True
    return outside


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in order, and where each text's words start, with the total at the end.

    A word's hash is the difference of two prefix sums, so the work is a few
    passes over the bytes.  Texts should be in lower case and not null.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_separators(data)
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | starts_text[:-1]))
    ends = np.flatnonzero(inside & (~after | starts_text[1:])) + 1
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), _INVERSE))
    hashes = (sums[ends] - sums[starts]) * back[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    hashes ^= hashes >> np.uint64(29)
    return hashes, np.searchsorted(starts, offsets)
