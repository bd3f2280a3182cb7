"""Word runs as 64-bit hashes: numpy helpers for operators that compare passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A random number for each byte, and one table in which A-Z count as a-z.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts in a row, and how many
    words there are up to the end of each text. Null texts have none; ``lower`` ignores
    the case of A-Z."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = ~_SPACE[raw]
    first = np.ones(len(raw), bool)  # does the byte before belong to another word?
    first[1:] = ~inside[:-1]
    first[ends[:-1][ends[:-1] < len(raw)]] = True
    starts = np.flatnonzero(inside & first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = (_LOWER if lower else _BYTES)[raw[inside]]
    begins = (np.cumsum(inside) - 1)[starts]
    lengths = np.diff(np.append(begins, len(letters)))
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(letters * powers[place], begins)), np.searchsorted(starts, ends[1:])


def runs(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and where they start."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - length + 1
    total = np.zeros(size, np.uint64)
    for i in range(length):
        total = total * _ODD + words[i : i + size]
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    starts = np.flatnonzero(text[:size] == text[length - 1 :])
    return mix(total[starts]), starts


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
