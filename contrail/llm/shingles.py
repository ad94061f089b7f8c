"""Word shingles of texts as hashes, computed for a whole text at once with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: ASCII letters and digits stay, other ASCII characters separate words.
_WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[32] = 0


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]))


_TABLE = [_powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``; letter case and ASCII punctuation don't count."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_WORD_BYTES), np.uint8)
    if len(data) >= len(_TABLE[0]):
        _TABLE[:] = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(data) and inside[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(_VALUES[data] * _TABLE[0][: len(data)], starts)
    return mixed(sums * _TABLE[1][starts])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingles, sorted; a text of fewer words is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + len(total)]
    return np.unique(mixed(total))
