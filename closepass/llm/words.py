"""Hashes of words and of other short strings, for whole blocks of text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: An odd base, which has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below 2**``bits``."""
    bases = BASE, pow(BASE, -1, 1 << 64)
    up, down = (np.cumprod(np.array([1] + [b] * ((1 << bits) - 1), np.uint64)) for b in bases)
    return up, down


def prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Sums of ``(data[i] + 1) * up[i]`` before each position, in one array."""
    total = np.zeros(len(data) + 1, np.uint64)
    sums = total[1:]
    np.multiply(data, up[:len(data)], out=sums)
    sums += up[:len(data)]
    np.cumsum(sums, out=sums)
    return total


def hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each substring of ``width`` bytes, by its start."""
    up, down = powers(max(16, len(data).bit_length()))
    total = prefix_sums(data, up)
    out = (total[width:] - total[:-width]) * down[:len(data) - width + 1]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The words of some UTF-8 texts, in order.

    Gives the bytes of all texts with a line feed around each, where each text starts in them (and one start more), and per word its
    start, its end, its text's position and its hash.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    borders = np.cumsum([1] + [len(text) + 1 for text in texts])
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    up, down = powers(max(16, len(data).bit_length()))
    total = prefix_sums(data, up)
    words = (total[ends] - total[starts]) * down[starts]
    words = (words ^ words >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return data, borders, starts, ends, np.searchsorted(borders, starts, "right") - 1, words
