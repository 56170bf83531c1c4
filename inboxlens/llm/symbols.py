"""Texts as numpy arrays of symbols: word boundaries, word hashes and hashes of runs of symbols."""

from __future__ import annotations

import numpy as np

#: Odd factors of the polynomial hashes (modulo 2 to the power of 64).
BASE, RUN_BASE, MIX = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xFF51AFD7ED558CCD
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, set for the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first:last + 1] = True
    return flags


#: Bytes between words: white space; and all ASCII but letters and digits.
WHITE_SPACE = byte_set((9, 13), (32, 32))
NOT_ALPHANUMERIC = byte_set((0, 47), (58, 96), (123, 127))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in the low bits over all bits, so that order by value looks random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_bounds(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in UTF-8 ``data``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(first, lengths)
    held = data[np.repeat(starts, lengths) + place].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(held * powers(BASE, int(lengths.max()))[place], first))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols, by start."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(RUN_BASE) + symbols[k:k + n]
    return mixed(out)


def packed(words: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(held: bytes) -> np.ndarray:
    out = np.zeros((len(held) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(held, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


class PrefixHash:
    """Hashes of any run of symbols from prefix sums of a polynomial."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        inverse = pow(RUN_BASE, -1, 1 << 64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers(RUN_BASE, n), out=self.sums[1:])
        self.back = powers(inverse, n + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
