"""Hashes of the words of many texts at once, computed on their UTF-8 bytes.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64))])


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def letter_codes() -> np.ndarray:
    """A 64-bit code for each byte; 0 for bytes that separate words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    word = np.zeros(256, bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        word[ord(first):ord(last) + 1] = True
    word[128:] = True
    return np.where(word, codes, np.uint64(0))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, in order, and the n + 1 offsets of the rows among the words.

    Works through the bytes in blocks that end between words, so memory beyond the result stays small.
    """
    codes = letter_codes()
    up, down = powers(BASE, BLOCK), powers(INVERSE, BLOCK)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):
            cut = np.flatnonzero(codes[data[at:end]] == 0)
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            stop = max(at + cut[-1] + 1 if len(cut) else at, row)
            if stop > at:
                end = stop
                break
            end = min(2 * end - at, len(data))  # one word fills the whole block
        if end - at > len(up):
            up, down = powers(BASE, end - at), powers(INVERSE, end - at)
        values = codes[data[at:end]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]
        begin = np.flatnonzero(first)
        if len(begin):
            sums = np.add.reduceat(values * up[:end - at], begin)
            hashes.append(mix(sums * down[begin]))
            starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the row offsets among them.

    A row of fewer words, but not of none, has one shingle: all its words.
    """
    counts = np.diff(rows)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], n)
    end = np.repeat(rows[1:], n)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(BASE) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), out


def row_slices(offsets: np.ndarray, most: int = 1 << 20) -> list[tuple[int, int]]:
    """Runs of rows of about ``most`` bytes together; a longer row stands alone."""
    runs, first, n = [], 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        runs.append((first, min(last, n)))
        first = runs[-1][1]
    return runs
