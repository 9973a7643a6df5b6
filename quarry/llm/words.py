"""Splitting text into words and hashing runs of words, inside tasks.

Texts are handled as UTF-8 bytes: ``bytes.split()`` separates at space, tab,
line feed, vertical tab, form feed and carriage return only, which leaves
every other character, non-breaking spaces included, part of a word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def utf8(text) -> bytes:
    """The text in UTF-8; a missing value counts as an empty text."""
    return b"" if text is None or text is pd.NA or text != text else text.encode("utf-8", "surrogatepass")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the white-space separated words of a text.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the text, so no Python code runs per word.  Sums run over blocks of whole
    words; a single word longer than a block is hashed on its own.
    """

    def __init__(self, block: int = 1 << 18):
        self.block = block
        with np.errstate(over="ignore"):
            self.up = np.cumprod(np.full(block, MULTIPLIER, np.uint64))
            self.down = np.cumprod(np.full(block, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
        self.code = mix(np.arange(1, 257, dtype=np.uint64))
        self.inside = np.ones(256, np.int8)
        self.inside[list(b" \t\n\v\f\r")] = 0

    def __call__(self, data: bytes) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(self.inside[raw], prepend=np.int8(0), append=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            base = starts[i]
            j = int(np.searchsorted(ends, base + self.block, "right"))
            if j == i:
                word = hashlib.blake2b(data[base:ends[i]], digest_size=8).digest()
                out[i] = int.from_bytes(word, "little")
                i += 1
                continue
            part = raw[base:ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.code[part] * self.up[:len(part)], out=sums[1:])
            s, e = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[e] - sums[s]) * self.down[s]
            i = j
        return mix(out)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, by doubling run lengths."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    power, length, run, out, done = MULTIPLIER, 1, words, None, 0
    while True:
        if n & length:
            if out is None:
                out = run
            else:
                size = len(words) - done - length + 1
                out = out[:size] * np.uint64(power) + run[done:done + size]
            done += length
            if done == n:
                return mix(out)
        run = run[:len(run) - length] * np.uint64(power) + run[length:]
        power, length = power * power & MASK, length * 2
