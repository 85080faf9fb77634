"""Words of many texts at once, as arrays of hashes: numpy over the UTF-8 bytes, without a Python step per word.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are taken together up to this many bytes, which bounds the arrays a task holds.
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse modulo 2**64; those of a block's length are kept."""
    made = _POWERS
    if len(made[0]) < n:
        made = []
        for base in (int(_STEP), pow(int(_STEP), -1, 1 << 64)):
            power = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            power[0] = 1
            made.append(np.multiply.accumulate(power))
        if n <= BLOCK_BYTES:
            _POWERS[:] = made
    return made[0][:n], made[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into slices of about BLOCK_BYTES of text (one text at least), with their UTF-8 texts."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.array([0 if n is None else n for n in pc.binary_length(column).to_pylist()], np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            until = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            part = batch.slice(first, until - first)
            yield part, [b"" if x is None else x for x in part.column(text).cast(pa.binary()).to_pylist()]
            first = until


class Words:
    """The words of some texts: where each one starts and ends in `data`, and its text's number in `doc`."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = ~SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.text_end = np.cumsum([len(t) + 1 for t in texts])
        self.doc = np.searchsorted(self.text_end, self.start, "right")
        self.count = np.bincount(self.doc, minlength=len(texts))

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of the bytes of the spans given in order."""
        start, end = (self.start, self.end) if start is None else (start, end)
        out = np.empty(len(start), np.uint64)
        first = 0
        while first < len(out):  # a very long text goes piece by piece
            origin = start[first]
            until = max(first + 1, int(np.searchsorted(end, origin + BLOCK_BYTES, "right")))
            a, b = start[first:until] - origin, end[first:until] - origin
            power, inverse = powers(int(b[-1]) + 1)
            total = np.zeros(int(b[-1]) + 1, np.uint64)
            np.cumsum(_BYTES[self.data[origin:origin + b[-1]]] * power[:-1], out=total[1:])
            # Divided by the power at its start, a hash doesn't depend on its place.
            out[first:until] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
            first = until
        return out

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of `size` words within a text."""
        words = self.hashes()
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(size):
            runs = runs * _STEP + words[i:i + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[len(words) - n:])
        return mix(runs[at]), at

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of `size` words; a text with fewer words is one run."""
        runs, at = self.windows(size)
        few = np.flatnonzero((self.count > 0) & (self.count < size))
        if not len(few):
            return runs, self.doc[at]
        words, power = self.hashes(), powers(size)[0]
        first = np.searchsorted(self.doc, few)
        own = np.array([np.sum(words[a:a + n] * power[:n]) for a, n in zip(first, self.count[few], strict=True)], np.uint64)
        return np.concatenate([runs, mix(own)]), np.concatenate([self.doc[at], few])
