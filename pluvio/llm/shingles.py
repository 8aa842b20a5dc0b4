"""Word shingles of texts as 64-bit hashes, computed for whole Arrow batches at once.

Words are runs of characters other than space and the controls 0x09-0x0D, after
lower-casing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# An odd base for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of many texts; keeps its table of powers between calls.

    `gaps` says for each of the 256 byte values whether it separates words.
    """

    def __init__(self, gaps: np.ndarray = SPACE) -> None:
        self.gaps = gaps
        self._up = self._down = np.ones(1, np.uint64)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The lower-case bytes, where each word starts and stops, and for each text the
        index of its first word (plus the end)."""
        raw = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
        ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        gap = np.append(self.gaps[data], True)
        border = np.zeros(len(gap), bool)
        border[ends] = True
        after = np.roll(gap, 1) | border
        start = np.flatnonzero(~gap & after)
        stop = np.flatnonzero(~gap[:-1] & (gap[1:] | border[1:])) + 1
        return data, start, stop, np.searchsorted(start, ends)

    def hashes(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        n = len(data)
        if n + 1 > len(self._up):
            self._up, self._down = powers(BASE, n + 1), powers(INVERSE, n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=total[1:])
        return mix((total[stop] - total[start]) * self._down[start] + (stop - start).astype(np.uint64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order, and for each text the index of its first word (plus the end)."""
        data, start, stop, firsts = self.spans(texts)
        return self.hashes(data, start, stop), firsts


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slices of about `size` bytes of text, so that working memory doesn't follow batch size."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield texts[at:end]
        at = end


def shingle_sets(hasher: WordHasher, texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has its whole sequence as its only shingle, one without words
    has none.
    """
    for part in text_slices(texts):
        hashes, firsts = hasher(part)
        runs = hashes.copy()
        for k in range(1, words):
            runs[: len(runs) - k] = runs[: len(runs) - k] * np.uint64(BASE) + hashes[k:]
        runs = mix(runs)
        for lo, hi in zip(firsts[:-1], firsts[1:]):
            if hi - lo >= words:
                yield np.unique(runs[lo : hi - words + 1])
            elif hi > lo:
                whole = np.array([hi - lo], np.uint64)
                for k in range(lo, hi):
                    whole = mix(whole * np.uint64(BASE) + hashes[k])
                yield whole
            else:
                yield np.empty(0, np.uint64)
