"""Word shingles of whole texts as 64-bit hashes, for many texts at once.

Words are what white space separates, with A to Z in lower case. A shingle is five words in a row;
a text of fewer words has one shingle of them all, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
#: An odd number: powers of it never vanish in 64 bits, and it has an inverse.
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\r\f\v"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class TextHasher:
    """Hashes of the words and shingles of texts that lie one behind the other in a buffer."""

    def __init__(self) -> None:
        lower = np.arange(256)
        lower[65:91] += 32
        self.values = mix(lower.astype(np.uint64) + np.uint64(1))
        self.blank = np.isin(np.arange(256), list(WHITE_SPACE))
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.factors = mix(np.arange(100, 100 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)

    def reserve(self, size: int) -> None:
        if len(self.powers) < size:
            step = np.full(size, BASE, dtype=np.uint64)
            back = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
            step[0] = back[0] = 1
            self.powers, self.inverses = np.multiply.accumulate(step), np.multiply.accumulate(back)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and where each text's words begin, with the end behind the last."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self.reserve(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[: len(data)])])
        blank = self.blank[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        starts = np.flatnonzero(~blank & (np.concatenate([[True], blank[:-1]]) | edge[:-1]))
        ends = np.flatnonzero(~blank & (np.concatenate([blank[1:], [True]]) | edge[1:])) + 1
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), np.searchsorted(starts, offsets)

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each shingle, in the order of the texts."""
        words, bounds = self.words(data, offsets)
        counts = np.diff(bounds)
        texts = np.repeat(np.arange(len(counts)), counts)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        place = np.arange(len(words)) - bounds[texts] if len(words) else texts
        left = counts[texts] - place if len(words) else texts
        total = np.zeros(len(words), np.uint64)
        for k, factor in enumerate(self.factors):
            total += np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * factor
        first = (left >= SHINGLE_WORDS) | (place == 0)
        return texts[first], mix(total[first])


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices (first row, end row, bytes, offsets) of a string column, of about ``CHUNK_BYTES`` each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    start, (_, bounds, body) = 0, texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def counted(texts: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, with how often the text holds them."""
    order = np.lexsort((shingles, texts))
    texts, shingles = texts[order], shingles[order]
    first = np.ones(len(texts), dtype=bool)
    first[1:] = (texts[1:] != texts[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(first)
    return texts[at], shingles[at], np.diff(np.append(at, len(texts)))
