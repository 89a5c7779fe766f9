"""64-bit hashes of the words of many texts at once, with array operations.

Letters A-Z count as a-z. A word's hash is the sum of a random value per byte times a power for
its place, mixed at the end; equal words always get equal hashes, different ones get equal hashes
with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: So many bytes are hashed at once.
PIECE = 1 << 17
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: ASCII white space ends a word; every other byte belongs to one.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Every ASCII character that is neither a letter nor a digit ends a word.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value, so that sums and order of the results look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(separators: bytes) -> np.ndarray:
    """A random odd value per byte, 0 for separators; capitals share the value of their letter."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


@cache
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, GOLDEN, np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts, with the end last."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that end where a word or a text does."""
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    low = 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        edge = int(offsets[np.searchsorted(offsets, high)])
        while high < edge:
            ends = np.flatnonzero(separator[data[high : min(high + 4096, edge)]])
            if len(ends):
                high += int(ends[0])
                break
            high = min(high + 4096, edge)
        yield low, high
        low = high


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words start, with the end last.

    Bytes are worked on piece by piece, so besides the result little memory is needed.
    """
    data, offsets = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _pieces(data, offsets, separators):
        values = _byte_values(separators)[data[low:high]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        first[edges] = inside[edges]  # a word ends where its text ends
        begins = np.flatnonzero(first)
        if len(begins):
            letters = np.flatnonzero(inside)
            place = letters - np.repeat(begins, np.diff(np.append(np.searchsorted(letters, begins), len(letters))))
            values = values[letters]
            values *= _powers(1 << int(place.max() + 1).bit_length())[place]
            hashes.append(mix(np.add.reduceat(values, np.searchsorted(letters, begins))))
            starts.append(begins + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        out = (out ^ words[i : i + len(out)]) * GOLDEN
        out ^= out >> np.uint64(29)
    return out


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted, and where each text's set starts.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    The hashes come as signed 64-bit integers.
    """
    words, offsets = word_hashes(texts)
    runs = shingle_hashes(words, width)
    sets = []
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if high - low >= width:
            own = np.sort(runs[low : high - width + 1].view(np.int64))
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif high > low:
            sets.append(mix(shingle_hashes(words[low:high], high - low) + np.uint64(high - low)).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return np.concatenate([*sets, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, sets)])
