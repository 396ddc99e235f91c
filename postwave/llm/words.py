"""Hashes of words and word shingles, computed for a whole Arrow column of texts at once.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. A text's shingles
are its runs of ``width`` words; a shorter text that has words is one shingle. Null and
blank texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text handled at once; longer texts are taken in several steps.
BLOCK_BYTES = 1 << 20
_POSITIONS = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_SOLID = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES))
_PLACE_VALUES = mix(np.arange(_POSITIONS) + 1000) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``most_bytes``; a longer text is alone in one."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1
        to = max(at + 1, min(to, len(texts)))
        yield texts.slice(at, to - at)
        at = to


def word_spans(data: np.ndarray, bounds: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``solid`` bytes begin and end; none crosses the texts' ``bounds``."""
    begins, ends = solid.copy(), solid.copy()
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[1:] &= ~solid[:-1]
    begins[edges] = solid[edges]
    ends[:-1] &= ~solid[1:]
    ends[edges - 1] = solid[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, solid: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run of ``solid`` bytes; A-Z count as a-z."""
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    for high in np.searchsorted(starts, np.arange(BLOCK_BYTES, len(data) + BLOCK_BYTES, BLOCK_BYTES)):
        if high > low:
            part = slice(starts[low], stops[high - 1])
            sizes = stops[low:high] - starts[low:high]
            first = np.cumsum(sizes) - sizes
            letters = data[part][solid[part]]
            places = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), sizes)
            values = _BYTE_VALUES.take(letters)
            values *= _PLACE_VALUES.take(places, mode="wrap")
            hashes[low:high] = np.add.reduceat(values, first)
            low = high
    return mix(hashes)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = _SOLID) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of words up to its end.

    ``word_bytes`` tells for each of the 256 bytes whether it belongs to words.
    """
    data, bounds = text_bytes(texts)
    solid = word_bytes[data]
    starts, stops = word_spans(data, bounds, solid)
    return span_hashes(data, solid, starts, stops), np.searchsorted(starts, bounds[1:])


def places(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand in an ascending array, and whether they do; other places mean nothing."""
    place = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
    return place, known[place] == values if len(known) else np.zeros(len(values), bool)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, repeats included, and each text's number up to its end."""
    words, ends = word_hashes(texts)
    counts = np.diff(ends, prepend=0)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    stops = np.cumsum(shingles)
    first = np.arange(shingles.sum()) + np.repeat(ends - counts - stops + shingles, shingles)
    # Every run of words in the column, then only those that lie in one text.
    padded = np.append(words, np.zeros(width - 1, np.uint64))
    runs = sum(padded[place:len(words) + place] * _PLACE_VALUES[place] for place in range(width))
    total = runs[first] if len(words) else words
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[ends[text] - counts[text]:ends[text]]
        total[stops[text] - 1] = (own * _PLACE_VALUES[:len(own)]).sum()
    return mix(total), stops
