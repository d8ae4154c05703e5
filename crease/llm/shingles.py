"""Word shingles of many texts at once, as 64-bit hashes in flat numpy arrays.

Words are runs of anything but ASCII white space. Only A-Z are lower-cased, so the
UTF-8 bytes can be hashed in place, straight from an Arrow string column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(LOWER + np.uint64(1))


def text_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    block = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, text after text, and where each text's words start."""
    data, starts = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~WHITE_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    begins = np.flatnonzero(first)
    words = np.concatenate([[0], np.cumsum(first)])[starts]
    if not len(begins):
        return np.zeros(0, np.uint64), words
    kept = np.flatnonzero(inside)
    word_of = np.cumsum(first)[kept] - 1
    place = kept - begins[word_of]
    weights = mix(np.arange(1, place.max() + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    codes = BYTE_CODES[data[kept]] * weights[place]
    sums = np.add.reduceat(codes, np.flatnonzero(place == 0))
    return mix(sums), words


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words and the row it comes from, in text order.

    A text with fewer words gives its whole word sequence as one shingle; a null text
    or one without words gives none.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, np.minimum(counts, 1)))
    if not len(rows):
        return np.zeros(0, np.uint64), rows
    order = np.arange(len(rows)) - np.searchsorted(rows, rows)
    at = starts[:-1][rows] + order
    left = starts[1:][rows] - at
    total = np.zeros(len(rows), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        factor = np.uint64(int(mix(np.array([k + 101], np.uint64))[0]) | 1)
        total += np.where(left > k, padded[at + k] * factor, np.uint64(0))
    return mix(total + np.minimum(left, size).astype(np.uint64)), rows


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row, sorted by row and hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]
