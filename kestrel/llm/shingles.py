"""Word and word-shingle hashes of Arrow text columns, computed a megabyte at a time.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``; ``A-Z`` count as
``a-z``. A word's hash is a polynomial in its bytes, a shingle's hash is one in its
words' hashes, both modulo 2**64 and then mixed, so equal sequences always hash
alike and different ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_ORDER = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHINGLE_STEP = np.uint64(0xA0761D6478BD642F)
_MAX_POWER = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ORDER)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_WORD_POWERS = _powers(_WORD_STEP, _MAX_POWER)


def _hash_words(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of ``data`` and each word's first byte; a row start also starts a word."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = row_starts[row_starts < len(data)]
    first[cuts] = inside[cuts]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(first)
    head = np.searchsorted(at, starts)
    lengths = np.diff(np.append(head, len(at)))
    place = np.arange(len(at)) - np.repeat(head, lengths)
    values = _BYTE[data[at]] * _WORD_POWERS[place & (_MAX_POWER - 1)]
    return mix(np.add.reduceat(values, head) + lengths.astype(np.uint64) * _ORDER), starts


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def word_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, hashes, bounds)`` for runs of consecutive rows.

    Row ``first_row + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``. Null and
    blank texts have none. A text longer than ``CHUNK_BYTES`` comes alone and is hashed
    in pieces cut at white space.
    """
    if not len(column):
        return
    offsets, data = _text_buffers(column.fill_null(""))
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        begin, stop = int(offsets[row]), int(offsets[end])
        if stop - begin <= CHUNK_BYTES:
            hashes, starts = _hash_words(data[begin:stop], offsets[row:end] - begin)
            yield row, end, hashes, np.searchsorted(starts, offsets[row : end + 1] - begin)
        else:
            pieces = []
            while begin < stop:
                cut = min(begin + CHUNK_BYTES, stop)
                while cut < stop and not _SPACE[data[cut]]:
                    rest = np.flatnonzero(_SPACE[data[cut : min(cut + CHUNK_BYTES, stop)]])
                    cut = cut + int(rest[0]) if len(rest) else min(cut + CHUNK_BYTES, stop)
                pieces.append(_hash_words(data[begin:cut], np.zeros(1, np.int64))[0])
                begin = cut
            hashes = np.concatenate(pieces)
            yield row, end, hashes, np.array([0, len(hashes)])
        row = end


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each row, repeats included.

    A row with fewer words, but at least one, has its whole sequence as its only
    shingle. Bounds are given and returned as in :func:`word_hashes`.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    new_bounds = np.concatenate([[0], np.cumsum(sizes)])
    if not new_bounds[-1]:
        return np.zeros(0, np.uint64), new_bounds
    powers = _powers(_SHINGLE_STEP, width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for i in range(width):
        runs += padded[i : i + len(words)] * powers[i]
    place = np.arange(new_bounds[-1]) + np.repeat(bounds[:-1] - new_bounds[:-1], sizes)
    out = runs[place]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[bounds[row] : bounds[row + 1]]
        # The number of words goes in too: "a" must not hash like "a" before a longer text.
        terms = np.append(short * powers[: len(short)], np.array([len(short)], np.uint64) * _ORDER)
        out[new_bounds[row]] = terms.sum(dtype=np.uint64)
    return mix(out), new_bounds


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's values and drop its repeats."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    return values, np.searchsorted(rows, np.arange(len(bounds)))
