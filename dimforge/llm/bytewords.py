"""Words of UTF-8 text columns as 64-bit hashes, computed on whole byte blocks instead of word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words that end at blanks and the control characters from tab to carriage return.
NOT_BLANK = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes of letters: a-z after lower-casing, and every byte of a character beyond ASCII.
LETTERS = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
LETTERS_DIGITS = LETTERS | np.isin(np.arange(256), range(48, 58))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = np.full(n, _BASE, np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


_TABLES: list[tuple[np.ndarray, np.ndarray]] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the n + 1 offsets of the rows; null counts as empty.

    Arrow keeps the memory of earlier batches for itself; it is given back here, so that a worker's size
    follows one batch of texts and not the largest it ever had.
    """
    pa.default_memory_pool().release_unused()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset :] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def row_blocks(offsets: np.ndarray, size: int = BLOCK, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold up to size bytes together, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n, first + rows)
        yield first, last
        first = last


def _hash_block(raw: np.ndarray, row_starts: np.ndarray, word: np.ndarray, ends_too: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start of each maximal run of word bytes; runs also end where a row starts."""
    if not _TABLES or len(_TABLES[0][0]) < BLOCK + 1:
        _TABLES[:] = [_powers(BLOCK + 1)]
    power, inverse = _TABLES[0] if len(raw) <= BLOCK else _powers(len(raw) + 1)
    x = _LOWER[raw]
    inside = np.zeros(len(x) + 2, bool)
    inside[1:-1] = word[x]
    before, after = inside[:-2].copy(), inside[2:].copy()
    row_starts = row_starts[row_starts < len(x)]
    before[row_starts] = False
    after[row_starts[row_starts > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    total = np.zeros(len(x) + 1, np.uint64)
    np.cumsum((x.astype(np.uint64) + np.uint64(1)) * power[: len(x)], out=total[1:])
    part = lambda a, b: mix((total[b] - total[a]) * inverse[a])
    if not ends_too:
        return part(starts, ends), starts
    heads, tails = np.minimum(starts + ends_too, ends), np.maximum(ends - ends_too, starts)
    return np.stack([part(starts, ends), part(starts, heads), part(tails, ends)], axis=1), starts


def hashed_words(column: pa.Array, word: np.ndarray = NOT_BLANK, ends_too: int = 0) -> Iterator[np.ndarray]:
    """For each row in order, the 64-bit hashes of its words, A-Z taken as a-z.

    With ends_too, each word has three hashes: of the word, of its first and of its last so many bytes.

    Memory stays near a few dozen MB whatever a row's length, as long rows are hashed piece by
    piece, cut between words. Null and empty rows have no words.
    """
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        if end - begin <= BLOCK:
            hashes, starts = _hash_block(data[begin:end], offsets[first:last] - begin, word, ends_too)
            cuts = np.searchsorted(starts, offsets[first : last + 1] - begin)
            for k in range(last - first):
                yield hashes[cuts[k] : cuts[k + 1]]
            continue
        pieces = []
        while begin < end:
            size = BLOCK
            while begin + size < end:
                gaps = np.flatnonzero(~word[_LOWER[data[begin : begin + size]]])
                if len(gaps):
                    size = int(gaps[-1]) + 1
                    break
                size *= 2
            stop = min(begin + size, end)
            pieces.append(_hash_block(data[begin:stop], np.zeros(1, np.int64), word, ends_too)[0])
            begin = stop
        yield np.concatenate(pieces)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of `size` words, in text order; fewer words give one run of them all."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k : n - size + 1 + k]
    return mix(out + np.uint64(size))
