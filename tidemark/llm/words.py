"""Words, lines and their hashes for whole Arrow batches of texts.

Tasks that need every word of every text work on the batch's UTF-8 buffer
with numpy instead of one Python object per word.  A ``table`` gives each of
the 256 byte values a random 64-bit number, or 0 where the byte separates
tokens; bytes with the same number are equal, which folds upper case.  All
bytes of a character outside ASCII are 128 or more, so a byte table decides
for characters too.

Hashes have 64 bits and are the same in every process.  Two tokens that
differ share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB = 1 << 17  # bytes of text worked on at once, so that work arrays stay in a core's cache
ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95  # odd, 5 mod 8: its powers repeat as late as possible


def _numbers() -> np.ndarray:
    """A fixed random odd number for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * ODD) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators, fold_case: bool = False) -> np.ndarray:
    table = _numbers()
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


BLANKS = [*range(0x09, 0x0E), 0x20]
WORDS = byte_table(BLANKS)
FOLDED_WORDS = byte_table(BLANKS, fold_case=True)
#: Words of ASCII letters, digits and anything outside ASCII, A-Z folded.
FOLDED_TERMS = byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)],
                          fold_case=True)
LINES = byte_table([0x0A])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE, 4 * SLAB), _powers(pow(BASE, -1, 1 << 64), 4 * SLAB)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's limits in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


@dataclass
class Tokens:
    """Tokens of a batch in order: their hashes, first byte, row, and for each
    row the number of the first token (one more entry closes the last row)."""

    hash: np.ndarray
    begin: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def left(self) -> np.ndarray:
        """How many tokens of the same row follow each token, itself included."""
        return self.first[self.row + 1] - np.arange(len(self.hash))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k tokens from each token on.  Where fewer are left in
        the row the value means nothing; see ``left``."""
        total = np.zeros(len(self.hash), np.uint64)
        for j in range(min(k, len(self.hash))):
            total[:len(total) - j] += self.hash[j:] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
        return mix(total + np.uint64(k))


def tokens(data: np.ndarray, limits: np.ndarray, table: np.ndarray) -> Tokens:
    part = table[data]
    inside = part != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = limits[:-1][limits[:-1] < len(part)]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    first = np.searchsorted(begin, limits)
    row = np.repeat(np.arange(len(limits) - 1), np.diff(first))
    if not len(begin):
        return Tokens(np.zeros(0, np.uint64), begin, row, first)
    fits = len(part) <= len(POWERS)
    part *= POWERS[:len(part)] if fits else _powers(BASE, len(part))
    down = INVERSES if fits else _powers(pow(BASE, -1, 1 << 64), len(part))
    return Tokens(mix(np.add.reduceat(part, begin) * down[begin]), begin, row, first)


def order_of(hashes: np.ndarray) -> np.ndarray:
    """Positions that sort the hashes, equal ones in their given order.  The
    position is packed into the low bits, as sorting numbers is many times
    faster than sorting positions; where two hashes differ in those bits
    alone, positions are sorted after all."""
    low = np.uint64(len(hashes).bit_length())
    packed = np.sort((hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    there = hashes[order]
    if np.any((there[1:] >> low == there[:-1] >> low) & (there[1:] != there[:-1])):
        return np.argsort(hashes, kind="stable")
    return order


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether it occurs again anywhere, and whether it
    occurred before."""
    order = order_of(hashes)
    there = hashes[order]
    like_last = np.zeros(len(hashes), bool)
    like_last[1:] = there[1:] == there[:-1]
    again, seen = like_last.copy(), np.zeros(len(hashes), bool)
    again[:-1] |= like_last[1:]
    seen[order] = like_last
    out = np.zeros(len(hashes), bool)
    out[order] = again
    return out, seen


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about 128 kB of text, or one
    longer text, with the bytes and limits of the column's texts.  Memory per
    task so depends on the longest text alone, about 40 times its size."""
    for batch in batches:
        data, limits = buffer_of(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(limits, limits[row] + SLAB, "right")) - 1)
            yield batch.slice(row, end - row), data[limits[row]:limits[end]], limits[row:end + 1] - limits[row]
            row = end


def per_row(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sum of the flags between each row's limits."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[limits[1:]] - total[limits[:-1]]


def lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """One list for each of n rows; ``rows`` gives each value's row, ascending."""
    at = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values))
