"""Words and hashes of many texts at once, as numpy arrays over Arrow string buffers.

Texts are handled as one run of UTF-8 bytes with document offsets, so hashing costs a few array operations a byte and
no Python work per word. A word is a run of bytes other than the space and the ASCII control spaces 0x09 to 0x0D;
those bytes never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed at once; bounds the memory of the arrays (about 40 bytes each), except for a longer single text.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; ``lower`` gives A-Z the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of ``BASE`` and of its inverse, modulo 2 ** 64."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n, SLICE_BYTES) + 1
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class Texts:
    """Some texts as bytes: ``data``, and ``offsets`` with one more entry than there are texts. Nulls are empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Running polynomial hash of the bytes, for :func:`span_hash`."""
        up, _ = _power_table(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[self.data] * up[: len(self.data)], out=total[1:])
        return total

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of each word, in order."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(IS_SPACE[self.data], out=inside[:-1])
        before = np.zeros(len(self.data) + 1, bool)
        before[1:] = inside[:-1]
        border = np.zeros(len(self.data) + 1, bool)
        border[self.offsets] = True
        starts = np.flatnonzero(inside & (~before | border))
        ends = np.flatnonzero(before & (~inside | border))
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        return rows, starts, ends


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``starts`` to ``ends``: equal bytes have equal hashes wherever they stand."""
    _, down = _power_table(len(prefix) - 1)
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``slice_bytes`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1)
        yield Texts(data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first], first)
        first = last


def shingles(texts: Texts, k: int, lower: bool = True, short_whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``k`` words, repeats included.

    With ``short_whole`` a text of 1 to k - 1 words gives its whole word sequence as one shingle.
    """
    rows, starts, ends = texts.words()
    if len(rows) == 0:
        return rows, np.zeros(0, np.uint64)
    words = span_hash(texts.prefix_hash(lower), starts, ends)
    factors = mix(np.arange(11, 11 + k, dtype=np.uint64) * BASE) | np.uint64(1)
    n = max(0, len(rows) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += words[i: i + n] * factors[i]
    full = rows[:n] == rows[k - 1: k - 1 + n]
    out_rows, out = rows[:n][full], mix(total[full])
    if short_whole:
        counts = np.bincount(rows, minlength=len(texts))
        short = np.flatnonzero((counts > 0) & (counts < k))
        if len(short):
            first = np.searchsorted(rows, short)
            value = np.zeros(len(short), np.uint64)
            for i in range(k - 1):
                has = counts[short] > i
                value[has] += words[first[has] + i] * factors[i]
            value = mix(value + counts[short].astype(np.uint64))
            out_rows, out = np.concatenate([out_rows, short]), np.concatenate([out, value])
            order = np.argsort(out_rows, kind="stable")
            out_rows, out = out_rows[order], out[order]
    return out_rows, out


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, sorted; ``rows`` must be ascending."""
    if len(rows) == 0:
        return rows, values
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


def hash_strings(strings: list[str], lower: bool = False) -> np.ndarray:
    """Hash of each whole string; equals :func:`span_hash` of the same bytes."""
    parts = [span_hash(t.prefix_hash(lower), t.offsets[:-1], t.offsets[1:]) for t in slices(pa.array(strings, pa.string()))]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
