"""Many whole texts at once as one byte array: words, lines and 64-bit hashes of any stretch.

Arrow hands a batch of strings over as one UTF-8 buffer with offsets. Everything
here works on that buffer with numpy, so the cost per byte stays small and no
text is cut. Hashes of equal byte strings are equal wherever they stand; two
different strings share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Words are whatever stands between blanks and the control characters tab to carriage return.
SPACE_DELIMITED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits only; every byte of a character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_CODES = _BYTE_CODES[ASCII_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


class StretchHash:
    """Hashes of any stretch [start, end) of a sequence of 64-bit values, from running sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_MULTIPLIER, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start])

    def windows(self, n: int) -> np.ndarray:
        """The hash of every stretch of n values, by start."""
        shift = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[n:] - self.sums[:len(self.sums) - n]) * shift[:len(self.sums) - n])


class Texts:
    """Consecutive texts: data holds their bytes, offsets where each begins (one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Texts:
        return cls.from_arrow(pa.array(texts, pa.string()))

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Texts:
        """Nulls become empty texts."""
        column = column.cast(pa.large_string()).fill_null("")
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
        """(first, end, texts) of about size bytes each; a longer text stands alone, never cut."""
        first = 0
        while first < len(self):
            end = int(np.searchsorted(self.offsets, self.offsets[first] + size, "right")) - 1
            end = min(max(end, first + 1), len(self))
            start, stop = self.offsets[first], self.offsets[end]
            yield first, end, Texts(self.data[start:stop], self.offsets[first:end + 1] - start)
            first = end

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self, letters: np.ndarray) -> Words:
        """Longest runs of bytes in the set; no word reaches over the end of a text."""
        inside = letters[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        start = np.flatnonzero(after & (edge | ~before))
        end = np.flatnonzero(before & (edge | ~after))
        return Words(self, start, end)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches between newlines."""
        breaks = np.flatnonzero(self.data == 0x0A)
        return (np.sort(np.concatenate([self.offsets[:-1], breaks + 1])),
                np.sort(np.concatenate([breaks, self.offsets[1:]])))

    def hash(self, lower: bool = False) -> StretchHash:
        return StretchHash((_LOWER_CODES if lower else _BYTE_CODES)[self.data])


class Words:
    """Words of consecutive texts, in order: byte ranges and the text each belongs to."""

    def __init__(self, texts: Texts, start: np.ndarray, end: np.ndarray):
        self.texts, self.start, self.end = texts, start, end
        self.first = np.searchsorted(start, texts.offsets)  # of each text, then the number of words
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.count)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return self.texts.hash(lower).of(self.start, self.end)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words inside one text."""
        if len(hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.text[n - 1:] == self.text[:len(self.text) - n + 1])
        return first, StretchHash(hashes).windows(n)[first]

    def covered(self, first: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """Which words lie inside any of the runs of n words that begin at first."""
        change = np.bincount(first, minlength=len(self) + 1) \
            - np.bincount(first + n, minlength=len(self) + 1)
        return np.cumsum(change)[:-1] > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") \
        -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Record batches cut to about SLICE_BYTES of text each, with their texts."""
    for batch in batches:
        for first, end, texts in Texts.from_arrow(batch.column(column)).slices():
            yield batch.slice(first, end - first), texts


def extended(docs: DataFrame, **types: str) -> StructType:
    """The schema of the documents with further columns."""
    schema = StructType(list(docs.schema))
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema
