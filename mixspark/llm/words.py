"""Words and word n-grams of many texts at once, as numpy arrays inside Spark tasks.

A batch of texts is joined into one byte buffer; word borders come from a byte table and
word hashes from differences of one running sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words: blanks (space, tab to carriage return).
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that part words of letters and digits; every byte of a non-ASCII character is a letter.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)]) | np.isin(np.arange(256), range(0x41, 0x5B))

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; each process keeps the longest table asked for."""
    if size > len(_tables.get(base, ())):
        table = np.full(size + size // 8, base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64, out=table)
    return _tables[base][:size]


class Words:
    """The words of a list of texts (``None`` counts as empty).

    ``starts`` and ``ends`` are byte positions in ``buffer``; the words of text ``i`` are
    ``first[i]:first[i + 1]``; ``hashes`` holds one 64-bit hash for each word.
    """

    def __init__(self, texts: list[bytes | None], separators: np.ndarray = BLANKS, lower: bool = False):
        texts = [t or b"" for t in texts]
        joined = b"\n".join([b"", *texts, b""])
        self.buffer = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        inside = ~separators[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, offsets)
        self._sums = np.zeros(len(self.buffer) + 1, dtype=np.uint64)
        codes = _BYTE_CODES[self.buffer]
        codes *= _powers(_BASE, len(codes))
        np.cumsum(codes, out=self._sums[1:])
        self.hashes = self.substring_hashes(self.starts, self.ends)

    def substring_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each byte range, the same for equal bytes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, len(self._sums))[starts])

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words within one text, and the index of each run's first word."""
        if len(self.hashes) < k:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, len(self.hashes)), out=sums[1:])
        last = np.repeat(self.first[1:], self.counts)[: len(self.hashes) - k + 1]
        at = np.flatnonzero(np.arange(len(last)) + k <= last)
        return mix((sums[at + k] - sums[at]) * _powers(_INVERSE, len(sums))[at]), at


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The texts of a record batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose rows take ``counts`` consecutive values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))
