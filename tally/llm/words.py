"""Word hashes of whole texts, computed for many texts at once inside Spark tasks.

Texts arrive as Arrow batches. ``text_slices`` cuts them into runs of rows of about
half a megabyte, so the working memory of a task doesn't depend on how long the texts are
together, and each slice gives every word a 64-bit hash with a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that end a word: space and the five ASCII white-space controls.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end a word where punctuation doesn't count: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = mix(_FOLD.astype(np.uint64) + np.uint64(1))  # upper-case letters count as lower-case
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next slice."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES * 5 // 4), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 5 * SLICE_BYTES:
            _powers[int(base)] = table
    return table[:n]


class TextSlice:
    """Some rows of a batch: ``rows`` (the other columns) and the bytes of their texts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null text has no bytes.
    """

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array, exact: bool = False):
        self.rows, self.exact = rows, exact
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = bounds - bounds[0]
        self._sums: np.ndarray | None = None

    def spans(self, ends: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and stops in ``data``; no word reaches over two texts."""
        inside = ~ends[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        firsts = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        opens[firsts] = inside[firsts]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of each run of bytes, letters A-Z taken as a-z unless the slice is ``exact``."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((_EXACT if self.exact else _FOLDED)[self.data] * _power_table(_STEP, n), out=self._sums[1:])
        return mix((self._sums[stop] - self._sums[start]) * _power_table(_BACK, n)[start])

    def words(self, ends: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, first): text ``i`` has the word hashes ``hashes[first[i]:first[i + 1]]``."""
        start, stop = self.spans(ends)
        return self.hashes(start, stop), np.searchsorted(start, self.offsets)


def text_hashes(texts: list[str], ends: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """``TextSlice.words`` of a few texts in memory, such as word lists or queries."""
    column = pa.array(texts, pa.string())
    return TextSlice(pa.record_batch([column], ["text"]), column).words(ends)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size_bytes: int = SLICE_BYTES, exact: bool = False
) -> Iterator[TextSlice]:
    """Cut batches into slices of about ``size_bytes`` of text; a longer text has its own slice."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        size = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(size, dtype=np.int64), 0
        while begin < len(total):
            used = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, used + size_bytes, "right")))
            part = batch.slice(begin, end - begin)
            yield TextSlice(part, part.column(at), exact)
            begin = end


def chain(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` consecutive words; run ``i`` starts at word ``i``."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - k + 1, np.uint64)
    for i in range(k):
        total = total * _STEP + hashes[i : i + len(total)]
    return mix(total)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, k: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``k``-word shingles.

    A shorter text has one shingle, its whole word sequence; a text without words has none.
    """
    runs = chain(hashes, k)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= k:
            s = np.sort(runs[a : b - k + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        else:
            yield chain(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else np.zeros(0, np.uint64)
