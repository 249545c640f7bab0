"""Find passages of benchmark items in documents.

Two shingle sets are similar enough only if they share two thirds of the weight of either, so first the shingles
that a text has of an item are weighed, then those within each stretch of the item's length. Only windows
that could do get a 64-bit SimHash of their words. Items are indexed by the eight bytes of their own
SimHash, and a window looks each of its bytes up under all values up to two bits away: fingerprints
that differ in at most RADIUS = 23 bits must agree in one byte up to two bits, so the index misses
none. What it finds is verified by the exact similarity of weighted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import small_batches, small_side, stored
from tally.llm.words import PUNCTUATION, chain, text_hashes, text_slices

SIMILAR = 0.8
SHINGLE = 5
RADIUS = 23
#: Of an item's weight, the part that a window shares at least: 2 s / (w + s) >= SIMILAR, less a rounding error.
LEAST_SHARED = SIMILAR / (2 - SIMILAR) - 1e-9
WINDOWS = 4_096  # looked up at a time
BLOCK_ITEMS = 20_000  # benchmark items that are searched for at a time

FOUND = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words int"
_TWO_BITS = np.array([i for i in range(256) if i.bit_count() <= 2], np.uint8)


def _votes(words: np.ndarray) -> np.ndarray:
    """For every word +1 or -1 in each of the 64 bits."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """SimHash from summed votes, as eight bytes a row."""
    return np.packbits(votes > 0, axis=1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word shingles; fewer words make one shingle of their own kind."""
    size = min(SHINGLE, len(words))
    return chain(words, size) ^ np.uint64(SHINGLE - size) if size else words


class ItemIndex:
    """Benchmark items with their shingles, weights and SimHash bytes.

    A shingle weighs one over the number of items that have it, so phrases that many items
    share, such as instructions, count less than the items' own words.
    """

    def __init__(self, ids: list[int], texts: list[str]):
        words, first = text_hashes(texts, PUNCTUATION)
        kept = [(i, words[a:b]) for i, a, b in zip(ids, first[:-1], first[1:]) if b > a]
        self.ids = [i for i, _ in kept]
        self.length = np.array([len(w) for _, w in kept], np.int64)
        own = [np.unique(_shingles(w), return_counts=True) for _, w in kept]
        self.shingles, n_items = np.unique(np.concatenate([s for s, _ in own] or [words]), return_counts=True)
        self.weight = 1 / n_items
        self.sets = [(np.searchsorted(self.shingles, s), n) for s, n in own]
        self.total = np.array([self.weight[at] @ n for at, n in self.sets])
        item = np.repeat(np.arange(len(own)), [len(s) for s, _ in own])
        place = np.concatenate([at for at, _ in self.sets]) if own else item
        times = np.concatenate([n for _, n in self.sets]) if own else item
        order = np.argsort(place, kind="stable")
        self.owners, self.first_owner = item[order], np.searchsorted(place[order], np.arange(len(self.shingles) + 1))
        self.owned = times[order] * self.weight[place[order]]
        prints = [_fingerprints(_votes(w).sum(0)[None])[0] for _, w in kept]
        self.prints = np.array(prints, np.uint8).reshape(-1, 8)
        keys = self.length[:, None] * 256 + self.prints
        self.by_byte = np.argsort(keys, 0, kind="stable")
        self.keys = np.take_along_axis(keys, self.by_byte, 0)

    def _owners_of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which, at): ``owners[at[i]]`` has the shingle ``shingles[which[i]]``."""
        first, n = self.first_owner[shingles], self.first_owner[shingles + 1] - self.first_owner[shingles]
        which = np.repeat(np.arange(len(shingles)), n)
        return which, np.arange(len(which)) + np.repeat(first - np.cumsum(n) + n, n)

    def near(self, length: int, prints: np.ndarray) -> np.ndarray:
        """Items of a length that are within RADIUS bits of one of the fingerprints, and perhaps some others."""
        found = []
        for byte in range(8):
            asked = length * 256 + np.unique(np.unique(prints[:, byte])[:, None] ^ _TWO_BITS).astype(np.int64)
            low, high = (np.searchsorted(self.keys[:, byte], asked, side) for side in ("left", "right"))
            found += [self.by_byte[a:b, byte] for a, b in zip(low, high) if a < b]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Twice the shared weight over the weight of both, each shingle as often as it occurs."""
        keys, n = np.unique(_shingles(window), return_counts=True)
        at = np.minimum(np.searchsorted(self.shingles, keys), len(self.shingles) - 1)
        known = self.shingles[at] == keys
        own, times = self.sets[item]
        weight = float((self.weight[own] * times).sum() + np.where(known, self.weight[at], 1.0) @ n)
        _, a, b = np.intersect1d(own, at[known], assume_unique=True, return_indices=True)
        return 2 * float(self.weight[own[a]] @ np.minimum(times[a], n[known][b])) / weight

    def _starts(self, item: int, at: np.ndarray, weight: np.ndarray, n_words: int) -> np.ndarray:
        """Where windows of an item's length start that hold enough of it, given the places of its shingles."""
        size = min(int(self.length[item]), n_words)
        last = size - min(SHINGLE, size)  # place of a window's last shingle
        # The weight within a window changes only where a shingle enters or leaves it.
        sums = np.concatenate(([0.0], np.cumsum(weight)))
        inside = lambda start: sums[np.searchsorted(at, start + last, "right")] - sums[np.searchsorted(at, start)]
        changes = np.unique(np.concatenate((at - last, at + 1, [0])))
        changes = changes[(changes >= 0) & (changes <= n_words - size)]
        ends = np.append(changes[1:], n_words - size + 1)
        enough = inside(changes) >= LEAST_SHARED * self.total[item]
        runs = [np.arange(a, b) for a, b in zip(changes[enough].tolist(), ends[enough].tolist())]
        return np.concatenate(runs) if runs else np.zeros(0, np.int64)

    def search(self, words: np.ndarray, places: np.ndarray, shingle: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Items in one text, given where it has which known shingles: (item, similarity, first word, words)."""
        order = np.argsort(places, kind="stable")
        places, shingle = places[order], shingle[order]
        present = np.unique(shingle)
        _, at = self._owners_of(present)
        items, which = np.unique(self.owners[at], return_inverse=True)
        held = np.bincount(which, self.owned[at], len(items))
        for item in items[held >= LEAST_SHARED * self.total[items]].tolist():
            own = np.isin(shingle, self.sets[item][0])
            starts = self._starts(item, places[own], self.weight[shingle[own]], len(words))
            size, best = min(int(self.length[item]), len(words)), (0.0, 0)
            for i in range(0, len(starts), WINDOWS):
                part = starts[i : i + WINDOWS]
                prints = self._window_prints(words, part, size)
                if item in self.near(int(self.length[item]), prints):
                    close = np.bitwise_count(prints ^ self.prints[item]).sum(1) <= RADIUS
                    best = max([best, *((self.similarity(item, words[s : s + size]), -s) for s in part[close].tolist())])
            if best[0] >= SIMILAR:
                yield self.ids[item], best[0], -best[1], size

    @staticmethod
    def _window_prints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """SimHash of the windows of ``size`` words that start at ``starts``, in ascending order."""
        prints = []
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
            votes = np.cumsum(_votes(words[run[0] : run[-1] + size]), 0, dtype=np.int32)
            votes = np.concatenate((np.zeros((1, 64), np.int32), votes))
            prints.append(_fingerprints(votes[run - run[0] + size] - votes[run - run[0]]))
        return np.concatenate(prints)


def _search_block(docs: DataFrame, index: ItemIndex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, first = part.words(PUNCTUATION)
            found = []
            sizes = np.unique(np.minimum(index.length, SHINGLE))
            at, shingle = [], []
            for size in sizes.tolist():
                runs = chain(words, size) ^ np.uint64(SHINGLE - size)
                near = np.minimum(np.searchsorted(index.shingles, runs), len(index.shingles) - 1)
                hit = np.flatnonzero(index.shingles[near] == runs)
                inside = np.searchsorted(first, hit, "right") == np.searchsorted(first, hit + size - 1, "right")
                at.append(hit[inside])
                shingle.append(near[hit[inside]])
            at, shingle = np.concatenate(at), np.concatenate(shingle)
            text = np.searchsorted(first, at, "right") - 1
            order = np.argsort(text, kind="stable")
            texts, cuts = np.unique(text[order], return_index=True)
            for i, own in zip(texts.tolist(), np.split(order, cuts[1:])):
                a, b = int(first[i]), int(first[i + 1])
                found += [(i, *hit) for hit in index.search(words[a:b], at[own] - a, shingle[own])]
            if found:
                rows, *columns = zip(*found)
                ids = part.rows.column("doc_id").take(pa.array(rows))
                kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int32())
                columns = [ids, *(pa.array(c, k) for c, k in zip(columns, kinds))]
                yield pa.record_batch(columns, ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, FOUND)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: the best matching window.

    Columns: doc_id, item_id, similarity (0.8 to 1), first_word and n_words. Words ignore case of
    A-Z and ASCII punctuation. Items that are null or without words match nothing, nor do such
    documents; items shorter than five words match only as a whole. Repeated items and rows are
    reported each for itself. The benchmark is read in blocks of BLOCK_ITEMS, each
    searched for in all documents.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    small_batches(docs.sparkSession)
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = docs.sparkSession.range(0).selectExpr(*[f"cast(null as {kind}) {name}" for name, kind in map(str.split, FOUND.split(", "))])
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        index = ItemIndex([r[0] for r in rows], [r[1] for r in rows])
        if index.ids:
            found = found.union(_search_block(docs, index))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = stored(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(docs.columns)


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents`` of a folder."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_passages(read("documents"), read("benchmark"))
