"""Word n-gram language model held in a log-frequency Bloom filter.

Counts of words and word pairs are combined per hash bucket in Spark. A count is stored as a
level on a logarithmic scale: a key of level L is put into the filter as (key, 1) to (key, L),
and a reader probes for (key, 1), (key, 2) and so on until one is missing. The filter grows with
the corpus up to ``FILTER_BYTES``. Tasks write it to the shared folder, every executor fetches the file,
and every text is scored by interpolating pair and word probabilities. In a larger corpus the rarest words and pairs stay out of the filter; texts
then ask the buckets for the levels of all keys that it doesn't hold.

Beside the model's score each text gets its exact smoothed unigram score. The counts of the
``COMMON_WORDS`` most frequent words lie in the same file for it, and occurrences of all other words
are sent to the buckets that hold their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import bucket_bits, fold_of, small_batches, stored
from tally.llm.words import TextSlice, chain, mix, text_slices

FILTER_BYTES = 256 << 20
COMMON_WORDS = 1_000_000
HELD_OUT_FOLDS = 10
PAIR_WEIGHT = 0.1  # of a pair's relative frequency against its second word's
ADDED = 0.1  # to every word's count
BITS_PER_ENTRY, PROBES = 10, 4
FLUSH = 1_000_000  # tokens that a task holds before it sends them on
CHUNK_BITS = 10  # 1,024 neighbouring texts get the levels of their rarer keys together

END = np.uint64(0x5851F42D4C957F2D)
#: The least count of each level, about half a power of two apart.
LEVELS = np.unique(np.round(2.0 ** (np.arange(0, 120) / 2)))
#: What a count of each level is taken for; level 0 is an absent key.
VALUES = np.concatenate(([0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2, LEVELS[-1:]))


def _level(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVELS, counts, "right")


def _tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words with an END after each text, keys of the pairs they end, start of each text)."""
    hashes, first = part.words()
    words = np.insert(hashes, first[1:], END)
    pairs = chain(np.concatenate(([END], words)), 2)
    return words, pairs, first[:-1] + np.arange(len(first) - 1)


def _by_bucket(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of sorted keys and where each but the first begins."""
    buckets, cuts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    return buckets.astype(np.int64), cuts[1:]


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes() for p in np.split(values, cuts)], pa.binary())


def ngram_counts(docs: DataFrame) -> DataFrame:
    """One row per hash bucket: its words and its word pairs with their counts.

    Columns: bucket, words, word_counts, pairs, pair_counts (packed arrays), total (tokens),
    word_levels and pair_levels (how many have each level).
    """
    bits = bucket_bits(docs.sparkSession)

    def send(parts: list[np.ndarray], kind: int) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        buckets, cuts = _by_bucket(keys, bits)
        columns = {"bucket": buckets, "kind": np.full(len(buckets), kind, np.int32)}
        return pa.record_batch(columns | {"keys": _blobs(keys, cuts), "counts": _blobs(counts.astype(np.int64), cuts)})

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in text_slices(batches):
            held.append(_tokens(part)[:2])
            n += len(held[-1][0])
            if n >= FLUSH:
                yield from (send(parts, kind) for kind, parts in enumerate(zip(*held)))
                held, n = [], 0
        if held:
            yield from (send(parts, kind) for kind, parts in enumerate(zip(*held)))

    def gather(table: pa.Table) -> pa.Table:
        row = {"bucket": table.column("bucket")[:1]}
        for kind, name in enumerate(("word", "pair")):
            own = table.filter(pa.compute.equal(table.column("kind"), kind))
            keys = np.frombuffer(b"".join(own.column("keys").to_pylist()), np.uint64)
            counts = np.frombuffer(b"".join(own.column("counts").to_pylist()), np.int64)
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            opens = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
            keys, counts = keys[opens], np.add.reduceat(counts, opens) if len(opens) else counts
            if kind == 0:
                row["total"] = pa.array([int(counts.sum())], pa.int64())
            row[f"{name}s"] = pa.array([keys.tobytes()], pa.binary())
            row[f"{name}_counts"] = pa.array([counts.tobytes()], pa.binary())
            levels = np.bincount(_level(counts), minlength=len(LEVELS) + 1)
            row[f"{name}_levels"] = pa.array([levels.tolist()], pa.list_(pa.int64()))
        return pa.table(row).select(columns)

    columns = ["bucket", "words", "word_counts", "pairs", "pair_counts", "total", "word_levels", "pair_levels"]
    schema = (
        "bucket bigint, words binary, word_counts binary, pairs binary, pair_counts binary, total bigint, "
        "word_levels array<bigint>, pair_levels array<bigint>"
    )
    packed = docs.select(F.col("text").cast("string")).mapInArrow(scatter, "bucket bigint, kind int, keys binary, counts binary")
    return packed.groupBy("bucket").applyInArrow(gather, schema)


def _level_sums(counts: DataFrame, name: str) -> np.ndarray:
    sums = [F.sum(F.col(name)[i]) for i in range(len(LEVELS) + 1)]
    return np.array([x or 0 for x in counts.agg(*sums).first()])


def _least_level(amounts: np.ndarray, most: int) -> int:
    """The lowest level from which on the amounts of the levels come to at most ``most``."""
    above = np.append(np.cumsum(amounts[::-1])[::-1], 0)
    return max(1, int(np.flatnonzero(above <= most)[0]))


class CountFilter:
    """Levels of word and pair keys; each hash bucket has its own segment of bits.

    Keys below the level ``least`` aren't in it.
    """

    def __init__(self, bits: int, buckets: np.ndarray, sizes: np.ndarray, data: np.ndarray, least: int = 1):
        """``data`` has the segments of ``buckets`` one after another, of ``sizes`` bytes."""
        self.shift, self.least, self.data = np.uint64(64 - bits), least, data
        self.begin, self.length = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint64)
        self.begin[buckets], self.length[buckets] = (np.cumsum(sizes) - sizes) * 8, sizes * 8

    @staticmethod
    def places(keys: np.ndarray, level: np.ndarray | int, probe: int, length: np.ndarray | int) -> np.ndarray:
        value = mix(keys + np.uint64(probe) + np.uint64(PROBES + 1) * np.asarray(level, np.uint64))
        return ((value >> np.uint64(32)) * np.asarray(length, np.uint64)) >> np.uint64(32)

    @classmethod
    def segment(cls, keys: np.ndarray, levels: np.ndarray) -> bytes:
        """The bits of one bucket."""
        keys = np.repeat(keys, levels)
        ends = np.cumsum(levels)
        level = np.arange(1, len(keys) + 1) - np.repeat(ends - levels, levels)
        size = max(1, -(-len(keys) * BITS_PER_ENTRY // 8))
        bits = np.zeros(size * 8, bool)
        for probe in range(PROBES):
            bits[cls.places(keys, level, probe, size * 8)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Probe for level after level until one is missing; 0 if the filter doesn't hold a key."""
        found, level = np.zeros(len(keys), np.int64), 1
        bucket = (keys >> self.shift).astype(np.int64)
        alive = np.flatnonzero(self.length[bucket])
        while len(alive) and level <= len(LEVELS):
            for probe in range(PROBES):
                own = bucket[alive]
                place = self.begin[own] + self.places(keys[alive], level, probe, self.length[own])
                bit = self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                alive = alive[bit == 1]
            found[alive] = level
            level += 1
        return np.where(found >= self.least, found, 0)


@dataclass
class KnownCounts:
    """The filter and the common words' counts, in a file that each executor fetches from the shared folder.

    A task that asks for ``value`` reads the file once. The file must stay as long as the session.
    """

    file: str
    bits: int
    least: int

    @cached_property
    def value(self) -> tuple[CountFilter, np.ndarray, np.ndarray]:
        """(filter, sorted keys of the common words, their exact counts)"""
        file = pq.ParquetFile(SparkFiles.get(self.file), memory_map=True)
        rows = file.read(["bucket", "size", "words", "word_counts"])
        sizes = rows.column("size").to_numpy()
        data, at = np.empty(sizes.sum(), np.uint8), 0
        for batch in file.iter_batches(16, columns=["bits"]):
            for segment in batch.column(0):
                size = len(segment.as_buffer())
                data[at : at + size] = np.frombuffer(segment.as_buffer(), np.uint8)
                at += size
        keys = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows.column("word_counts").to_pylist()), np.int64)
        order = np.argsort(keys)
        return CountFilter(self.bits, rows.column("bucket").to_numpy(), sizes, data, self.least), keys[order], counts[order]


def known_counts(counts: DataFrame, bits: int) -> KnownCounts:
    """The filter of a stored ``ngram_counts`` table, of at most about FILTER_BYTES, and at most COMMON_WORDS words."""
    word_levels = _level_sums(counts, "word_levels")
    entries = (word_levels + _level_sums(counts, "pair_levels")) * np.arange(len(LEVELS) + 1)
    least = _least_level(entries, FILTER_BYTES * 8 // BITS_PER_ENTRY)
    common = _least_level(word_levels, COMMON_WORDS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, *packed in zip(*batch.columns):
                words, pairs = (np.frombuffer(x.as_buffer(), np.uint64) for x in packed[::2])
                n_words, n_pairs = (np.frombuffer(x.as_buffer(), np.int64) for x in packed[1::2])
                keys, level = np.concatenate((words, pairs)), _level(np.concatenate((n_words, n_pairs)))
                segment = CountFilter.segment(keys[level >= least], level[level >= least])
                often = level[: len(words)] >= common
                row = [bucket.as_py(), len(segment), segment, words[often].tobytes(), n_words[often].tobytes()]
                yield pa.record_batch([pa.array([x]) for x in row], ["bucket", "size", "bits", "words", "word_counts"])

    packed = counts.select("bucket", "words", "word_counts", "pairs", "pair_counts")
    rows = packed.mapInArrow(build, "bucket bigint, size bigint, bits binary, words binary, word_counts binary")
    path = stored(rows.repartition(1), "known-counts").inputFiles()[0]
    counts.sparkSession.sparkContext.addFile(path)
    return KnownCounts(path.rsplit("/", 1)[1], bits, least)


def _rarer_levels(rows: DataFrame, counts: DataFrame, known: KnownCounts, bits: int) -> DataFrame:
    """(chunk, keys, levels): the keys of each chunk of texts that were counted but aren't in the filter."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, n = known.value[0], [], 0
        for part in text_slices(batches):
            words, pairs, begin = _tokens(part)
            chunk = np.repeat(part.rows.column("uid").to_numpy() >> CHUNK_BITS, np.diff(np.append(begin, len(words))))
            for c in np.unique(chunk).tolist():
                keys = np.unique(np.concatenate((words[chunk == c], pairs[chunk == c])))
                keys = keys[model.levels(keys) == 0]
                held.append((keys, np.full(len(keys), c)))
                n += len(keys)
            if n >= FLUSH:
                yield send(held)
                held, n = [], 0
        if n:
            yield send(held)

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, chunks = map(np.concatenate, zip(*held))
        order = np.lexsort((chunks, keys))
        keys, chunks = keys[order], chunks[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (chunks[1:] != chunks[:-1])))
        keys, chunks = keys[new], chunks[new]
        buckets, cuts = _by_bucket(keys, bits)
        return pa.record_batch({"bucket": buckets, "keys": _blobs(keys, cuts), "chunks": _blobs(chunks, cuts)})

    def answer(asked: pa.Table, bucket: pa.Table) -> pa.Table:
        read = lambda table, name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, chunks = read(asked, "keys", np.uint64), read(asked, "chunks", np.int64)
        level = np.zeros(len(keys), np.uint8)
        for kind in ("word", "pair"):
            own = np.append(read(bucket, f"{kind}s", np.uint64), np.uint64(0))
            at = np.searchsorted(own[:-1], keys)
            hit = (own[at] == keys) & (at < len(own) - 1)
            level[hit] = _level(read(bucket, f"{kind}_counts", np.int64)[at[hit]])
        order = np.flatnonzero(level)
        order = order[np.argsort(chunks[order], kind="stable")]
        chunk, cuts = np.unique(chunks[order], return_index=True)
        return pa.table({"chunk": chunk, "keys": _blobs(keys[order], cuts[1:]), "levels": _blobs(level[order], cuts[1:])})

    asked = rows.select("uid", "text").mapInArrow(ask, "bucket bigint, keys binary, chunks binary").groupBy("bucket")
    buckets = counts.select("bucket", "words", "word_counts", "pairs", "pair_counts").groupBy("bucket")
    return asked.cogroup(buckets).applyInArrow(answer, "chunk bigint, keys binary, levels binary")


def _scored(docs: DataFrame, known: KnownCounts, n_tokens: int, n_words: int, bits: int, rarer: DataFrame | None) -> DataFrame:
    """A row per text with what is known in its task, and packed rows of rarer words for the buckets.

    ``rarer`` has the levels that the filter lacks, if it lacks any.
    """
    below = n_tokens + ADDED * (n_words + 1)

    def run(batches: Iterator[pa.RecordBatch], more: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        model, common, common_counts = known.value

        def amounts(keys: np.ndarray) -> np.ndarray:
            level = model.levels(keys)
            if more and len(more[0]):
                at = np.minimum(np.searchsorted(more[0], keys), len(more[0]) - 1)
                level = np.where((level == 0) & (more[0][at] == keys), more[1][at], level)
            return VALUES[level]

        rare, n_rare = [], 0
        for part in text_slices(batches):
            words, pairs, begin = _tokens(part)
            keys, where = np.unique(words, return_inverse=True)
            at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
            exact = common[at] == keys if len(common) else np.zeros(len(keys), bool)
            base = np.where(exact, np.log10((common_counts[at] if len(common) else 0) + ADDED) - np.log10(below), 0.0)

            count = amounts(keys)[where]
            pair_keys, pair_at = np.unique(pairs, return_inverse=True)
            pair = amounts(pair_keys)[pair_at]
            before = np.concatenate((count[words == END][:1], count[:-1]))
            follows = np.minimum(1.0, pair / np.maximum(before, 1))
            chance = PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * (count + ADDED) / below

            uid = part.rows.column("uid").to_numpy()
            length = np.diff(np.append(begin, len(words)))
            yield pa.record_batch(
                {name: part.rows.column(name) for name in ("uid", "doc_id", "held_out")}
                | {
                    "n_tokens": length,
                    "n_known": np.add.reduceat(exact[where].astype(np.int64), begin),
                    "base_score": np.add.reduceat(base[where], begin),
                    "score": np.add.reduceat(np.log10(chance), begin),
                    "bucket": pa.nulls(len(uid), pa.int64()),
                    "words": pa.nulls(len(uid), pa.binary()),
                    "uids": pa.nulls(len(uid), pa.binary()),
                }
            )
            other = ~exact[where]
            rare.append((words[other], np.repeat(uid, length)[other]))
            n_rare += len(rare[-1][0])
            if n_rare >= FLUSH:
                yield send(rare)
                rare, n_rare = [], 0
        if n_rare:
            yield send(rare)

    def send(rare: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, uids = map(np.concatenate, zip(*rare))
        order = np.argsort(words)
        buckets, cuts = _by_bucket(words[order], bits)
        packed = {"bucket": pa.array(buckets), "words": _blobs(words[order], cuts), "uids": _blobs(uids[order], cuts)}
        return pa.record_batch([packed.get(f.name, pa.nulls(len(buckets), f.type)) for f in schema], schema=schema)

    schema = pa.schema(
        [("uid", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())]
        + [("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
        + [("bucket", pa.int64()), ("words", pa.binary()), ("uids", pa.binary())]
    )
    columns = (
        "uid bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
        "score double, bucket bigint, words binary, uids binary"
    )
    if rarer is None:
        return docs.mapInArrow(run, columns)

    def run_chunk(texts: pa.Table, found: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(found.column("keys").to_pylist()), np.uint64)
        levels = np.frombuffer(b"".join(found.column("levels").to_pylist()), np.uint8)
        order = np.argsort(keys)
        batches = run(iter(texts.to_batches()), (keys[order], levels[order]))
        return pa.Table.from_batches([b.cast(schema) for b in batches], schema)

    chunks = docs.withColumn("chunk", F.shiftright("uid", CHUNK_BITS)).groupBy("chunk")
    return chunks.cogroup(rarer.groupBy("chunk")).applyInArrow(run_chunk, columns)


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of ``docs`` and score all of them.

    Returns per row: doc_id, held_out, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score (exact smoothed unigram log10 probability) and score (the model's
    log10 probability). A null text counts as empty: one end token. Rows that repeat an id
    are scored each for itself. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    small_batches(docs.sparkSession)
    held_out = fold_of("doc_id", HELD_OUT_FOLDS) == 0
    bits = bucket_bits(docs.sparkSession)
    counts = stored(ngram_counts(docs.where(~held_out)), "ngram-counts")
    n_tokens = counts.agg(F.sum("total")).first()[0] or 0
    n_words = int(_level_sums(counts, "word_levels").sum())
    known = known_counts(counts, bits)

    rows = docs.select(F.monotonically_increasing_id().alias("uid"), "doc_id", held_out.alias("held_out"), "text")
    rarer = None
    if known.least > 1:
        rows = stored(rows, "numbered-texts")  # so that every step sees the same numbers
        rarer = _rarer_levels(rows, counts, known, bits)
    scored = stored(_scored(rows, known, n_tokens, n_words, bits, rarer), "scored-texts")
    below = n_tokens + ADDED * (n_words + 1)

    def finish(rare: pa.Table, bucket: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(rare.column("words").to_pylist()), np.uint64)
        uids = np.frombuffer(b"".join(rare.column("uids").to_pylist()), np.int64)
        keys = np.frombuffer(b"".join(bucket.column("words").to_pylist()), np.uint64)
        count = np.append(np.frombuffer(b"".join(bucket.column("word_counts").to_pylist()), np.int64), 0)
        at = np.searchsorted(keys, words)
        count = np.where(np.append(keys, 0)[at] == words, count[at], 0)
        uid, where = np.unique(uids, return_inverse=True)
        base = np.bincount(where, np.log10(count + ADDED) - np.log10(below), len(uid)).astype(np.float64)
        seen = np.bincount(where, count > 0, len(uid)).astype(np.int64)
        return pa.table({"uid": uid, "n_known": seen, "base_score": base})

    rare = scored.where("bucket is not null").select("bucket", "words", "uids").groupBy("bucket")
    found = rare.cogroup(counts.select("bucket", "words", "word_counts").groupBy("bucket")).applyInArrow(
        finish, "uid bigint, n_known bigint, base_score double"
    )
    more = found.groupBy("uid").agg(F.sum("n_known").alias("more_known"), F.sum("base_score").alias("more_base"))
    return scored.where("bucket is null").join(more, "uid", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents`` of a folder."""
    return language_model_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
