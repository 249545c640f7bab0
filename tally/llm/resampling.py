"""Documents drawn by how much their words resemble a target text collection.

Features are the words and pairs of neighbouring words of a text, hashed into buckets. A bucket's gain is the
scaled logarithm of how much more often the target has it than the documents, and a document's weight
is its mean gain. Gumbel noise that depends on the document's id alone turns the highest scores into a
weighted draw without replacement.

Arrow does the text work: letters become lower-case, a pattern splits texts into words, and the words of many
texts become one list with a dictionary. Pairs are the dictionary's indices beside themselves moved by
one; each distinct word and pair is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import small_batches, stored
from tally.llm.words import text_slices
from tally.operators.rank import report_positions

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
SCALE = 1000
SLICE_BYTES = 4 << 20


def _crc(texts: pa.Array) -> np.ndarray:
    """The bucket of every text."""
    return np.fromiter(map(crc32, texts.cast(pa.large_binary()).to_pylist()), np.int64, len(texts)) % BUCKETS


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, first): text ``i`` has the features ``buckets[first[i]:first[i + 1]]``.

    Its words come first, then its pairs of neighbouring words. Null texts have none.
    """
    # A slice's text need not begin at the first byte of its buffer, which ascii_lower takes for granted; the copy's does.
    whole = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    lower = pc.ascii_lower(whole)
    lists = pc.split_pattern_regex(lower, BETWEEN_WORDS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(words, "")  # texts that begin or end between words give empty ones
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    coded = pc.dictionary_encode(words)
    index, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary

    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, which = np.unique(index[inside] * len(names) + index[inside + 1], return_inverse=True)
    left, right = (names.take(pa.array(x)) for x in np.divmod(pairs, max(1, len(names))))
    joined = pc.binary_join_element_wise(left, right, pa.scalar(" ", names.type))

    buckets = np.concatenate((_crc(names)[index], _crc(joined)[which]))
    owner = np.concatenate((owner, owner[inside]))
    order = np.argsort(owner, kind="stable")
    return buckets[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in (s.rows for s in text_slices(batches, size_bytes=SLICE_BYTES)):
            total += np.bincount(text_features(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of each bucket's share in the target over its share in the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight) per row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s.rows for s in text_slices(batches, size_bytes=SLICE_BYTES)):
            buckets, first = text_features(part.column("text"))
            n = np.diff(first)
            total = np.zeros(len(n), np.int64)
            total[n > 0] = np.add.reduceat(gains[buckets], first[:-1][n > 0]) if len(buckets) else 0
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_features": n, "weight": total // np.maximum(n, 1)})

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")


def _noise(doc_id: str) -> Column:
    """Gumbel noise, scaled and rounded down, from the id's digest."""
    text = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Draw ``percent`` of the documents with LEAST_WORDS words or more, preferring those like ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``. Ranks count the drawn ones
    from 1, highest score first, ties to the smaller doc_id; the others have a null rank. Null and empty
    texts have no features and weight 0. Rows that repeat an id take a place each, and a null id
    counts as an empty one, before all others. Of ``target`` only the texts count. Other columns
    are ignored; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    # The row number keeps copies of one row apart, so that they don't all go to one range.
    scored = stored(
        _weights(docs, gains).withColumns(
            {"score": F.col("weight") + _noise("doc_id"), "_row": F.monotonically_increasing_id()}
        ),
        "resampling-scores",
    )
    enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    drawn = scored.where(enough).count() * percent // 100
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("_row")]
    placed = report_positions(scored, order, "place")
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return placed.select("doc_id", "n_features", "weight", "score", rank)


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of a folder's ``documents``, drawn by their likeness to its ``benchmark``."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return resample(read("documents"), read("benchmark"))
