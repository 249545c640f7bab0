"""Language identification by prediction by partial matching over bytes.

Per language a tree of byte contexts of up to three bytes is learned from a bounded sample of
labelled texts and then frozen. A text's cost in a language is its exact code length: a byte
seen after the longest known context costs the negative logarithm of its share there, and each
context that has never been followed by it costs an escape to the next shorter one. The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import fold_of, small_batches
from tally.llm.words import PUNCTUATION, TextSlice, text_slices

SAMPLE_TEXTS = 1_000  # different labelled texts of each language that the trees are learned from, about
HELD_OUT_FOLDS, HELD_OUT = 4, 2
LONGEST = 4  # bytes: a context of three and the byte after it
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[PUNCTUATION] = 32  # digits stay; A-Z count as a-z
_FOLD[ord("A") : ord("Z") + 1] += 32


def byte_runs(part: TextSlice) -> np.ndarray:
    """For every byte the run of LONGEST bytes that it ends, as one number; texts start after blanks."""
    data = np.concatenate((np.full(LONGEST - 1, 32, np.uint32), _FOLD[part.data]))
    runs = np.zeros(len(part.data), np.uint32)
    for i in range(LONGEST):
        runs = runs << np.uint32(8) | data[i : i + len(runs)]
    for back in range(1, LONGEST):  # contexts don't reach into the text before
        at = part.offsets[:-1] + LONGEST - 1 - back
        at = at[at < part.offsets[1:]]
        keep = np.uint32((1 << 8 * (LONGEST - back)) - 1)
        runs[at] = runs[at] & keep | (np.uint32(0x20202020) & ~keep)
    return runs


class ContextTrees:
    """Frozen code lengths, in bits, of byte runs in every language."""

    def __init__(self, languages: list[str], runs: np.ndarray, language: np.ndarray, counts: np.ndarray):
        self.languages = languages
        keys, where = np.unique(runs, return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        table[where, language] = counts
        tables = {LONGEST: (keys, table)}
        for size in range(LONGEST - 1, 0, -1):
            longer, values = tables[size + 1]
            shorter, where = np.unique(longer & np.uint32((1 << 8 * size) - 1), return_inverse=True)
            table = np.zeros((len(shorter), len(languages)))
            np.add.at(table, where, values)
            tables[size] = shorter, table
        share = np.ones((256, len(languages)))
        share[tables[1][0]] += tables[1][1]
        self.codes = {1: (np.arange(256, dtype=np.uint32), -np.log2(share / share.sum(0)))}
        self.escapes = {}
        for size in range(2, LONGEST + 1):
            keys, table = tables[size]
            contexts, where = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, where, table)
            np.add.at(kinds, where, table > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                seen = -np.log2(table / (total + kinds)[where])
            self.escapes[size] = contexts, escape
            less, code = self.codes[size - 1]
            code = code[np.searchsorted(less, keys & np.uint32((1 << 8 * (size - 1)) - 1))]
            self.codes[size] = keys, np.where(table > 0, seen, escape[where] + code)

    def costs(self, part: TextSlice) -> np.ndarray:
        """Code length of every text in every language."""
        bounds, runs = part.offsets, byte_runs(part)
        bits = np.zeros((len(bounds) - 1, len(self.languages)))
        text = np.repeat(np.arange(len(bits)), np.diff(bounds))
        for size in range(LONGEST, 0, -1):
            keys, code = self.codes[size]
            found = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            hit = keys[found] == runs
            self._add(bits, text[hit], found[hit], code)
            runs, text = runs[~hit], text[~hit]
            if not len(runs):
                break
            contexts, escape = self.escapes[size]
            context = runs >> np.uint32(8)
            found = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            hit = contexts[found] == context
            self._add(bits, text[hit], found[hit], escape)
            runs = runs & np.uint32((1 << 8 * (size - 1)) - 1)
        return bits

    @staticmethod
    def _add(bits: np.ndarray, text: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
        for i in range(bits.shape[1]):
            bits[:, i] += np.bincount(text, values[row, i], len(bits))


def learn_trees(labelled: DataFrame) -> ContextTrees | None:
    """Context trees of the ``text`` of each ``lang``, from about SAMPLE_TEXTS different texts of each.

    The sample is chosen by a hash of the text, the same in every run; copies of a text count once.
    None if no text has a language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    rate = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE_TEXTS / max(sizes[k], 1)))])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20))
    chosen = chosen.select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lang = np.searchsorted(languages, part.rows.column("lang").to_pylist())
            keys = byte_runs(part).astype(np.int64) | np.repeat(lang, np.diff(part.offsets)) << 32
            keys, n = np.unique(keys, return_counts=True)
            yield pa.record_batch({"run": keys, "n": n.astype(np.int64)})

    counts = chosen.mapInArrow(count, "run bigint, n bigint")
    rows = counts.groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    if not rows.num_rows:
        return None
    run = rows.column("run").to_numpy()
    return ContextTrees(languages, (run & 0xFFFFFFFF).astype(np.uint32), run >> 32, rows.column("n").to_numpy())


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row of ``docs``, which has ``letters`` and ``held_out``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            letters = part.rows.column("letters").to_numpy(zero_copy_only=False)
            if trees is None:
                best, score = [UNKNOWN] * len(letters), np.zeros(len(letters))
            else:
                bits = trees.costs(part)
                least = bits.min(1)
                score = np.where(letters, 1 / np.exp2(least[:, None] - bits).sum(1), 0.0)
                best = [trees.languages[i] if ok else UNKNOWN for i, ok in zip(bits.argmin(1), letters)]
            rows = {"doc_id": part.rows.column("doc_id"), "held_out": part.rows.column("held_out")}
            yield pa.record_batch(rows | {"lang_pred": pa.array(best, pa.string()), "score": score})

    return docs.select("doc_id", "held_out", "letters", "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every row's whole text; learn from three quarters of the rows.

    Returns doc_id, held_out (not learned from), lang_pred (a language seen in training) and
    score (the share of that language when code lengths are read as probabilities). Texts that
    are null or have no letter are ``und`` with score 0, as are all texts if nothing could be
    learned. Rows that repeat an id get a prediction each. Ties go to the first language by name.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.col("lang").cast("string"),
        (fold_of("doc_id", HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    return predict_languages(docs, learn_trees(docs.where("not held_out")))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents`` of a folder."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
