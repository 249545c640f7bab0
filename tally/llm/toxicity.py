"""Toxicity scores from a weighted finite-state grammar of insults, threats and their context.

Words become symbols: insults, threats, people they may be aimed at, negations and verbs of
reported speech. Five small weighted transducers read the symbols of a clause, one for each kind;
``compose`` joins them into one. An insult or threat adds its weight, multiplied by what the others
say at that point: more when a person is named, less after a negation or in reported speech.

The word lists are a start. Further insults, as whole words or as stems, are learned from
labelled texts, which also fit the step from a text's clause weights to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import fold_of, small_batches
from tally.llm.words import PUNCTUATION, TextSlice, text_hashes, text_slices

INSULT, THREAT, TARGET, NEGATION, REPORT, FAR = range(6)
WORDS = {
    INSULT: "idiot idiots idiotic moron morons moronic stupid dumb scum trash garbage loser losers pathetic worthless "
    "disgusting clown clowns imbecile cretin scumbag vermin pig pigs bastard bastards bitch asshole fuck fucking "
    "dummkopf trottel arschloch abschaum connard imbécile crétin salope estúpido imbécil gilipollas pendejo",
    THREAT: "kill murder stab shoot strangle beat hurt destroy burn hang töten umbringen tuer matar",
    TARGET: "you your youre u he she him her they them these those people du dich ihr toi vous tú usted ustedes",
    NEGATION: "not never isn't aren't wasn't don't nobody without nicht kein keine niemals jamais aucun nunca",
    REPORT: "said says called wrote quoted claimed reported alleged sagte schrieb écrit dijo escribió",
}
NEAR = 4  # words within which a negation or a target counts
SAMPLE_LABELS = 20_000  # labelled texts that are learned from, about
STEMS = (4, 5, 6)  # bytes
LEARNED = 2_000  # learned words and stems at most
LEAST_TEXTS, LEAST_SHARE = 5, 0.97  # toxic texts that a learned stem is in, and their share of its texts
HELD_OUT_FOLDS = 5


@dataclass(frozen=True)
class Transducer:
    """``move[state, symbol]`` is the next state, ``weight[state, symbol]`` multiplies what is read."""

    move: np.ndarray
    weight: np.ndarray


def _transducer(states: int, moves: dict, weights: dict) -> Transducer:
    move = np.repeat(np.arange(states)[:, None], 6, 1)
    weight = np.ones((states, 6))
    for at, to in moves.items():
        move[at] = to
    for at, by in weights.items():
        weight[at] = by
    return Transducer(move, weight)


#: A second insult in a clause weighs more than the first; a threat without a target hardly counts.
INSULTS = _transducer(2, {(0, INSULT): 1}, {(1, INSULT): 1.5})
THREATS = _transducer(2, {(0, INSULT): 1}, {(0, THREAT): 0.3})
TARGETS = _transducer(2, {(0, TARGET): 1, (1, FAR): 0}, {(1, INSULT): 1.5, (1, THREAT): 3.0})
NEGATIONS = _transducer(2, {(0, NEGATION): 1, (1, FAR): 0, (1, INSULT): 0, (1, THREAT): 0}, {(1, INSULT): 0.3, (1, THREAT): 0.1})
REPORTS = _transducer(2, {(0, REPORT): 1}, {(1, INSULT): 0.5, (1, THREAT): 0.5})


def compose(*machines: Transducer) -> Transducer:
    """One transducer that runs all ``machines`` side by side and multiplies their weights."""
    states = list(product(*(range(len(m.move)) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    move = np.array([[number[tuple(m.move[x, k] for m, x in zip(machines, s))] for k in range(6)] for s in states])
    weight = np.array([[np.prod([m.weight[x, k] for m, x in zip(machines, s)]) for k in range(6)] for s in states])
    return Transducer(move, weight)


GRAMMAR = compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)
_MOVE, _WEIGHT = GRAMMAR.move.tolist(), GRAMMAR.weight.tolist()

_WORD_ENDS = PUNCTUATION.copy()
_WORD_ENDS[ord("'")] = False
_CLAUSE_ENDS = np.zeros(256, bool)
_CLAUSE_ENDS[[ord(c) for c in ".!?;:\n"]] = True


def _stem_hashes(part: TextSlice, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, hashes) for whole words and for each stem length; a stem differs from a word of its letters."""
    yield np.arange(len(start)), part.hashes(start, stop)
    for n in STEMS:
        long = np.flatnonzero(stop - start > n)
        yield long, part.hashes(start[long], start[long] + n) ^ np.uint64(n)


class Lexicon:
    """Symbols of word and stem hashes."""

    def __init__(self, learned: np.ndarray):
        known = {int(h): kind for kind, words in reversed(WORDS.items()) for h in text_hashes([words], _WORD_ENDS)[0]}
        known = {int(h): INSULT for h in learned} | known
        self.keys = np.array(sorted(known), np.uint64)
        self.kinds = np.array([known[int(k)] for k in self.keys], np.int64)

    def symbols(self, part: TextSlice, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The symbol of each word, -1 for none."""
        found = np.full(len(start), -1)
        for words, hashes in reversed(list(_stem_hashes(part, start, stop))):
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[at] == hashes
            found[words[hit]] = self.kinds[at[hit]]
        return found


def clause_features(part: TextSlice, lexicon: Lexicon) -> np.ndarray:
    """Per text: the logarithm of its clause weights' sum, its heaviest clause, and weight per clause word."""
    start, stop = part.spans(_WORD_ENDS)
    symbols = lexicon.symbols(part, start, stop)
    breaks = np.cumsum(_CLAUSE_ENDS[part.data])
    text = np.searchsorted(part.offsets, start, "right") - 1
    clause = (breaks[start] if len(start) else start) + text  # texts end clauses too
    hot = np.unique(clause[(symbols == INSULT) | (symbols == THREAT)])
    at = np.flatnonzero((symbols >= 0) & np.isin(clause, hot))

    total, most = np.zeros((2, len(part.offsets) - 1))
    state, weight, last, before = 0, 0.0, -1, 0
    for i, symbol, own, doc in zip(at.tolist(), symbols[at].tolist(), clause[at].tolist(), text[at].tolist()):
        if own != last:
            state, weight, last = 0, 0.0, own
        elif i - before > NEAR:
            state = _MOVE[state][FAR]
        if symbol <= THREAT:
            by = _WEIGHT[state][symbol]
            total[doc] += by
            weight += by
            most[doc] = max(most[doc], weight)
        state, before = _MOVE[state][symbol], i
    words = np.bincount(text, minlength=len(total))
    return np.column_stack((np.log1p(total), most, np.sqrt(total / np.maximum(words, 1))))


def learn_insults(labelled: DataFrame) -> np.ndarray:
    """Hashes of words and stems found almost only in toxic texts, in at least LEAST_TEXTS of them.

    ``labelled`` holds text and toxic. A word whose stem is learned isn't learned itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            start, stop = part.spans(_WORD_ENDS)
            text = np.searchsorted(part.offsets, start, "right") - 1
            toxic = part.rows.column("toxic").to_numpy() == 1
            for length, (words, hashes) in zip((0, *STEMS), _stem_hashes(part, start, stop)):
                parent = part.hashes(start[words], start[words] + STEMS[0]) ^ np.uint64(STEMS[0]) if length > STEMS[0] else hashes
                if length == 0:
                    long = stop - start > STEMS[0]
                    parent = hashes.copy()
                    parent[long] = part.hashes(start[long], start[long] + STEMS[0]) ^ np.uint64(STEMS[0])
                order = np.lexsort((text[words], hashes))
                h, t, p = hashes[order], text[words][order], parent[order]
                new = np.concatenate((np.ones(min(1, len(h)), bool), (h[1:] != h[:-1]) | (t[1:] != t[:-1])))
                h, t, p = h[new], t[new], p[new]
                keys, first, where = np.unique(h, return_index=True, return_inverse=True)
                bad = np.bincount(where, toxic[t], len(keys)).astype(np.int64)
                n = np.bincount(where, minlength=len(keys)).astype(np.int64)
                yield pa.record_batch({"stem": keys.view(np.int64), "parent": p[first].view(np.int64), "bad": bad, "n": n})

    sums = labelled.select("text", "toxic").mapInArrow(count, "stem bigint, parent bigint, bad bigint, n bigint")
    sums = sums.groupBy("stem").agg(F.min("parent").alias("parent"), F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    sure = sums.where((F.col("bad") >= LEAST_TEXTS) & (F.col("bad") >= LEAST_SHARE * F.col("n")))
    rows = sure.orderBy(F.desc("bad"), "stem").limit(LEARNED).collect()
    stems = {r.stem for r in rows}
    return np.array([r.stem for r in rows if r.parent == r.stem or r.parent not in stems], np.int64).view(np.uint64)


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, part: TextSlice) -> np.ndarray:
        x = clause_features(part, self.lexicon)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


#: Without labelled texts: one insult aimed at a person is enough.
UNFITTED = np.array([3.0, 1.0, 0.0, -3.0])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from about SAMPLE_LABELS of the ``labels`` outside the held-out fold.

    Labels of documents that ``docs`` lacks, and null ones, teach nothing. With labels of one
    kind only, the word lists and a fixed step to probabilities are used.
    """
    small_batches(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    labels = labels.where("doc_id is not null and toxic in (0, 1)").where(fold_of("doc_id", HELD_OUT_FOLDS) != 0)
    n = labels.count()
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE_LABELS / max(n, 1)))
    sample = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    lexicon = Lexicon(learn_insults(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            columns = [*clause_features(part, lexicon).T, part.rows.column("toxic")]
            yield pa.record_batch(columns, ["total", "most", "dense", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(features, "total double, most double, dense double, toxic int")
    table = np.array(rows.collect(), float).reshape(-1, 4)
    toxic = table[:, 3]
    return ToxicityModel(lexicon, _fit(table[:, :3], toxic) if 0 < toxic.sum() < len(toxic) else UNFITTED)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``.

    The score is the probability from 0 to 1 that the whole text is toxic, and ``predicted`` is
    1 from 0.5 on. Null and empty texts get the score of a text without any insult. Rows that
    repeat an id are scored each for itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = model.scores(part)
            rows = {"doc_id": part.rows.column("doc_id"), "held_out": part.rows.column("held_out")}
            yield pa.record_batch(rows | {"score": score, "predicted": (score >= 0.5).astype(np.int32)})

    held_out = (fold_of("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("bigint"), held_out, F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic; all columns stay."""
    small_batches(docs.sparkSession)
    types = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.rows.filter(pa.array(model.scores(part) < 0.5))

    return docs.mapInArrow(run, types)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents`` of a folder, learned from its ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs, learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
