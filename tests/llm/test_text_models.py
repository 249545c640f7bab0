"""Language identification, language model and toxicity on small made-up texts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from tally.llm import language_model
from tally.llm.language_id import identify_languages
from tally.llm.language_model import language_model_scores
from tally.llm.toxicity import learn_toxicity, score_toxicity, without_toxic

ALPHABETS = {"aa": "abcde", "bb": "defgh"}


def texts(rng, lang, n=40):
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=rng.randrange(2, 7))) for _ in range(n))


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, texts(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "", None), (202, "123 !?", "bb"), (203, texts(rng, "bb", 30_000), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 as score", "2 as held_out")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.5 for i, _, lang in rows[:120])
    assert [(found[i].lang_pred, found[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert found[203].lang_pred == "bb"
    assert all(r.held_out == (fold(i, 4) == 2) for i, r in found.items())
    unlabelled = identify_languages(docs.selectExpr("doc_id", "text", "null as lang")).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
    assert identify_languages(docs.limit(0)).collect() == []


def test_languages_learned_from_one_text_each_and_from_copies(spark):
    english, russian = "The cat sat by the door and slept", "Кошка сидела у двери и спала"
    ids = [i for i in range(10) if fold(i, 4) != 2]
    few = spark.createDataFrame([(ids[0], english, "en"), (ids[1], russian, "ru")], "doc_id bigint, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(few).collect()} == {ids[0]: "en", ids[1]: "ru"}
    copies = spark.range(12_000).selectExpr(
        "id as doc_id", f"if(id % 4 = 0, '{english}', 'We went home when it was dark') as text", "'en' as lang"
    )
    other = few.where("lang = 'ru'").selectExpr("20000 + doc_id as doc_id", "text", "lang")
    more = spark.range(8).selectExpr("30000 + id as doc_id", f"'{russian}' as text", "'ru' as lang")
    found = identify_languages(copies.union(other).union(more)).groupBy("lang_pred").count().collect()
    assert {r.lang_pred: r["count"] for r in found} == {"en": 12_000, "ru": 9}


def test_base_scores_are_exact_and_pairs_help(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)  # so that most words take the way through the buckets
    rng = random.Random(2)
    phrase = texts(rng, "aa", 30)
    rows = [(i, f"{texts(rng, 'bb', 20)} {phrase}" if i % 2 else texts(rng, "aa")) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "Only Here"), (1, "a repeated id")]
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]) for i, t in rows]
    count = Counter(w for i, own in words if fold(i, 10) for w in own)
    n, v = sum(count.values()), len(count)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = language_model_scores(docs).collect()
    key = lambda r: (r[0], r[1], r[2], round(r[3], 6))
    expected = [(i, len(own), sum(count[w] > 0 for w in own), sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)) for i, own in words]
    assert sorted(key((r.doc_id, r.n_tokens, r.n_known, r.base_score)) for r in found) == sorted(map(key, expected))
    assert {r.train_tokens for r in found} == {n}
    held_out = [r for r in found if r.held_out and r.doc_id < 80 and r.doc_id % 2]
    assert held_out and all(r.score > r.base_score for r in held_out)
    assert language_model_scores(docs.limit(0)).collect() == []


@pytest.mark.parametrize("filter_bytes", [language_model.FILTER_BYTES, 500])
def test_scores_use_all_counted_words_and_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "FILTER_BYTES", filter_bytes)
    rng = random.Random(6)
    rows = [(i, texts(rng, "aa", 60)) for i in range(60)]
    words = {i: [None, *t.split(), None] for i, t in rows}
    count = Counter(w for i, own in words.items() if fold(i, 10) for w in own[1:])
    pairs = Counter(p for i, own in words.items() if fold(i, 10) for p in zip(own, own[1:]))
    below = sum(count.values()) + 0.1 * (len(count) + 1)
    chance = lambda a, b: 0.1 * min(1, pairs[a, b] / max(count[a], 1)) + 0.9 * (count[b] + 0.1) / below
    found = language_model_scores(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 60
    off = [r.score - sum(math.log10(chance(*p)) for p in zip(words[r.doc_id], words[r.doc_id][1:])) for r in found]
    assert sum(map(abs, off)) / 60 < 0.05 * 61  # levels are rounded counts, and the filter has chance hits


def test_toxicity_learns_words_and_reads_clauses(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, texts(rng, "aa") + (f" you zzq{rng.choice('xyz')}rr you idiot" if toxic else "")))
        labels.append((i, int(toxic)))
    rows += [(500, None), (501, ""), (502, texts(rng, "aa") + " you zzqxww you zzqyww"), (503, "You are a stupid idiot.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "9 as score", "7 as toxic")
    model = learn_toxicity(docs, spark.createDataFrame(labels + [(None, 1), (900, None)], "doc_id bigint, toxic int"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == toxic for i, toxic in labels)
    assert [found[i].predicted for i in (500, 501, 502, 503)] == [0, 0, 1, 1]
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 302
    untaught = learn_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    plain = docs.where("doc_id = 503").selectExpr("doc_id", "text").union(spark.createDataFrame([(1, "He said it was not stupid.")]))
    assert {r.doc_id: r.predicted for r in score_toxicity(plain, untaught).collect()} == {503: 1, 1: 0}


def test_counts_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda *_: pytest.fail("the counts were broadcast"))
    rows = spark.range(300).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 300), i -> hash(id, i))) as text")
    collect = type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: pytest.fail("collected") if "binary" in dict(df.dtypes).values() else collect(df))
    assert language_model_scores(rows).count() == 300
