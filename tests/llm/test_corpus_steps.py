"""Benchmark search, source mixing and training order on small made-up documents."""

import os
import random
import time

import numpy as np
import pytest

from tally.llm import training_order
from tally.llm.decontamination import RADIUS, SIMILAR, ItemIndex, _fingerprints, _votes, benchmark_passages, without_benchmark
from tally.llm.mixing import mix_sources, repeat_sources
from tally.llm.training_order import read_training_order, slots, vocabulary, write_training_order
from tally.llm.words import PUNCTUATION, chain, text_hashes

DOCS = "doc_id bigint, text string, source string"


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_exact_and_edited_benchmark_passages(spark):
    items = [(1, words("q", 30)), (2, words("r", 50)), (3, "tiny item"), (4, None), (5, " ")]
    edited = words("r", 50).replace("r25 ", "other ")
    rows = [(1, words("a", 99) + " " + words("Q", 30).replace(" ", ", ") + "! " + words("b", 9)), (2, edited), (3, words("q", 15))]
    rows += [(4, None), (5, ""), (6, "a tiny item here"), (7, words("x", 20_000) + " " + words("q", 30)), (8, words("q", 3))]
    docs = spark.createDataFrame([(*r, "s") for r in rows], DOCS).selectExpr("*", "1 as item_id")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(docs, bench).collect()}
    assert set(found) == {(1, 1), (2, 2), (6, 3), (7, 1)}
    assert (found[1, 1].similarity, found[1, 1].first_word, found[1, 1].n_words) == (1.0, 99, 30)
    assert 0.8 <= found[2, 2].similarity < 1
    assert sorted(r.doc_id for r in without_benchmark(docs, bench).collect()) == [3, 4, 5, 8]
    assert without_benchmark(docs, bench.limit(0)).count() == len(rows)


@pytest.mark.parametrize("n", [40, 60, 100])
def test_cut_and_edited_items_are_near_by_simhash(n):
    index = ItemIndex(list(range(300)), [words(f"i{i}x", n) for i in range(300)])
    similar = found = 0
    for i in range(300):
        own, _ = text_hashes([words(f"i{i}x", n)], PUNCTUATION)
        other, _ = text_hashes([words(f"o{i}x", n)], PUNCTUATION)
        most = int((n - 4) * (1 - SIMILAR))
        cut = np.concatenate((own[: n - most], other[:most]))
        edited = own.copy()
        edited[:: n // (most // 5 + 1) + 1][: most // 5] = other[: most // 5]
        for window in (cut, edited):
            if index.similarity(i, window) >= SIMILAR:
                prints = _fingerprints(_votes(window).sum(0)[None])
                similar += 1
                found += i in index.near(n, prints) and np.bitwise_count(prints ^ index.prints[i]).sum() <= RADIUS
    assert similar >= 300 and found >= 0.99 * similar


def best_windows(index, text):
    """Every item's most similar window of a text, by comparing all of them."""
    words, _ = text_hashes([text], PUNCTUATION)
    found = {}
    for item, length in enumerate(index.length.tolist()):
        size = min(length, len(words))
        best = max((index.similarity(item, words[s : s + size]), -s) for s in range(len(words) - size + 1))
        if best[0] >= SIMILAR:
            found[index.ids[item]] = (round(best[0], 9), -best[1])
    return found


def test_search_finds_all_windows_that_a_full_comparison_finds(spark):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    task = "choose the right answer to this question".split()  # made up; all items share it
    items = [(i, " ".join(task + prose(rng.randrange(3, 50)))) for i in range(40)] + [(90, "a b a b a b a b a b a b"), (91, "two words")]
    rows = []
    for i in range(160):
        own = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = "new"
        rows.append((i, " ".join(prose(rng.randrange(40)) + own[rng.randrange(4) :] + task * rng.randrange(3) + prose(9))))
    rows += [(200, "a b " * 30), (201, "b a b a b"), (202, items[0][1]), (202, items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id, round(r.similarity, 9), r.first_word) for r in benchmark_passages(docs, bench).collect())
    index = ItemIndex(*map(list, zip(*items)))
    expected = sorted((i, item, *best) for i, text in rows for item, best in best_windows(index, text).items())
    assert found == expected and len(expected) > 50


def test_a_phrase_that_many_items_share_costs_little():
    task = [f"t{i}" for i in range(6)]
    index = ItemIndex(list(range(500)), [" ".join(task + [f"i{i}x{k}" for k in range(40)]) for i in range(500)])
    words, _ = text_hashes([" ".join((task + [f"a{k}" for k in range(20)]) * 200)], PUNCTUATION)
    runs = chain(words, 5)
    at = np.flatnonzero(np.isin(runs, index.shingles))
    start = time.process_time()
    assert len(at) == 400 and list(index.search(words, at, np.searchsorted(index.shingles, runs[at]))) == []
    assert time.process_time() - start < 1


def test_mixing_reads_all_and_repeats_small_sources(spark):
    rows = [(i, words("w", 10), "large") for i in range(4000)] + [(i, words("w", 10), "small") for i in range(4000, 4500)]
    rows += [(9000, None, None), (9001, "", ""), (9002, words("w", 10), None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "3 as weight", "4 as pass")
    found = mix_sources(docs, most_repeats=2.0).toPandas()
    assert set(found.doc_id) == {r[0] for r in rows}
    times = found.groupby("doc_id").size()
    assert (times[times.index < 4000] == 1).all() and times.max() <= 2
    assert found.place.between(0, 1).all()
    # Two sources have an entropy of at most log(2) = 0.693.
    repeated = repeat_sources(docs.where("doc_id < 9000"), entropy=0.69)
    assert repeated.columns == docs.columns
    sizes = {r.source: r["count"] for r in repeated.groupBy("source").count().collect()}
    assert abs(sizes["small"] / sizes["large"] - 1) < 0.2
    assert mix_sources(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_slots_are_a_permutation(n):
    assert sorted(slots(np.arange(n), n, key=3).tolist()) == list(range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_training_order_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD", 8)
    odd = ["", None, " ", "two  spaces", "x   y\n\n z", "it's  so", "é ü 漢字", "line\nbreak \n", "\0 zero", words("long", 5000)]
    rows = [(i, t, "s") for i, t in enumerate(odd + [words("w", i) for i in range(50)])]
    docs = spark.createDataFrame(rows, DOCS).repartition(3, "doc_id")
    docs.write.parquet(f"{scratch}/docs")
    ranks = vocabulary()
    where = write_training_order(spark.read.parquet(f"{scratch}/docs"), f"{scratch}/out", ranks, length=64).collect()
    sequences = {r.slot: r.ids for r in read_training_order(spark, f"{scratch}/out", 64).collect()}
    assert sorted(sequences) == sorted(r.slot for r in where) == list(range(len(where)))
    tokenizer = training_order.Tokenizer(ranks)
    got = sorted(i for ids in sequences.values() for i in ids if i != tokenizer.end)
    assert got == sorted(i for _, t, _ in rows for i in tokenizer.ids((t or "").encode()).tolist())
    short = next(r for r in where if r.doc_ids == [9])  # wholly within the long text
    assert tokenizer.encoding.decode(sequences[short.slot]) in odd[9]
    assert write_training_order(docs.limit(0), f"{scratch}/none", ranks).collect() == []
