"""Near copies against a comparison of every pair of texts."""

import random
import re

import pytest

from tally.llm.near_copies import _apart, near_copies, one_of_each


def brute_force(texts):
    """{doc_id: (set size, smallest doc_id reachable)}."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_families_passages_and_odd_texts(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    # Made-up texts: a large family around one text, small ones, and a passage in unrelated texts.
    base, passage = prose(150), prose(50)
    texts = [edited(base, rng.randrange(7), rng) for _ in range(90)]
    for _ in range(15):
        own = prose(rng.randrange(5, 200))
        texts += [edited(own, rng.randrange(4), rng) for _ in range(rng.randrange(1, 6))]
    texts += [" ".join(prose(n) + passage) for n in range(0, 120, 4)]
    texts += [None, "", "  \n", "a b", "A  B", "a b c", "one two three four five", texts[0], texts[0].upper(), "é ü"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    expected = brute_force(rows)
    assert found == expected
    kept = {r.doc_id for r in one_of_each(docs.selectExpr("*", "1 as node", "2 as n")).collect()}
    assert kept == {g for _, g in expected.values()}


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_copies(none).collect() == []
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (2, "a b c d e f")]
    found = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 1, None), (1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_a_linked_family_is_compared_with_other_components_only(spark):
    # 60 documents share 20 shingles; 57 of them are linked already, two are another component, one is alone.
    component = {i: 0 if i < 57 else 57 for i in range(59)}
    dense = spark.createDataFrame([(i, 20, 20) for i in range(60)], "node bigint, n bigint, held bigint")
    common = spark.createDataFrame([(s, i, 60) for s in range(20) for i in range(60)], "shingle bigint, node bigint, shared_by int")
    groups = spark.createDataFrame(list(component.items()), "node bigint, component bigint")
    found = {tuple(sorted(r)) for r in _apart(dense, common, groups).collect()}
    of = lambda i: component.get(i, i)
    assert found == {(a, b) for a in range(60) for b in range(a + 1, 60) if of(a) != of(b)}
    assert _apart(dense, common, spark.createDataFrame([(i, 0) for i in range(60)], groups.schema)).collect() == []
