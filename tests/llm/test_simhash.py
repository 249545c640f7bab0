"""SimHash groups against a comparison of every pair of made-up texts and fingerprints."""

import random
import re

import numpy as np
import xxhash

from tally.llm import simhash
from tally.llm.simhash import near_copies, near_fingerprints

SCHEMA = "doc_id bigint, text string"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints):
    """{id: smallest id reachable over at most three differing bits}."""
    group = {i: i for i in prints}
    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_texts_and_odd_rows(spark):
    rng = random.Random(2)
    prose = lambda n: [f"W{rng.randrange(900)}" for _ in range(n)]
    texts = [None, "", " \n", "a", "A", "a b", "a  b\n", "a b c", "é Ü 漢字", "x\ty\x0bz", "\xa0 a"]
    for n in (5, 40, 300, 700):
        base = prose(n)
        for _ in range(12):
            own = list(base)
            own[rng.randrange(n)] = "new"
            texts += [" ".join(own), "\n ".join(own)]
    texts.append(" ".join(prose(60_000)))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).selectExpr("*", "1 as key", "2 as component")
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_copies(docs).collect()}
    groups = lowest_reachable(prints)
    assert found == {i: (p, groups[i]) for i, p in prints.items()}
    assert len({g for _, g in found.values()}) < len({p for p, _ in found.values()})


def test_repeated_rows_and_empty_tables(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (5, "A b c d"), (None, "q"), (7, "")]
    found = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3), (7, 7)]
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_crowded_groups_are_cut_into_more_parts(spark, monkeypatch):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    while len(prints) < 500:  # a family that agrees in most bits, and chains out of it
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    by_id = dict(enumerate(sorted(prints)))
    signed = [(i, int(np.uint64(p).view(np.int64))) for i, p in by_id.items()]
    nodes = spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint").select("fingerprint", "doc_id")
    expected = lowest_reachable(by_id)
    for size in (4096, 20):
        monkeypatch.setattr(simhash, "GROUP", size)
        links = {i: (a, b) for i, (a, b) in enumerate(near_fingerprints(nodes).collect())}
        assert all((by_id[a] ^ by_id[b]).bit_count() <= 12 for a, b in links.values())
        group = {i: i for i in by_id}
        for a, b in links.values():
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
        assert group == expected
