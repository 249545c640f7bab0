"""Importance resampling against plain Python on small made-up texts."""

import hashlib
import math
import random
import re
from zlib import crc32

import pyarrow as pa
import pytest

from tally.llm.resampling import resample, text_features

SCHEMA = "doc_id bigint, text string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(docs, target):
    bucket = lambda f: crc32(f.encode()) % 10_000
    source, wanted = {}, {}
    for texts, counts in ((docs, source), (target, wanted)):
        for _, text in texts:
            for f in features(text):
                counts[bucket(f)] = counts.get(bucket(f), 0) + 1
    S, T = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted.get(b, 0) + 1) * (S + 10_000) / ((source.get(b, 0) + 1) * (T + 10_000))))
    rows = []
    for i, text in docs:
        own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = [(*r, n + 1) for n, r in enumerate(long[: 25 * len(long) // 100])]
    return sorted(ranks + [(*r, None) for r in rows if (*r, None)[:4] not in [x[:4] for x in ranks]], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_draw_equals_plain_python(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(["Alpha", "beta,", "Gamma-3", "Äpfel", "delta's", "漢字", "x y", "zeta\n\n"]) for _ in range(n))
    docs = [(i, prose(rng.randrange(60))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " ,.- "), (903, "\0a\x7fb{c"), (904, prose(30_000)), (905, "İ K ß"), (None, prose(25))]
    target = [(i, prose(20) + " alpha beta") for i in range(9)] + [(99, None)]
    frames = [spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as score", "2 as rank") for rows in (docs, target)]
    found = sorted((tuple(r) for r in resample(*frames).collect()), key=str)
    assert found == brute_force(docs, target)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text)] * 8 + [(2, "short")], SCHEMA)
    found = resample(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 9
    assert resample(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_later_slices_of_a_batch_keep_their_features(kind):
    texts = ["Alpha beta", "gamma", "", "Delta delta epsilon", "zeta eta"] * 3
    buckets, first = text_features(pa.array(texts, kind).slice(6))
    found = [sorted(buckets[a:b].tolist()) for a, b in zip(first, first[1:])]
    assert found == [sorted(crc32(f.encode()) % 10_000 for f in features(text)) for text in texts[6:]]
