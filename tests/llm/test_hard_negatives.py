"""Hard negatives against a comparison of every pair of vectors; all vectors are made up."""

import math

import numpy as np
import pytest

from tally.llm import hard_negatives as module
from tally.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, anchors):
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    found = set()
    for a, vector, label in rows:
        if a not in anchors:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, v, _ in rows}
        order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p, _, _ in [r for r in order if r[2] == label and r[0] != a][:5]:
            near = [n for n, _, other in order if other != label and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            found |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:5])}
    return found


@pytest.mark.parametrize("largest", [1, 300, 10**6, 10**12])
def test_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (np.floor(rng.uniform(-largest, largest, size=(n, 9))) for n in (7, 45))
    expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert inner_products(a, b).tolist() == expected
    assert inner_products(a[:, :0], b[:, :0]).tolist() == [[0] * 45] * 7


@pytest.mark.parametrize("scale", [1, 10**5])
def test_all_blocks_give_the_hardest_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(module, "BLOCK_VALUES", 1000)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 8)) + 1, 1) * scale
    vectors[50:120] = vectors[50]  # equal vectors tie
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (510, [1.0] * 8, None), (520, [float("nan")] * 8, 1), (530, [None] * 8, 1), (540, [float("inf")] * 8, 2)]
    odd += [(None, [1.0] * 8, 1), (550, [9.0, 9.0], 1), (560, [], 1), (570, [1e307] * 8, 1), rows[20]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as block", "2 as score")
    found = {tuple(r) for r in hard_negatives(table, table.where("vec_id % 10 = 0")).collect()}
    expected = brute_force(rows, set(range(0, 400, 10)))
    assert found == expected and len(expected) > 300


def test_few_rows(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, table.limit(1)).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(table.limit(0), table).collect() == []
    assert hard_negatives(table.where("label = 1"), table).collect() == []
