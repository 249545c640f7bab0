"""Category means of rates as written, against Python fractions; all rates are made up."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tally.plans import videos
from tests.conftest import lines_df


def ranked(spark, rates, k=99):
    lines = [f"id|up|1|{category}|60|9|{rate}" for category, rate in rates]
    rows = videos.top_rated_categories(lines_df(spark, lines), k).rows.orderBy("rank").collect()
    return [(r.category, r.avg_rating) for r in rows]


def test_means_differ_beyond_the_tenth_decimal(spark):
    assert ranked(spark, [("A", "1.0"), ("B", "1.00000000001")], 1) == [("B", "1.0000")]
    assert ranked(spark, [("A", "1"), ("B", "1." + "0" * 400 + "1")], 1) == [("B", "1.0000")]
    assert ranked(spark, [("A", "0.00004999999999999"), ("B", "0.00005")]) == [("B", "0.0001"), ("A", "0.0000")]
    assert ranked(spark, [("A", "4.03125"), ("B", "4.03125")]) == [("A", "4.0313"), ("B", "4.0313")]


def test_infinite_and_huge_rates(spark):
    rates = [("A", "1e999"), ("A", "1"), ("B", "-1e999"), ("C", "1e999"), ("C", "-1e999"), ("D", "1e-999"), ("E", "12e20"), ("F", "-.5e-4")]
    expected = [("A", "Infinity"), ("E", "1200000000000000000000.0000"), ("D", "0.0000"), ("F", "-0.0001"), ("B", "-Infinity"), ("C", "NaN")]
    assert ranked(spark, rates) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_random_numbers_of_any_length(spark, seed):
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rates = []
    for _ in range(600):
        number = rng.choice([digits(1), f"{digits(1)}.{digits(2)}", f"{digits(20)}.{digits(rng.randrange(60))}", f".{digits(17)}", "5."])
        exponent = rng.choice(["", "", "", f"e{rng.randrange(-40, 40)}", "E+05"])
        rates.append((f"c{rng.randrange(40)}", rng.choice(["", "", "+", "-"]) + number + exponent))
    sums = defaultdict(list)
    for category, rate in rates:
        sums[category].append(Fraction(rate.replace("5.e", "5.0e").replace("5.E", "5.0E") + ("0" if rate.endswith(".") else "")))
    means = {c: sum(v) / len(v) for c, v in sums.items()}
    found = ranked(spark, rates)
    assert [c for c, _ in found] == sorted(means, key=lambda c: (-means[c], c))
    assert all(abs(Fraction(text) - means[c]) <= Fraction(1, 20_000) for c, text in found)
