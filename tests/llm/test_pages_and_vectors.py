"""Page texts, archives and nearest vectors against direct computation; pages are made up."""

import base64
import hashlib
import random

import numpy as np

from tally.llm import nearest as vectors_near
from tally.llm.archive import archive_pages, merge_runs
from tally.llm.nearest import nearest
from tally.llm.page_text import page_texts, parse_page

PAGES = "page_id bigint, url string, html string"


def test_marked_side_parts_and_broken_markup():
    html = (
        "<html><head><title>x</title></head><body><header>Site</header><div class='cookie-notice'>C<p>more</div>"
        "<article class='post with-sidebar'><header><h1>T &amp; U</h1></header><p>a <b>b</b>c<br>d&nbsp; e<p>second"
        "<ul><li>one<li>two</ul><aside>no</aside><form>f</form><section id=comments><p>bad</section></article><footer>f"
    )
    assert parse_page(html).text() == "T & U\n\na bc d e\n\nsecond\n\none\n\ntwo"
    assert parse_page("1 < 2 <p>text</p><!-- cut").text() == "1 < 2\n\ntext"


def test_names_and_values_inside_articles_do_not_delete_text():
    html = (
        "<article><h2 id='search-trees'>Trees</h2><section id='related-work'>Work</section><div class='social-history'>Past</div>"
        "<section id='search'>Search</section><p title='the hidden valley'>Valley</p><p hidden>no</p><p style='display: none'>no</p>"
        "<div class='ad'>no</div></article>"
    )
    assert parse_page(html).text() == "Trees\n\nWork\n\nPast\n\nSearch\n\nValley"
    assert parse_page("<div id='search-trees'>Trees</div><div class='search-box'>no</div>").text() == "Trees"


def test_boxes_and_comments_inside_articles_go():
    html = (
        "<article><p>Let <math><mi>x</mi><annotation>x_1</annotation></math> be 2</p><div class='ad-slot'>no</div>"
        "<div class='share-buttons'>no</div><div class='related-posts'>no</div><div class='newsletter'>no</div>"
        "<div class='comment-list'>no</div><ul><li>one</li><li class='comment'>no</li></ul></article>"
    )
    assert parse_page(html).text() == "Let x be 2\n\none"


def test_an_article_in_a_form_around_the_page_stays():
    inner = "<nav>no</nav>Skip<div><article><p>Story</p><form>no<article>no</article></form></article></div>"
    assert parse_page(f"<body><form id='page'>{inner}<footer>no</footer></form></body>").text() == "Story"
    assert parse_page("<form><div class='sidebar'><article>no</article></div><input>no</form><p>yes").text() == "yes"


def test_a_teaser_in_an_article_does_not_replace_the_story(spark):
    page = "<div><p>Story {0} is told here at some length</p></div><article>Read our {1}</article>"
    assert parse_page(page.format(1, "paper")).text() == "Story 1 is told here at some length\n\nRead our paper"
    long = "paper, which is printed every day and brought to your door"  # most of the text until the template is gone
    rows = [(i, "http://a.example/", page.format(i, long)) for i in range(20)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Story 3 is told here at some length"


def test_recurring_subtrees_of_a_site_are_deleted(spark):
    page = "<div>Our site - all you need</div><div><p>Story {0}</p><p>Told {0} times</p></div><div>Made by us</div>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(20)]
    rows += [(i, "http://b.example/", page.format("same")) for i in range(20, 40)]  # copies aren't a template
    rows += [(50, None, None), (51, "http://a.example/", "")]
    found = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as host")).collect()}
    assert found[3].text == "Story 3\n\nTold 3 times" and found[3].n_chars == len(found[3].text)
    assert found[20].text == "Our site - all you need\n\nStory same\n\nTold same times\n\nMade by us"
    assert found[50].text == found[51].text == ""


def test_archives_round_trip(spark, scratch):
    html = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n", "é" * 9000, "", "<p>a</p>"]
    rows = [(i, f"http://h{i % 2}.example/{i % 3}?q=a b", h) for i, h in enumerate(html)] + [(90, None, "z"), (91, "http://[", "y")]
    found = archive_pages(spark.createDataFrame(rows, PAGES), f"{scratch}/out").collect()
    first = {}
    for i, _, h in rows:
        first.setdefault(h or "", i)
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    expected = [
        (i, len((h or "").encode()), digest(h or ""), *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""])))
        for i, _, h in rows
    ]
    assert sorted(r[:5] for r in found) == expected
    ordered = sorted(found, key=lambda r: (r.part, r.place))
    assert ordered == sorted(found, key=lambda r: (r.url_key, r.captured_at))
    assert archive_pages(spark.createDataFrame([], PAGES), f"{scratch}/none").collect() == []


def test_merge_of_runs():
    rng = random.Random(4)
    for k in range(9):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(8))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_nearest_finds_what_a_full_search_finds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[100:400] = vectors[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as shard")
    found = nearest(table, table.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query in range(0, 900, 20):
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(900), -np.round(score, 9))) if i != query][:20]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and own.score.is_monotonic_decreasing
        hits += len(set(order) & set(own.vec_id))
    assert hits >= 0.9 * 20 * 45
    assert set(found.query_id) == set(range(0, 900, 20)) and found.vec_id.max() < 900
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def test_nearest_over_shards_of_random_vectors_and_very_long_ones(spark, monkeypatch):
    monkeypatch.setattr(vectors_near, "SHARD_VECTORS", 700)
    vectors = np.random.default_rng(1).normal(size=(2000, 48))
    vectors[7] *= 2000
    vectors[9] *= 1e200
    vectors[11] *= 1e-200
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id bigint, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    assert not found.duplicated(["query_id", "vec_id"]).any() and len(found) == 100 * 20
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(own.vec_id))
    assert hits >= 0.9 * 20 * 100
