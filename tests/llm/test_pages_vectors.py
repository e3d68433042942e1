"""URL decisions, main text and nearest vectors, over small made-up rows."""

import math
import random
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.llm import html_text, url_filter, vector_search

PAGE = """<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>
<article><h1>Head &amp; line</h1><p>A first story with  some words of text.<br>More.<p>Second part of the story, also with text.</article><footer>Legal</footer></body></html>"""


def test_decisions_follow_redirects_but_not_over_an_allow(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://a.example.net/x", None), (2, "http://a.example.net/en/x", ""), (3, "https://mirror.io/1", link("http://a.example.net/x")),
        (4, "https://other.io/1#top", link("https://mirror.io/1")), (5, "https://free.io/", link("http://b.example.net/y")), (6, "http://b.example.org/fr/y", link("http://b.example.net/y")),
        (7, None, None), (8, "no address", None), (9, "http://NET/", None), (10, "http://net", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(table, url_filter.page_links(table), url_filter.RULES).collect()}
    assert got == {
        1: ("net/", "block"), 2: ("example.net/en/", "allow"), 3: (None, "block"), 4: (None, "block"), 5: (None, "allow"), 6: ("org/fr/", "allow"),
        7: (None, "allow"), 8: (None, "allow"), 9: ("net/", "block"), 10: (None, "allow"),
    }
    assert url_filter.judge_urls(table.limit(0), url_filter.page_links(table.limit(0)), url_filter.RULES).count() == 0


def test_links_are_resolved_against_their_page(spark):
    tags = ["page2.html", "../de/x", "?id=3", "/r/./s/..", "../../../top", "//b.io/y", "http://c.io/z", "#part", "mailto:a@b.io"]
    html = "".join(f'<link rel="canonical" href="{t}">' for t in tags) + '<meta http-equiv="refresh" content="0; url=next"><meta http-equiv="refresh" content="5; url=./later">'
    table = spark.createDataFrame([(1, "https://a.io/en/x/page1.html?q=1", html), (2, "http://a.io", '<link rel="canonical" href="home">')], "page_id long, url string, html string")
    got = sorted(r["target"] for r in url_filter.page_links(table).collect())
    assert got == sorted([
        "https://a.io/en/x/page2.html", "https://a.io/en/de/x", "https://a.io/en/x/page1.html?id=3", "https://a.io/r/", "https://a.io/top", "https://b.io/y", "http://c.io/z",
        "https://a.io/en/x/next", "https://a.io/en/x/later", "http://a.io/home",
    ])


def test_main_text_without_the_parts_around_it(spark):
    model = html_text.train([PAGE.replace("story", w) for w in ("report", "tale", "essay", "piece", "letter", "note") for _ in range(5)])
    main = "Head & line\n\nA first story with some words of text. More.\n\nSecond part of the story, also with text."
    assert html_text.extract(model, [PAGE, ""]) == [main, ""]
    rows = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    got = sorted(map(tuple, html_text.extract_main_text(rows, model).select("page_id", "text", "n_chars").collect()))
    assert got == [(1, main, len(main)), (1, main, len(main)), (2, "", 0)]


def test_nearest_vectors(spark):
    random.seed(2)
    rows = [(i, [random.gauss(0, 1) * (1 + i % 3) for _ in range(24)]) for i in range(1500)]
    rows += [(i, rows[20][1]) for i in range(1501, 1520)]  # copies tie
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [math.nan] * 24), (2003, [1.0, None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table = table.withColumn("score", F.lit(1))
    exact = {r["vec_id"]: [float(x) for x in r["embedding"]] for r in table.filter("vec_id < 2000").collect()}
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        score = {i: sum(a * b for a, b in zip(v, exact[query], strict=True)) for i, v in exact.items() if i != query}
        hits += len(set(found) & set(sorted(score, key=lambda i: (-score[i], i))[:10]))
    assert hits >= 0.9 * 10 * len(got)
    assert got[20] == list(range(1501, 1511))
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest(table.filter("vec_id < 3"), F.lit(True)).count() == 6


BLOCKS = ["<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]


def test_articles_keep_all_kinds_of_blocks(sf01):
    """Trained on stored pages, whose articles hold headlines and paragraphs only. The articles asked about are made up."""
    stored = [r["html"] for r in pq.read_table(f"{sf01}/pages.parquet", columns=["html"]).to_pylist() if r["html"]]
    model = html_text.train(stored[:150])
    random.seed(1)
    told = "the committee met on Tuesday to discuss schools and roads in every part of town".split()
    for container in ('<article>', '<div class="content">', "<main>", '<section class="post">', '<div id="story">'):
        sentences = []

        def fill(part):
            while "{}" in part:
                sentences.append(" ".join(random.choices(told, k=random.randint(4, 30))))
                part = part.replace("{}", sentences[-1], 1)
            return part

        body = fill("<h1>{}</h1><p>{}</p>" + "<p>{}</p>".join(BLOCKS))
        page = f'<nav><a href="/">Home</a></nav>{container}{body}</{container[1:-1].split(" ")[0]}><div class="comments"><p>First comment</p></div><footer>Legal</footer>'
        assert html_text.extract(model, [page]) == ["\n\n".join(sentences)]


def test_broken_pages_take_no_longer_than_others():
    start = time.process_time()
    for broken in ("<a ", "<b>", "<h1>", "<!", "<script ", '<a ="', "<b>x</i>"):
        html_text.parse(broken * 20_000)
    assert time.process_time() - start < 20  # seconds; a second scan of the rest for each tag takes minutes


def test_vectors_of_each_length_are_searched_apart(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(i, [float(i)]) for i in range(5, 9)] + [(7, [50.0])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(1, 8), k=2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 5.0), (1, 2, 3, 4.0), (8, 1, 7, 400.0), (8, 2, 6, 48.0)]
