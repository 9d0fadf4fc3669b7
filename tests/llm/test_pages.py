"""Web page operators against hand-made pages, addresses and captures."""

import datetime as dt
import html
import re

from pyspark.sql import functions as F

from velocast.llm import queries
from velocast.llm.page_text import extract_pages
from velocast.llm.revisits import resolve_revisits
from velocast.llm.url_rules import judge_urls


def test_article_text_of_stored_pages(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r["page_id"]: r for r in queries.page_texts(spark, base).collect()}
    for r in spark.read.parquet(f"{base}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", r["html"], re.S)[1]
        text = html.unescape(re.sub("</?(p|h1|br)>", " ", article.replace("<b>", "").replace("</b>", "")))
        text = re.sub(r"[\x20\x09-\x0D]+", " ", text).strip()
        assert got[r["page_id"]]["text"] == text and got[r["page_id"]]["n_chars"] == len(text)


def test_template_is_learned_from_pages_of_a_host(spark):
    """Made-up pages without any telling tag: what all share is template."""
    page = "<div><div>Our shop</div><div>Story {0} begins.<div>It\n goes &amp; goes{0}</div></div><div>All rights</div></div>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://o.example/", "plain <b>te</b>xt<br>more<"), (23, "http://o.example/", "<p>" * 5000 + "deep")]
    rows += [(24, "http://o.example/", "<nav>menu</nav><div class='user-comments'>hi</div><form>f</form><p>Body<script>x</script> text<aside>s</aside>")]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert [got[i] for i in range(8)] == [f"Story {i} begins. It goes & goes{i}" for i in range(8)]
    assert [got[i] for i in (20, 21, 22, 23, 24)] == ["", "", "plain text more<", "deep", "Body text"]
    assert extract_pages(pages.limit(0)).count() == 0


def test_menu_items_in_a_row_are_template(spark):
    """Made-up pages with the same list of links and different stories."""
    page = "<div><ul><li>Home<li>News<li>Today {0}</ul></div><div><p>Story {0}<p>goes on {0}</div>"
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(8)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got == {i: f"Today {i} Story {i} goes on {i}" for i in range(8)}


def test_names_of_layouts_keep_their_articles(spark):
    """Made-up pages with class names that mention boilerplate they don't hold, or that hold the story."""
    story = " ".join(["The story of this page goes on for more than a few words."] * 4)
    pages = {
        f'<div class="content no-sidebar"><p>{story}</p></div><div class="sidebar">Ads</div>': story,
        f'<main class="with-sidebar">{story}</main>': story,
        f'<article class="post comments-open">{story}</article><div class="comment-list">{story * 3}</div>': story,
        f'<form><div class="layout-sidebar">{story}</div></form><div class="site-footer">Imprint</div>': story,
        f'<article class="card">A teaser</article><div>{story}</div>': story,
        f"<div><nav><ul><li>Home</ul><div>{story}</div></div>": story,
    }
    rows = [(i, f"http://h{i}.example/", page) for i, page in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(rows))] == list(pages.values())


def test_long_lists_do_not_hide_the_template(spark):
    """Made-up pages of one host: the same boilerplate around many elements, alike or in turns."""
    for n, inner in [(85, "<div>item {0} {1}</div>"), (3000, "<div>item {0} {1}</div>"), (110, "<h5>item {0} {1}</h5><div>text {0} {1}</div>")]:
        rows = []
        for i in range(8):
            items = "".join(inner.format(i, k) for k in range(n + i))
            rows.append((i, "http://h.example/", f"<div><div>Our shop sells things</div><section>{items}</section><div>Open daily</div></div>"))
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
        for r in extract_pages(pages).collect():
            assert "Our shop" not in r["text"] and "Open daily" not in r["text"] and r["text"].count("item") == n + r["page_id"]


def test_deeply_nested_elements_stay_in_their_article(spark):
    """Made-up pages whose article goes on after very many nested elements."""
    rows = []
    for i, depth in enumerate([70, 70, 3000, 3000, 3001, 20_000]):
        nested = "<div>" * depth + f"deep {i}<nav>menu</nav>" + "</div>" * depth
        rows.append((i, "http://h.example/", f"<div><article><p>Begin</p>{nested}<p>End {i}</p></article>outside</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got == {i: f"Begin deep {i} End {i}" for i in range(len(rows))}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.net", "/en/x", "block"), ("b.c", "/", "allow"), ("b.c", "/", "block")]
    expect = {
        "http://A.Example.NET/en/y?q=/en/x": ("a.example.net", "/en/y", "example.net/en/", "allow"),
        "http://example.net/en/xy#": ("example.net", "/en/xy", "example.net/en/x", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.b.c/" + "d/" * 3000: ("a.b.c", "/" + "d/" * 3000, "b.c/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(expect)), "page_id long, url string").withColumn("verdict", F.lit(1))
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    got = judge_urls(pages.union(pages), table).collect()
    assert len(got) == 2 * len(expect)
    assert {tuple(r)[1:] for r in got if r["page_id"] == 0} == {expect["http://A.Example.NET/en/y?q=/en/x"]}
    assert {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(expect.values()))
    assert {r["verdict"] for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1, hour)

    rows = [
        (1, "http://www.a.example:80/x/", at(1), "response", 200, {"ETag": "1", "Server": "s", "Date": "old"}, "one"),
        (2, "https://A.example/x#f", at(2), "revisit", 304, {"etag": 'W/1', "date": "new", "Server": "t"}, None),
        (3, "http://a.example/x", at(3), "response", 500, {}, "error"),
        (4, "http://a.example/x", at(4), "response", 200, {"ETag": "2"}, "two"),
        (5, "http://a.example/x", at(4), "revisit", 304, {"ETag": "2"}, None),
        (6, "http://a.example/x", at(5), "revisit", 304, {"ETag": "1"}, None),
        (7, "http://a.example/x", at(0), "revisit", 304, None, None),
        (8, None, None, "revisit", None, {}, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema).withColumn("address", F.lit("x")).repartition(4)
    got = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert {i: (r["response_id"], r["outcome"], r["body"]) for i, r in got.items()} == {
        2: (1, "resolved", "one"), 5: (4, "resolved", "two"), 6: (4, "changed", None), 7: (None, "missing", None), 8: (None, "missing", None),
    }
    assert got[2]["headers"] == {"etag": "W/1", "date": "new", "Server": "s"}
    assert resolve_revisits(captures.limit(0)).count() == 0
