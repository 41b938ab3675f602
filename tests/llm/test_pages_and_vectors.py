"""Page text, the web archive and vector search."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylayers.llm.html_blocks import PageOutline
from paylayers.llm.page_text import main_text
from paylayers.llm.vantage_point import nearest_neighbours
from paylayers.llm.warc import read_catalogue, read_records, write_archive

# Made-up pages of one host: the line below the title is the same on all of them.
PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header>Site</header><ul class="menu"><li>Home</ul>
<div id="content"><h1>Title {0}</h1><div class="strap">Great stories since 1999</div><p>First &amp; <b>bold</b><br>line {0}
<p>Second&nbsp;{0}</div><div class="comments"><p>I disagree {0}</div><form>Name</form><script>x = "<p>{0}</p>"</script>"""


def test_template_and_markup_are_left_out(spark):
    pages = [(i, f"http://h.example/{i}", PAGE.format(i)) for i in range(4)]
    pages += [(10, None, None), (11, "no url", "plain text"), (12, "http://h.example/x", ""), (13, "http://o.example", "<p>a<div>b")]
    pages.append(pages[0])
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 9
    assert texts[2] == "Title 2\n\nFirst & bold line 2\n\nSecond 2"
    assert (texts[10], texts[11], texts[12], texts[13]) == ("", "plain text", "", "a\n\nb")
    assert all(r.n_chars == len(r.text) for r in found)


def test_main_text_beside_teasers_is_kept(spark):
    # Made-up pages: the teasers are article elements, the main text isn't.
    page = "<div class=brand>Daily</div><div class=story><p>Long story number {0}, told in full</div><article>Teaser {0}</article>"
    pages = [(i, f"http://{'many' if i < 4 else 'few'}.example/{i}", page.format(i)) for i in range(5)]
    # On a host with one page, an article that holds most of the text is the main text.
    pages.append((5, "http://one.example", "<div>Daily</div><article>Long story</article>"))
    # Only the counter differs on these.
    pages += [(i, f"http://same.example/{i}", f"<div>{i} views</div><article>Long story</article>") for i in range(6, 10)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[2] == "Long story number 2, told in full\n\nTeaser 2"
    assert texts[4] == "Daily\n\nLong story number 4, told in full\n\nTeaser 4"
    assert texts[5] == "Long story"
    assert texts[7] == "7 views\n\nLong story"


def test_copies_of_a_page_and_rare_sections_are_not_template(spark):
    # Made-up pages: five copies of one with a list, and eight others, three of which share a note.
    page = "<div class=brand>Daily</div><div class=story><p>Story {0}</p>{1}</div>"
    pages = [(i, page.format("of the list", "<ul><li>One<li>Two</ul>")) for i in range(5)]
    pages += [(i, page.format(i, "<blockquote>Part of a series</blockquote>" if i < 8 else "")) for i in range(5, 13)]
    rows = [(i, f"http://h.example/{i}", html) for i, html in pages]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert {texts[i] for i in range(5)} == {"Story of the list\n\nOne\n\nTwo"}
    assert texts[6] == "Story 6\n\nPart of a series"
    assert texts[9] == "Story 9"


def test_recurring_subheadings_stay_in_their_article(spark):
    # Made-up recipe pages: only the brand and the menu aren't part of the recipe.
    recipe = "<h1>Pie {0}</h1><h2>Ingredients</h2><ul><li>Flour<li>{0} eggs</ul><h2>Method</h2><p>Stir {0} times</p>"
    menu = "<div>Daily</div><ul><li>Home<li>Recipes</ul>"
    wrapped = {
        "article": menu + "<article><section><h2>Summary</h2></section>" + recipe + "</article>",
        "div": menu + "<div><h2>Summary</h2>" + recipe + "</div>",
        "body": menu + "<h2>Summary</h2>" + recipe,
    }
    rows = [(f"{h}{i}", f"http://{h}.example/{i}", p.format(i)) for h, p in wrapped.items() for i in range(5)]
    found = main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert len(found) == 15
    for r in found:
        i = r.page_id[-1]
        expected = ["Summary", f"Pie {i}", "Ingredients", "Flour", f"{i} eggs", "Method", f"Stir {i} times"]
        assert r.text.split("\n\n") == expected, r.page_id


def test_no_pages_give_no_texts(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wrappers_and_anchors_named_like_menus_keep_their_text():
    def texts(html):
        return [b.text for b in PageOutline(html).blocks]

    # Made-up pages.
    assert texts('<div class="site has-sidebar"><div class="elementor-widget-container"><p>Text</div></div>') == ["Text"]
    article = '<article><h2 id="search">Search</h2><section id="social"><p>History</p></section><p id="search-engines">End</article>'
    assert texts(article) == ["Search", "History", "End"]
    for wrapper in ('div class="widget"', "form", 'div class="sidebar"', "div hidden"):
        assert texts(f'<{wrapper}><nav>Menu</nav>{article}<div class="ad">Buy</div></{wrapper.split()[0]}>') == texts(article)
    assert texts(f"<head><title>Name</title><body>{article}") == texts(article)
    comments = '<div class="comments"><article>I disagree</article></div>'
    assert texts(f"{article}{comments}<template>{article}</template>") == texts(article)


def test_archive_gives_back_every_record(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "other\r\n\r\n"}
    rows = [(i, f"http://x/{i}", h) for i, h in html.items()]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path))
    records = {r.page_id: bytes(r.record) for r in read_records(spark, str(tmp_path)).collect()}
    for r in read_catalogue(spark, str(tmp_path)).collect():
        payload = (html[r.page_id] or "").encode()
        first = min(i for i, h in html.items() if (h or "").encode() == payload)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        head, block = records[str(r.page_id)].split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1])
        assert len(block) == length + 4
        assert block[:length].split(b"\r\n\r\n", 1)[1] == (payload if first == r.page_id else b"")


def test_wrong_header_length_is_noticed(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    write_archive(spark.createDataFrame([(1, "http://x/1", "<p>é</p>")], "page_id long, url string, html string"), good)
    spark.read.parquet(f"{good}/payloads").write.parquet(f"{bad}/payloads")
    # Damaged for the test: every length gets one more digit.
    header = F.regexp_replace(F.col("header").cast("string"), "Content-Length: ", "Content-Length: 1").cast("binary")
    spark.read.parquet(f"{good}/records").withColumn("header", header).write.parquet(f"{bad}/records")
    assert read_catalogue(spark, good).first().payload_bytes == 9
    with pytest.raises(Exception, match="damaged record 1"):
        read_catalogue(spark, bad).collect()


def test_search_is_exact_at_factor_one_and_close_above(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) + 2 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1500, rows[3][1]), (1501, None), (1502, [0.0] * 16), (1503, [float("nan")] * 16), (1504, [1.0]), (1505, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0 or vec_id > 1500")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.vstack([unit, unit[3]])
    expected = {}
    for q in range(0, 1501, 50):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        expected[q] = np.lexsort((np.arange(1501), -score))[:5].tolist()
    for relax, least in ((1.0, 1.0), (1.3, 0.9)):
        found = {}
        for r in sorted(nearest_neighbours(queries, table, 5, relax, shard_rows=600, query_rows=20).collect(), key=lambda r: r["rank"]):
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert set(found) == set(expected)
        hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
        assert hits >= least * 5 * len(expected)


def test_copies_are_found_by_their_smallest_ids(spark):
    rng = np.random.default_rng(4)
    # Made-up vectors: 400 copies of one, 40 of another, and 160 single ones.
    kinds = rng.permutation([0] * 400 + [1] * 40 + list(range(2, 162)))
    vectors = rng.normal(size=(162, 8)).astype("float32")[kinds].astype("float64")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in nearest_neighbours(table.where("vec_id % 20 = 0"), table, 5, shard_rows=250).collect():
        found[r.query_id, r["rank"]] = r.vec_id
    for q in range(0, 600, 20):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        assert [found[q, n] for n in range(1, 6)] == np.lexsort((np.arange(600), -score))[:5].tolist()


def test_ties_of_different_vectors_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    # Made-up vectors: one direction at 200 lengths, 200 with one entry set, 400 of zeros and ones.
    one_way = rng.normal(size=(1, 12)) * rng.uniform(0.1, 9, (200, 1))
    vectors = np.vstack([one_way, np.eye(12)[rng.integers(0, 12, 200)] * rng.integers(1, 99, (200, 1)), rng.integers(0, 2, (400, 12))])
    vectors = rng.permutation(vectors[vectors.any(axis=1)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in nearest_neighbours(table.where("vec_id % 10 = 0"), table, 5, shard_rows=400).collect():
        found[r.query_id, r["rank"]] = r.vec_id
    for q in range(0, len(vectors), 10):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        assert [found[q, n] for n in range(1, 6)] == np.lexsort((np.arange(len(vectors)), -score))[:5].tolist()
