"""Main text of made-up pages and sites."""

from __future__ import annotations

import random
import re

from chartwise.llm import page_text
from chartwise.llm.page_tree import read_page

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows: list[tuple]) -> dict[int, str]:
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS site", "'x' AS overruled", "'y' AS text")
    return {r.page_id: r.text for r in page_text.extract_text(frame).collect()}


def blocks(html: str) -> list[str]:
    return [text for _, text in read_page(html)[1]]


def test_markup_is_read_as_browsers_do():
    assert blocks("<p>one<p>two <b>bold<br>line</b></P>tail") == ["one", "two bold line", "tail"]
    assert blocks("<ul><li>a<li>b<ul><li>c</ul>d</ul>") == ["a", "b", "c", "d"]
    assert blocks("a &lt;b&gt; &amp;amp; &eacute;&#x41;&nbsp; &am") == ["a <b> &amp; éA &am"]
    assert blocks("<a title='>'>x</a><!-- <p>no --><script>if (a<b) '</p>'</script>y") == ["xy"]
    assert blocks("1 < 2 and <3<p") == ["1 < 2 and <3"]
    assert blocks("") == blocks("<")[1:] == blocks("<!-- open <p>text") == []


def test_stated_furniture_goes(spark):
    html = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">We use cookies</div><form><p>Search</p></form><article><header><h1>Title &amp; more</h1></header>
      <p>First   <i>part</i></p><div class="ad-slot"><p>Buy</p></div><p>Second</p><pre><span class="comment"># code</span></pre>
      <section id="comments"><article>Nice!</article></section></article><aside>Related</aside><footer>(c)</footer>"""
    wrapped = f'<form action="x"><input><div>Log in</div><article>{"word " * 50}</article></form>'
    rows = [(1, "http://a.example.com/1", html), (2, "http://b.example.com", wrapped), (3, None, None), (4, "http://a.example.com/2", ""), (1, "http://a.example.com/1", html)]
    assert texts(spark, rows) == {1: "Title & more\n\nFirst part\n\nSecond\n\n# code", 2: ("word " * 50).strip(), 3: "", 4: ""}


def test_a_site_shows_its_unnamed_furniture(spark):
    """Nothing but repetition tells the boxes of this site from its stories."""
    pick = random.Random(2)
    story = lambda: " ".join(f"w{pick.randint(0, 9999)}" for _ in range(60))
    rows, expected = [], {}
    for i in range(40):
        lines = [story() for _ in range(pick.randint(1, 4))]
        box = pick.choice(["Read our newest issue now.", "Tell your friends about us."])
        body = "".join(f"<p>{line}</p>" for line in lines)
        rows.append((i, f"http://S.example.com/{i}", f'<div class="a1">Home Sport World</div><div class="b">{body}</div><div class="c">{box}</div>'))
        expected[i] = "\n\n".join(lines)
    # The same boxes on a site of one page can't be told from its text.
    rows.append((99, "http://single.example.com", rows[0][2]))
    found = texts(spark, rows)
    assert found.pop(99).startswith("Home Sport World")
    assert found == expected


def test_copies_of_an_article_are_no_furniture(spark):
    rows = [(i, f"http://c.example.com/{i}", f"<div><p>{'the same long text ' * 20}</p></div><div class='x'>{i}</div>") for i in range(60)]
    assert all(text.startswith("the same long text") for text in texts(spark, rows).values())


def test_long_and_broken_pages_take_linear_time():
    for part in ("<p>", "<b class=ad>", "<div", '<a "', "</div>", "<li>", "&amp;", "<title>", "<!--"):
        for _ in page_text.page_evidence(part * 100_000 + "text"):
            pass


def test_stored_pages_give_their_articles(spark, root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for row in page_text.page_texts(spark, root).collect():
        article = re.search("(?s)<article>(.*)</article>", pages[row.page_id])[1]
        assert re.sub(r"\s", "", row.text) == "".join("".join(blocks(article)).split())
        assert row.n_chars == len(row.text)
