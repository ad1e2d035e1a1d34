"""Main text of pages built for the test."""

from __future__ import annotations

import time

from txnlens.llm import html_text

SCHEMA = "page_id bigint, url string, html string, blocks string, host string"


def _texts(spark, pages):
    rows = [(i, url, page, "b", "h") for i, (url, page) in enumerate(pages)]
    return {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_furniture_goes_and_the_article_stays(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><div class="layout"><article class="post"><h1>Head&nbsp;line</h1><script>var t="</p>";</script>
      <p>First <b>bold</b>   words &amp; more.<p>Second<br>line 3 < 4<ul><li>one<li>two</ul><div class="ad">Buy</div><form>Name <input></form>
      <aside>Aside</aside><section id="comments"><p>Nice post</p></section></article><div class="sidebar">Links</div></div><!-- <p>gone</p> -->
      <footer>&copy; Site</footer>"""
    assert _texts(spark, [("http://a/1", page)])[0] == "Head line First bold words & more. Second line 3 < 4 one two"


def test_layout_named_like_furniture_keeps_the_main_text(spark):
    story, menu = "<article><p>The story of the day</p></article>", "<div class='sidebar'><a href='/'>Many links to other stories of the site</a></div>"
    pages = [f"<div class='content has-sidebar'>{story}{menu}</div>", f"<div class='no-sidebar'><p>The story of the day</p></div>{menu}",
             f"<section class='promo layout'>{story}{menu}</section>", f"<div id='search-page'><p>The story of the day</p>{menu}</div>",
             "<article><div class='share-box'><p>The story of the day</p></div></article>",
             f"{story}<div class='related'><article>Short</article></div>",
             "<p>The story of the day</p><div id='comments'><p>A reader writes far more than the page itself has to say</p></div>"]
    assert set(_texts(spark, [(None, page) for page in pages]).values()) == {"The story of the day"}


def test_blocks_that_a_site_repeats_go(spark):
    pages = [(f"http://site/{i}", f"<body><div><div>Read our other stories</div><div>Story {i} is new</div></div><p>Same end</p></body>") for i in range(12)]
    texts = _texts(spark, [*pages, ("http://other/", pages[0][1])])
    assert texts[3] == "Story 3 is new Same end"
    assert texts[12] == "Read our other stories Story 0 is new Same end"


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div>Only one story, stored many times</div></body>"
    assert set(_texts(spark, [("http://site/1", page)] * 15).values()) == {"Only one story, stored many times"}


def test_a_section_of_a_large_site_has_its_own_template(spark):
    pages = [(f"http://site/{i}", f"<body>{'<div>Section menu</div>' * (i < 12)}<div>Story {i}</div></body>") for i in range(100)]
    texts = _texts(spark, pages)
    assert (texts[3], texts[50]) == ("Story 3", "Story 50")


def test_teasers_are_not_the_article(spark):
    story = "The story of the day, told at length and in every detail that a reader could want to know"
    page = f"<div><p>{story}</p></div><article>Teaser one</article><article>Teaser two</article>"
    assert _texts(spark, [(None, page)])[0] == f"{story} Teaser one Teaser two"


def test_chapters_stay_whatever_they_are_about(spark):
    names = ["search", "navigation", "menu", "sharing", "notices", "replies"]
    chapters = [f"<section id='{name}'><h2>{name}</h2><p>All about {name}</p></section>" for name in names]
    chapters += [f"<section class='{name}'><h2>{name}</h2><p>All about {name}</p></section>" for name in names]
    page = f"<article><h1>Manual</h1>{''.join(chapters)}<div class='newsletter'><h2>News</h2><p>Sign up</p></div><div class='related'><h2>More</h2><a>x</a></div></article>"
    assert _texts(spark, [(None, page)])[0] == " ".join(["Manual", *[f"{name} All about {name}" for name in names * 2]])


def test_boxes_between_the_paragraphs_of_an_article_stay(spark):
    pages = [(f"http://site/{i}", f"<article><h1>Title {i}</h1><div>Listen to this</div><p>Start {i}</p><div>Note: prices in euros</div><p>End {i}</p>"
              "<div>Follow us</div></article>") for i in range(12)]
    assert _texts(spark, pages)[5] == "Title 5 Start 5 Note: prices in euros End 5"


def test_stray_quotes_and_broken_markup_take_time_in_proportion(spark):
    assert _texts(spark, [(None, "<p title=\"5\" tall\">Hello</p><a href='x>y'>there</a>")])[0] == "Hello there"
    for part in ('<a title="x ', "<a b='", "<div>", "<!", "</p>", "<p><b>", "<", "&#", "<script ", "<li><ul>", "<div>word"):
        began = time.process_time()
        html_text.page_blocks(part * (300_000 // len(part)))
        assert time.process_time() - began < 5, part


def test_odd_pages(spark):
    pages = [(None, None), ("x", ""), (None, "plain"), ("http://a", "<p"), ("http://a", "</div></p>text<b"), ("http://a", "<script>never ends"),
             ("http://a", "<div>" * 3000 + "deep"), ("http://a", "<p>" + "long " * 100_000)]
    texts = _texts(spark, pages)
    assert [texts[i] for i in (0, 1, 2, 5, 6)] == ["", "", "plain", "", "deep"]
    assert len(texts[7]) == 499_999
    assert html_text.extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
