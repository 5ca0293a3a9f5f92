"""Main text of made-up pages, the scan against all regions, and learned weights."""

from __future__ import annotations

import random

import pytest

from roadlens.llm.main_text import best_region, extract, fit, labelled, main_text, read_page, weight

LONG = "This sentence stands for a paragraph of the article and has more than enough words."

PAGES = {
    "menu, advert and footer": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
        f"<article><h1>Head &amp; line</h1><p>{LONG}<br>New  line<p>Short.</article><footer>&copy; us</footer></body></html>",
        f"Head & line\n{LONG} New line\nShort.",
    ),
    "no article element": (
        f"<body><header><h2>Site</h2></header><div id=cookie-notice><p>We use cookies to please you and others.</p></div>"
        f"<div class=post><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>"
        f"<div class='sidebar-right'><p>{LONG}</p></div><section id=comments><p>{LONG}</p></section></body>",
        f"Title\n{LONG}\n{LONG}",
    ),
    "parts inside the article": (
        f"<main><article><header><h1>Title</h1></header><p>{LONG}</p><aside><p>{LONG} {LONG}</p></aside>"
        f"<form><label>Mail</label><input><button>Send</button></form><ul><li>One</li><li>Two</li></ul><p>End</p></article></main>",
        f"Title\n{LONG}\nOne\nTwo\nEnd",
    ),
    "a form around the whole page": (f"<form id=page><h1>Title</h1><p>{LONG}</p></form>", f"Title\n{LONG}"),
    "scripts with markup": (f"<script>if (a<b) x='</p>';</script><p>{LONG}</p><!-- <p>no</p> --><script>never closed <p>no", LONG),
    "signs that are no markup": (f"<p>{LONG} 1 < 2 &lt;b&gt; &#8364;&nbsp;5 &unknown; R&D</p>", f"{LONG} 1 < 2 <b> € 5 &unknown; R&D"),
    "text alone": ("only  words\nhere", "only words here"),
    "a tag that never ends": (f"<p>{LONG}</p><a href='x", LONG),
    "a wrapper named after its parts": (f"<div class='content-sidebar-wrap has-ads'><p>{LONG}</p><div class=adBox>Buy</div></div>", LONG),
    "nothing": ("", ""),
    "null": (None, ""),
    "markup alone": ("<html><body><nav>Menu</nav></body>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, expected = PAGES[name]
    assert main_text(html, {}) == expected


def test_region_is_the_best_of_all():
    draw = random.Random(3)
    for _ in range(200):
        scores = [draw.randint(-5, 5) for _ in range(draw.randint(0, 12))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        first, last = best_region(scores)
        assert sum(scores[first:last]) == max([0, *sums])


def test_weights_come_from_pages_that_mark_their_article(spark):
    page = f"<div><p>Elsewhere</p></div><article><h1>T</h1><section><p>{LONG}</p></section></article>"
    inside = {kind for kind, _, within in labelled(read_page(page)) if within}
    assert ("word", "h1") in inside and ("tag", "section") in inside and ("tag", "div") not in inside
    rows = [(i, "own", page if i % 3 else page.replace("article", "div")) for i in range(60)] + [(None, None, None)]
    weights = fit(spark.createDataFrame(rows, "page_id long, text string, html string"))
    assert weights["tag", "section"] > weight(("tag", "section")) and weights["tag", "div"] < weight(("tag", "div"))
    assert weights["word", "p"] > 0 > weights["tag", "section"]


def test_every_row_keeps_its_own_columns(spark):
    rows = [(i % 3, "own text", None if i == 4 else f"<p>{LONG} {i}</p>" * (1 if i else 20_000)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, text string, html string")
    found = extract(pages, fit(pages), keep=("page_id",))
    assert found.columns == ["page_id", "text"]
    expected = ["\n".join([f"{LONG} 0"] * 20_000), *("" if i == 4 else f"{LONG} {i}" for i in range(1, 6))]
    assert sorted(map(tuple, found.collect())) == sorted((i % 3, t) for i, t in enumerate(expected))
    assert extract(pages.limit(0), fit(pages.limit(0)), keep=("page_id",)).collect() == []
