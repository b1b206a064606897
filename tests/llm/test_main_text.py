"""Article text of made-up pages in several layouts."""

from __future__ import annotations

import random
from html import escape

import pytest

from decoupling.llm.main_text import extracted_pages, main_text

PARAGRAPHS = ["First, a paragraph with some words; and a comma.", "Short.", "Tom &amp; Ann said: it's &lt;fine&gt;, isn't it? Then they left."]
BODY = "<h1>A title</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS) + "<ul><li>one</li><li><a href='/x'>two</a></li></ul>"
TEXT = "A title\nFirst, a paragraph with some words; and a comma.\nShort.\nTom & Ann said: it's <fine>, isn't it? Then they left.\none\ntwo"

AROUND = """<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home page, news</a></li></ul></nav>%s
<aside>Read this too, it is long, and full of commas, and more.</aside><div class="cookie-notice">We use cookies, as all sites do.</div>
<form><label>Your name</label><input></form><script>var t="</p>";</script><!-- note -->
<section id="comments"><article class="comment"><p>I liked it, really, it was very good. Every word of it!</p></article></section><footer>&copy; site</footer>"""


@pytest.mark.parametrize(
    "article",
    ["<article>%s</article>", "<main><div>%s</div></main>", "<div class='post'>%s</div>", "<div><div class='x1'>%s</div><div class='ad'>Buy, buy, buy!</div></div>"],
)
def test_layouts(article):
    assert main_text(f"<html><head><title>T</title></head><body>{AROUND % (article % BODY)}</body></html>") == TEXT


def test_unclosed_elements_and_odd_pages():
    assert main_text("<article><h1>T</h1><p><b>One\n two.<br><p>Three</article><footer>x") == "T\nOne two.\nThree"
    assert main_text("<article><p>a<br>b &amp; c &am</article>") == "a b & c &am"
    assert main_text("") == main_text("<nav><a>x</a></nav>") == main_text("<script>x</script>") == ""
    assert main_text("no tags at all") == "no tags at all"
    assert main_text("<body class='has-sidebar'><div class='comment'><p>All there is.</p></div>") == "All there is."


def test_article_without_marks_among_unmarked_menus():
    menu = "<div><ul>" + "<li><a href='/m'>Menu entry</a></li>" * 20 + "</ul></div>"
    body = "".join(f"<p>Sentence {k}, with a comma, goes on for quite a while.</p>" for k in range(5)) + "<p>End.</p>"
    found = main_text(f"<body><div>{menu}<div>{body}</div>{menu}</div></body>")
    assert found.split("\n") == [f"Sentence {k}, with a comma, goes on for quite a while." for k in range(5)] + ["End."]


def test_random_articles_come_back_whole(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé<&\"日", k=rng.randint(1, 8)))
    rows, expected = [], {}
    for i in range(60):
        blocks = [" ".join(word() for _ in range(rng.choice([1, 2, 30, 200]))) for _ in range(rng.randint(1, 12))]
        html = AROUND % f"<article>{''.join(f'<p>{escape(b)}</p>' for b in blocks)}</article>"
        rows.append((i, f"u{i}", html, "x", 1))
        expected[i] = "\n".join(blocks)
    rows += [(100, None, None, None, None), (101, "u", "", "x", 1), (101, "u", "", "x", 1)]
    found = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == expected.get(row.page_id, "") and row.n_chars == len(row.text)
