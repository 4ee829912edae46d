"""Article text of small pages made up for the test."""

import pytest
from pyspark.sql import functions as F

from tasteflow.llm.html_text import extract_text, main_text

STORY = [f"Paragraph {n} tells a long and plain story, with nothing in it that asks to be clicked." for n in range(4)]
CHROME = '<nav><a href="/">Home</a><a href="/b">Shop</a></nav><div class="cookie-notice">We use cookies on this site, as nearly everybody does nowadays.</div>'


@pytest.mark.parametrize(
    "body",
    [
        "<article><header><h1>Title</h1></header>{}</article>",
        '<div class="with-sidebar"><h1>Title</h1>{}<div class="sidebar">Popular posts of the week, all of them worth a visit.</div></div>',
        "<main><h1>Title</h1><section>{}</section><section class='comments'><p>I liked this very much, thank you for writing it.</p></section></main>",
        "<table><tr><td><a href=1>One</a> <a href=2>Two</a><td><h1>Title</h1>{}</table>",
    ],
)
def test_article_stays_and_the_rest_goes(body):
    page = f"<html><head><title>T</title><script>var a = '</p>';</script></head><body>{CHROME}{body.format(''.join(f'<p>{p}' for p in STORY))}<footer>&copy; us</footer>"
    assert main_text(page) == "\n".join(["Title", *STORY])


def test_articles_spread_over_sections_are_found_whole():
    parts = "".join(f"<div><p>{a}</p><p>{b}</p></div>" for a, b in zip(STORY[::2], STORY[1::2]))
    assert main_text(f"<body>{CHROME}<div>{parts}</div></body>") == "\n".join(STORY)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n ", ""),
        ("only  text &lt; 3 &eacute;&#x41;", "only text < 3 éA"),
        ("<p>a\n b<br>c<b>d</b>e<p>f", "a b cde\nf"),
        ('<p title="x > y">in</p><!-- <p>out</p> --><p hidden>no</p>', "in"),
        ("<p>a < b and c<d", "a < b and c"),
        ("<script>never closed <p>x", ""),
        ("</p></div><td>cell", "cell"),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages_take_linear_time(spark):
    pages = ["<div>" * 50_000 + "deep", "<p>word " * 50_000, "<a '" * 50_000, None]
    found = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "id int, html string").select(extract_text(F.col("html")).alias("t"))
    assert [r.t[:9] for r in found.collect()] == ["deep", "word\nword", "", ""]
