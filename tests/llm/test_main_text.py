"""Main text of web pages; all pages are made up for the tests."""

import numpy as np
import pytest

from tessera.llm.main_text import extract, main_text, upper_cluster

PROSE = [f"Paragraph {i} of the article says a good deal, and says it at some length &amp; leisure." for i in range(5)]
WANTED = [x.replace("&amp;", "&") for x in PROSE]
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("page", [
    # Unclosed tags, and short lines between long ones.
    f"<html><body><nav>{MENU}</nav><article><h1>Head</h1><p><b>" + "<br><p>".join([*PROSE[:2], "Yes.", *PROSE[2:]]) + "</article><footer>(c) me",
    # Nothing but nested divisions, with a menu that no name gives away.
    f'<div class="has-sidebar"><div>{MENU}</div><div id="c"><h1>Head</h1><div><p>' + "</p><p>".join([*PROSE[:2], "Yes.", *PROSE[2:]]) + "</p></div></div></div>",
    # Notices, adverts, forms and comments within the article.
    "<body><div class='cookie-notice'>We use cookies, lots of them, and hope that you like them all.</div><main><article><header><h1>Head</h1></header>"
    + "<div class=ad>Buy this now, it is the best thing that anyone has ever sold to you.</div>".join(f"<p>{x}" for x in [*PROSE[:2], "Yes.", *PROSE[2:]])
    + "<form><p>Your name here, if you please, and then your address<input></form><section id='comments'><p>First! I have a lot to say about this article as well.</section></article></main>",
    # A script within a paragraph, blanks and line breaks.
    "<article>\n<h1> Head\n</h1><p>" + "<p>".join([*PROSE[:2], "<script>x='<p>'</script>Yes.", *PROSE[2:]]).replace(" ", " \n\t") + "</article></div></div>",
])
def test_article_is_found(page):
    assert main_text(page).split("\n") == ["Head", *WANTED[:2], "Yes.", *WANTED[2:]]


def test_pages_without_text():
    assert [main_text(x) for x in (None, "", "<p> </p>", "<script>var a</script>", "<", "&", "plain")] == ["", "", "", "", "<", "&", "plain"]


def test_clusters_part_at_the_widest_gap():
    assert upper_cluster(np.array([1.0, 9, 2, 8, 1])).tolist() == [False, True, False, True, False]


def test_pages_keep_their_columns(spark):
    rows = [(1, "<p>one", "clash"), (1, "<p>one", "clash"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(str, extract(pages).select("page_id", "text").collect())) == sorted(map(str, extract(pages.limit(2)).select("page_id", "text").collect())) + ["Row(page_id=None, text='')"]
    assert extract(pages.where("false")).count() == 0
