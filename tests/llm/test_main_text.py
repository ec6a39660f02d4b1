"""Main text of made-up pages whose article is known."""

import pytest

from playmart.llm.main_text import extract_main_text, main_text, train_tree

LONG = "The quick brown fox jumps over the lazy dog while the river runs past the old mill and on to the sea."


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


PAGES = {
    "unclosed tags, short paragraphs, references and white space":
        ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
         "<nav><ul><li><a href='/a'>A</a></ul></nav><!-- <p>no</p> --><div class=\"ad\">Buy this fine thing now.</div>"
         f"<article><h1>Head &amp; tail</h1><p><b>One.<br><p>{LONG}\n\t{LONG}<p>a &lt; b&nbsp;&copy c<p>Two</article>"
         "<footer>&copy; someone &middot; all rights reserved</footer>",
         f"Head & tail\nOne.\n{LONG} {LONG}\na < b © c\nTwo"),
    "forms, notices and readers' comments inside the article":
        (f"<header><a>Home</a> Site</header><main><article><header><h1>Title here</h1></header><p>{LONG}</p>"
         f"<form><p>{LONG}</p><input></form><div class='cookie-notice'>{LONG}</div><p>End.</p>"
         f"<section id='comments'><article><p>{LONG}</p></article></section></article></main><aside><p>{LONG}</p></aside>",
         f"Title here\n{LONG}\nEnd."),
    "an article in a frame named for its sidebar":
        (f"<div class='with-sidebar'><article><p>{LONG}</p></article><div class='sidebar'>{LONG}</div></div>", LONG),
    "no telling marks":
        (f"<div><a>Home</a></div><div><a>News</a></div><p>{LONG}</p><p>{LONG}</p><div><a>Next page</a></div>",
         f"{LONG}\n{LONG}"),
    "words across inline tags": ("<article><p>in<b>side</b> <i>a</i> line<br>on</p></article>", "inside a line on"),
    "a page that breaks off in a tag": (f"<article><p>{LONG}</p><p class=\"x", LONG),
    "nothing": ("", ""),
    "only markup": ("<nav></nav><article></article>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_is_the_article(tree, name):
    page, text = PAGES[name]
    assert main_text(page, tree) == text


def test_pages_keep_their_rows(spark, tree):
    long = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    rows = [(1, "u", None, 5), (2, None, "", 5), (3, "u", long, 5), (3, "u", "<article>é\U0001f600</article>", 5)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text int")).collect()
    assert sorted((r.page_id, r.url, r.n_chars) for r in found if r.page_id != 2) == [
        (1, "u", 0), (3, "u", 2), (3, "u", 20_000 * (len(LONG) + 1) - 1)]
    assert [(r.url, r.text) for r in found if r.page_id == 2] == [(None, "")]
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
