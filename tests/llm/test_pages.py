"""Main text of small pages written for the tests."""

import time

from rentlake.llm.pages import extract_main_text, main_text

LONG = "A first sentence, with a comma, that goes on for a while. "


def test_article_without_surroundings():
    html = f"""<html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, many of them.</div>
    <div id="content"><h1>Title &amp; more</h1><p>{LONG}<b>Bold</b>ly&nbsp;said<br>so</p><p>Short.<p>Unclosed &lt;b&gt;<form><p>{LONG}</p></form>
    <table><tr><td>cell<td>next</table></div><div class="comments"><p>{LONG * 5}</p></div><aside>{LONG}</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(html) == f"Title & more {LONG}Boldly said so Short. Unclosed <b> cell next"


def test_whole_article_is_kept():
    parts = f"<h1>Title</h1><section>{f'<p>{LONG * 3}</p>' * 8}</section><section><p>Last words.</p></section>"
    whole = " ".join(["Title", *[(LONG * 3).strip()] * 8, "Last words."])
    assert main_text(f"<article>{parts}</article><div><p>{LONG}</p></div>") == whole
    assert main_text(f"<div>{parts}<ul><li><a href='/'>More</a></ul></div>") == whole
    for name in ("with-sidebar", "no-comments", "layout-sidebar-left"):
        assert main_text(f"<div class='{name}'>{parts}<div class='comment-list'><p>{LONG}</p></div></div>") == whole


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "plain  text", "<p>one", "</div></p><b>x", "<nav><p>menu</nav>", "<" * 50)] == ["", "", "plain text", "one", "x", "", "<" * 50]
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    rows = extract_main_text(spark.createDataFrame([(1, None, "old"), (2, "<p>ü😀</p>", "old")], "page_id long, html string, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, "", 0), (2, "ü😀", 2)]


def test_comments_go_and_wrappers_stay_whatever_their_length():
    article = f"<h1>Title</h1><p>{LONG * 3}</p><p>{LONG * 4}</p>"
    text = f"Title {(LONG * 3).strip()} {(LONG * 4).strip()}"
    comments = f"<div class='comment'><p>{LONG * 2}</p></div>"  # made up, like all text here
    assert main_text(f"<div class='layout-sidebar-left'>{article}<div class='comment-list'>{comments * 40}</div></div>") == text
    assert main_text(f"<div id='post'>{article}</div><section class='comments-area'><p>{LONG * 90}</p></section>") == text
    assert main_text(f"<div class='comments-open'>{article}</div><div class='left-sidebar'><p>{LONG}</p></div>") == text


def test_broken_marks():
    assert main_text("<![foo]><p>a <![if IE]>b<![endif]></p><![") == "a b"
    assert main_text("<p>text</p><!-- never closed <p>hidden</p>") == "text"
    assert main_text("<p>text</p><a href='x") == "text"
    assert main_text("<p>3 < 4 & 5") == "3 < 4 & 5"
    begin = time.perf_counter()
    assert main_text("<b>" * 20_000 + "x" + "</i>" * 20_000) == "x"
    assert time.perf_counter() - begin < 2
