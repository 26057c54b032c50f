import time

import pytest

from rollcall.llm.main_text import extract, main_text

PARTS = "First, a longer sentence that fills the paragraph, with commas, as articles do. " * 2
SHORT = "So it is."
# Made-up pages: around the same article stands what does not belong to it.
BEFORE = '<head><title>No</title><style>p{}</style></head><body class="with-sidebar"><script>var t="</p><p>No</p>";</script><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home, no</a></li></ul></nav><div class="cookie-notice">We use cookies, of course, to make this page better for you, and you agree.</div>'
AFTER = '<aside>Other things, not these.</aside><section id="comments"><h3>2 comments</h3><p>Great text, thanks a lot, I learnt much from it, really, and will be back soon.</p></section><form><p>Your name</p><input></form><footer>&copy; us, 2020</footer>'
ARTICLES = [
    "<article><h1>Heading &amp; more</h1><p>{p}</p><p>{s}</p><div class=\"ad\">Buy, buy, buy</div></article>",
    "<article><h1>Heading &amp; more</h1><p><b>{p}<br><p>{s}</article>",
    '<div id="content"><h1>Heading &#38; more</h1><p>{p}</p>\n<!-- <p>no</p> --><p title="a > b">{s}</p></div>',
    "<main><header><h1>Heading <i>&amp;</i> more</h1></header><div><p>{p}</p></div><ul class='share'><li>Tweet</li></ul><blockquote>{s}</blockquote></main>",
    "<table><tr><td><a href='/'>Start</a> <a href='/b'>Next page</a><td><h1>Heading &amp; more</h1><p>{p}<p>{s}</table>",
]


@pytest.mark.parametrize("article", ARTICLES)
def test_only_the_article_stays(article):
    html = f"<!DOCTYPE html><html>{BEFORE}{article.format(p=PARTS, s=SHORT)}{AFTER}</body></html>"
    assert main_text(html) == f"Heading & more {PARTS.strip()} {SHORT}"


@pytest.mark.parametrize("names", ['class="content with-sidebar"', 'id="page" class="has-navbar"', 'class="sidebar-wrapper"', 'class="overlay"'])
@pytest.mark.parametrize("article", ARTICLES)
def test_names_of_a_wrapper_do_not_drop_the_article(names, article):
    html = f"<body><div {names}>{BEFORE}{article.format(p=PARTS, s=SHORT)}{AFTER}</div></body>"
    assert main_text(html) == f"Heading & more {PARTS.strip()} {SHORT}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_sections_named_after_their_topic_stay(tag):
    body = f'<h1>Towns</h1><p>{PARTS}</p><section id="social-policy"><h2 id="search-results">Results</h2><p>{SHORT}</p></section>'
    links = '<div class="menu-of-towns"><a href="/a">One town</a> <a href="/b">Another</a></div><div class="ad-box"><p>Buy this, now.</p></div>'
    assert main_text(f"<body><{tag}>{body}{links}</{tag}></body>") == f"Towns {PARTS.strip()} Results {SHORT}"


def test_comments_longer_than_the_article_are_left_out():
    comments = f'<section id="comments"><article><p>{PARTS * 5}</p></article></section><div class="sidebar"><p>{PARTS * 9}</p></div>'
    assert main_text(f"<body><article><p>{PARTS}</p></article>{comments}</body>") == PARTS.strip()
    assert main_text(f'<body><div class="sidebar-wrapper"><article><p>{PARTS}</p></article>{comments}</div></body>') == PARTS.strip()
    comments = f'<section id="comments"><p>{PARTS * 5}</p></section>'
    assert main_text(f'<main><div class="sidebar-wrapper"><article><p>{PARTS}</p></article>{comments}</div></main>') == PARTS.strip()


@pytest.mark.parametrize("wrap", ["{}", "<div><div>{}</div></div>"])
@pytest.mark.parametrize("n", [1, 20, 400])
def test_headline_and_last_section_stay_however_long_the_article(n, wrap):
    body = wrap.format(f"<div class=body>{f'<p>{PARTS}</p>' * n}</div>")
    around = '<div><a href="/">Start</a> <a href="/b">Next page</a></div>'
    html = f"<div>{around}<div class=title><h1>Heading</h1></div>{body}<div><h2>End</h2><p>{SHORT}</p></div><div>{SHORT}</div><div>&copy; us, 2020</div></div>"
    assert main_text(html) == " ".join(["Heading", *[PARTS.strip()] * n, "End", SHORT, SHORT])


@pytest.mark.parametrize("article", ARTICLES)
def test_a_form_around_the_page_does_not_drop_it(article):
    html = f'<body><form action="/page.aspx">{BEFORE}{article.format(p=PARTS, s=SHORT)}{AFTER.replace("<form>", "<div hidden>").replace("</form>", "</div>")}</form></body>'
    assert main_text(html) == f"Heading & more {PARTS.strip()} {SHORT}"


def test_hidden_is_an_attribute_of_its_own():
    assert main_text(f'<article data-title="The hidden cost" data-id="ad"><p>{PARTS}</p><p hidden>No</p><p style="display: none">No</p><p aria-hidden=true>No</p></article>') == PARTS.strip()


def test_headline_and_lead_before_the_article_stay():
    page = f'<div><p>Sign in to read more.</p><h1>Heading</h1><p>{SHORT}</p><article>{f"<p>{PARTS}</p>" * 5}</article><p>More from us.</p></div>'
    assert main_text(page) == " ".join(["Heading", SHORT, *[PARTS.strip()] * 5])


@pytest.mark.parametrize("tag", ["<b>", "<div>", "<h2>", "<li>", "<ul><li>", "<p><i>", "<b>x</i>", "<section>x</div>"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.process_time()
    assert main_text(f"<p>{PARTS}</p>{tag * 20_000}").startswith(PARTS.strip()[:20])
    assert time.process_time() - start < 1.5


def test_odd_pages():
    assert main_text("") == "" and main_text("<nav>a</nav>") == ""
    assert main_text("just  text &lt;b&gt;") == "just text <b>"
    assert main_text("<p>a<b>b</b>c<br>d</p") == "abc d"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 10) == "deep"
    assert main_text("<p>x < y, 3<4</p><script>never closed") == "x < y, 3<4"


def test_table(spark):
    rows = [(1, "u", None, 1), (2, None, "<p>é𝄞", 1), (2, None, "<p>é𝄞", 1)]
    out = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted(map(tuple, out), key=str) == [(1, "u", "", 0), (2, None, "é𝄞", 2), (2, None, "é𝄞", 2)]
