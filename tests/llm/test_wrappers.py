from functools import reduce

import pytest

from starkit.llm.wrappers import align, article_rule, article_text, extract_articles, page_wrapper, text_slots

# Pages made up for the tests.
LONG = "A long text about the page, " * 20 + "that is"
PLAIN = """<html><head><title>t</title><style>p{}</style></head><body class="no-sidebar"><header class=top><h2>Site</h2></header>
<div id="menu"><a href=x>Home</a></div><div class="wrap with-sidebar w-1/2"><h1>Title &amp; more</h1><div class=body><p>One
 <i>t</i>wo<br>three<p>Fo&uuml;r<!-- <p>no</p> --><form><p>Name</form></div><div class="post-comments"><p>First!</div></div>
<div class="cookie-notice">We use cookies</div><script>"<p>x</p>"</script></body></html>"""
MARKED = "<nav><li>a<li>b</nav><div>teaser</div><article><header><h1>{0}</h1></header><p>{0} text</p><ul><li>x<li>y</ul></article><footer>f</footer>"


def test_article_without_article_element():
    rule = article_rule(page_wrapper(text_slots(PLAIN)))
    assert article_text(PLAIN, *rule) == "Title & more\n\nOne two three\n\nFoür"


def wrapper_of(pages):
    return reduce(align, (page_wrapper(text_slots(page)) for page in pages))


def test_suspicious_names_alone_remove_no_article_text():
    page = """<article><h1>T{0}</h1><p>first {0}</p><h2 id="related-work">Related {0}</h2><p id="notice-period">notice {0}</p>
    <div class="widget">block {0}</div><div class="share"><a href=x>Share {0}</a></div><div class="newsletter">Join us</div></article>"""
    pages = [page.format(i) for i in "abc"]
    assert article_text(pages[0], *article_rule(wrapper_of(pages))) == "Ta\n\nfirst a\n\nRelated a\n\nnotice a\n\nblock a"


def test_long_texts_that_begin_alike_are_variable():
    one, two = (page_wrapper(text_slots(f"<p>{LONG} {end}</p>")) for end in "ab")
    assert align(one, two)[0][4] is None and align(one, one)[0][4] is not None


def test_form_around_the_page():
    page = """<body><form id=aspnetForm><div id=menu><a href=x>Home</a></div><div class=text><h2>T {0}</h2><p>long text {0}</p></div>
    <div class=search><form><p>Find</p></form></div></form></body>"""
    pages = [page.format(i) for i in "abc"]
    assert article_text(pages[0], *article_rule(wrapper_of(pages))) == "T a\n\nlong text a"


def test_alignment_folds_repeats_and_options():
    one = page_wrapper(text_slots("<div><p>a<p>b</div><h2>x</h2>"))
    two = page_wrapper(text_slots("<div><p>c</div><table><tr><td>t</table><h2>x</h2>"))
    assert [(p, repeated, optional, text) for p, repeated, optional, _, text in align(one, two)] == [
        ("div/p", True, False, None), ("table/tr/td", False, True, "t"), ("h2", False, False, "x")]


def test_pages_are_cut_by_their_hosts_rule(spark):
    rows = [(i, f"http://a.example/{i}", MARKED.format(f"page {i}"), "old") for i in range(4)]
    rows += [(9, "http://A.example/9", "<p>no article &lt;here", "old"), (10, None, None, None), (11, "x", "", None),
             (12, "http://b.example", PLAIN, None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_articles(pages)
    assert found.count() == len(rows) and set(found.columns) == {*pages.columns, "n_chars"}
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[2] == "page 2\n\npage 2 text\n\nx\n\ny"
    assert texts[9] == "no article <here" and texts[10] == texts[11] == ""
    assert texts[12].startswith("Title & more")
    assert extract_articles(pages.limit(0)).count() == 0


def test_text_and_names_that_the_hosts_pages_share(spark):
    # Made-up pages: a notice without a telling name, and class names that differ by page.
    page = """<body><div class="box"><p>Please support us</p></div><div class="post tag-{0} category-{0}"><h1>Title {0}</h1>
    <p>{1} {0}</p><h3>Method</h3><p>Stir {0} times</p><div class="box">All rights reserved</div></div>
    <div class="more-{0} side"><p>Seen today: {0}</p></div></body>"""
    letters = "abcdefghijkl"
    pages = spark.createDataFrame([(c, f"http://a.example/{c}", page.format(c * 9, LONG)) for c in letters], "page_id string, url string, html string")
    for r in extract_articles(pages).collect():
        c = r.page_id * 9
        assert r.text == f"Title {c}\n\n{LONG} {c}\n\nMethod\n\nStir {c} times"


@pytest.mark.parametrize("number", [4, 9, 12])
def test_text_that_many_articles_share_stays(spark, number):
    # Made-up recipes: most have salt and serve four, all have the same notice in a box.
    page = """<div class="page"><h1>Soup {0}</h1><div class="needs"><ul><li>{0} leaves</li><li>Salt</li></ul></div><p>Boil {1} {0}.</p>
    <svg-icon name="x"></svg-icon><template-card>Card {0}</template-card><svg width="1"/><p>Serves four.</p><div class="box"><p>Join us!</p></div></div>"""
    pages = spark.createDataFrame([(c, f"http://r.example/{c}", page.format(c * 3, LONG)) for c in "abcdefghijkl"[:number]],
                                  "page_id string, url string, html string")
    for r in extract_articles(pages).collect():
        c = r.page_id * 3
        assert r.text == f"Soup {c}\n\n{c} leaves\n\nSalt\n\nBoil {LONG} {c}.\n\nCard {c}\n\nServes four."
