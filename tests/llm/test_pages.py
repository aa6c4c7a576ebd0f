"""Main text of small made-up pages."""

import random
from collections import Counter

import pytest

from eventlens.llm.pages import LEAST_PAGES, Page, extract_text

PAGES = {
    "": "",
    "just text &amp; more": "just text & more",
    "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li>menu</li></ul></nav>"
    "<!-- <p>x</p> --><div class=\"ad\">buy</div><article><h1>A&amp;B</h1><p><b>A&amp;B<br><p>two\n  words</p><aside>side</aside>"
    "<div class='comments'><p>me too</p></div></article><footer>&copy; x</footer></body></html>": "A&B\nA&B\ntwo words",
    "<body><header>top</header><div><p>one<p>two <i>three</i>four</div><form>name<input></form><div id=cookie-notice>ok?</div>": "one\ntwo threefour",
    "<article><header><h1>Title</h1></header><p>a &lt;b&gt; c</p><ul><li>x</li><li>y</li></ul>": "Title\na <b> c\nx\ny",
    "<p title=\"a>b\">kept</p><script>never closed <p>gone</p>": "kept",
    "3 < 4 and 5 > 2": "3 < 4 and 5 > 2",
    "<article class='post related'><p>Main story</p></article>": "Main story",
    "<div class='social-science'><p>Main</p></div><div class='ad social'>buy</div>": "Main",
    "<article><h2 id='comments-on-the-budget'>Budget</h2><p>Text</p><div id='comments'>me too</div></article>": "Budget\nText",
    "<article>In short</article><div><p>The whole story, which is longer</p></div>": "In short\nThe whole story, which is longer",
    "<p title=don't>Hello</p><p title='a>b' lang=en>you</p>": "Hello\nyou",
    "<p>See <button>this</button> now</p><div><button>Send</button></div>": "See this now",
    "<p>cut <b": "cut",
}


def main_text(html):
    page = Page(html)
    return "\n".join(page.blocks[i].text for i in page.main)


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_deep_nesting():
    assert main_text("<div>x" * 20000) == "\n".join("x" * 20000)


def test_templates_go(spark):
    box = "<div><p>About this site</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{box}<div><p>Story {i}</p></div></body>", "x") for i in range(8)]
    rows += [(20, "http://b.example/", f"<body>{box}<p>Other</p></body>", "x"), (21, None, None, None), (21, None, None, None), (None, "", "<p>x", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = extract_text(table)
    assert found.columns == ["page_id", "url", "host", "text"]
    texts = sorted((r.page_id or -1, r.text) for r in found.collect())
    assert texts == sorted([(i or -1, f"Story {i}") for i in range(8)] + [(20, "About this site\nOther"), (21, ""), (21, ""), (-1, "x")])
    assert extract_text(table.where("false")).count() == 0


def test_templates_of_large_sites_go(spark):
    box = "<div><p>About this section</p></div>"
    rows = [(f"http://a.example/{i}", f"<body>{box if i < 6 else ''}<div><p>Story {i}</p></div></body>") for i in range(90)]
    found = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(f"Story {i}" for i in range(90))


def test_copies_of_an_article_stay(spark):
    rows = [(f"http://a.example/story?from={i}", f"<body><a href='?from={i}'></a><div><p>The one story</p></div></body>") for i in range(8)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()} == {"The one story"}


def test_menus_that_differ_in_one_link_go(spark):
    menu = lambda i: "".join(f"<li><a href='/{x}'>{x}</a></li>" for x in ("home", "news", f"page {i}"))
    rows = [(f"http://a.example/{i}", f"<body><ul>{menu(i)}</ul><p>Story {i}</p><p>The end</p></body>") for i in range(6)]
    found = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in found) == [f"page {i}\nStory {i}\nThe end" for i in range(6)]


def test_templates_against_a_plain_count(spark):
    rng = random.Random(3)  # pages made up for the test
    pages = [(f"http://{rng.choice('ab')}.example/{i}", [f"box {rng.randrange(12)}" for _ in range(4)], f"Story {i}") for i in range(40)]
    rows = [(url, "".join(f"<div>{b}</div>" for b in boxes) + f"<p>{story}</p>") for url, boxes, story in pages]
    often = Counter((url[7], b) for url, boxes, _ in pages for b in set(boxes))
    expected = {url: "\n".join([b for b in boxes if often[url[7], b] < LEAST_PAGES] + [story]) for url, boxes, story in pages}
    assert {r.url: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()} == expected
