"""Main texts of pages made up for the test."""

from launchsieve.llm.pages import host_paths, main_texts

AROUND = """<!DOCTYPE html><html><head><title>Site</title><script>var t="<p>no</p>";</script><style>p{{}}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site.</p></div>{}
<aside><p>Other stories that readers liked.</p></aside><form>Name <input name="n"></form><footer>&copy; Site</footer></body></html>"""
ARTICLE = """<article class="post-{0} entry"><header><h1>Title {0} &amp; more</h1><span>By an author</span></header>
<p>First <b>bold</b>&nbsp;line,<br>
 going   on &lt;here&gt;.<p>Second with a <a href="x">link</a>.<ul><li>one<li>two</ul><!-- <p>hidden</p> -->
<div class="ad">Buy this</div><blockquote>Quoted</blockquote></article>
<section id="comments"><article class="comment"><p>A reader's comment that is longer than the article itself, which it praises at length.</p></article></section>"""


def _texts(spark, rows):
    pages = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], "page_id long, url string, html string, text string, host string, path string")
    return {r["page_id"]: (r["text"], r["n_chars"]) for r in main_texts(pages.repartition(2)).collect()}


def test_article_without_its_surroundings(spark):
    text = "Title 7 & more\nFirst bold line, going on <here>.\nSecond with a link.\none\ntwo\nQuoted"
    assert _texts(spark, [(1, "https://a.example/1", AROUND.format(ARTICLE.format(7)))]) == {1: (text, len(text))}


def test_pages_of_a_host_agree_on_the_container(spark):
    body = '<div class="story"><p>{}</p></div><div class="x9"><p>{}</p></div>'
    long, short = "A story long enough to win the vote. " * 4, "Read our other site, it has many more stories than this one."
    rows = [(n, f"http://u@B.example:80/{n}", AROUND.format(body.format(long, ""))) for n in range(5)]
    rows += [(5, "http://b.example/5", AROUND.format(body.format("Tiny.", short))), (6, None, AROUND.format(body.format("Tiny.", "")))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [tuple(r) for r in host_paths(pages).collect()] == [("b.example", "html/body.has-sidebar/div.story")]
    found = _texts(spark, rows)
    assert {found[n][0] for n in range(5)} == {long.strip()}
    assert found[5] == found[6] == ("Tiny.", 5)


def test_odd_pages(spark):
    rows = [(1, "http://c.example", None), (2, "http://c.example", ""), (3, "", "just text"), (4, "x", "<p>cut &am"), (4, "x", "<p>cut &am")]
    rows += [(5, "http://d.example", "<div>" * 5000 + "<p>deep</p>" + "<b>" * 3000), (6, "http://e.example", "<article>" + "<p>word</p>" * 50_000)]
    found = _texts(spark, rows)
    assert found[1] == found[2] == ("", 0)
    assert [found[n][0] for n in (3, 4, 5)] == ["just text", "cut &am", "deep"]
    assert found[6][1] == 50_000 * 5 - 1
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
