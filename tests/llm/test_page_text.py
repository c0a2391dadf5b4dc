import html

from cabinlens.llm.markup import ARTICLE, ASIDE, NAMED, OPEN, blocks
from cabinlens.llm.page_text import extract, main_texts
from tests.llm.frames import prose

PAGES = "page_id long, url string, html string"


def main_text(page: str) -> str:
    return "\n\n".join(text for place, text in blocks(page) if place == ARTICLE)


def test_articles_lose_what_their_markup_names():
    """A page made up for the test, with one of each thing that is not the article."""
    page = """<!DOCTYPE html><html class="no-js"><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a?b>c">Menu</a></ul></nav><!-- note <p>x</p> -->
    <div class="ad">Buy</div><div id="cookieNotice">Cookies</div><form><article><header><h1>Head &amp line</h1></header><p><b>First&nbsp;&lt;b&gt; 1 < 2
    <script>x</script>part.<br>Next<p>Second <span class="ad">Buy</span><i>one</i>, <button>Share</button>two<ul><li>a<li>b</ul>
    <table><tr><td>c<td>d</table><aside>More</aside><div class="newsletter">Join</div><form>Name<input></form>
    <section class="comments"><article>Nice!</article></section><footer>Tags</footer><p>Last</article></form><footer>&copy; us</footer></body"""
    assert main_text(page) == "\n\n".join(["Head & line", "First <b> 1 < 2 part. Next", "Second one, two", "a", "b", "c", "d", "Last"])


def test_places_and_broken_markup():
    assert blocks('<div>a</div><div class="menu">b</div><aside>c</aside><article>d') == [(OPEN, "a"), (NAMED, "b"), (ASIDE, "c"), (ARTICLE, "d")]
    assert blocks(None) == blocks("") == blocks("<p> <!-- open") == blocks("<script>x") == []
    assert blocks('<p title="x>a</p>b<div') == [(OPEN, "a"), (OPEN, "b")]
    assert blocks("</div></b>a</p>b") == [(OPEN, "a"), (OPEN, "b")]


def test_open_text_loses_what_other_pages_of_the_host_repeat(spark):
    notice = "We use cookies to improve this site for all of you"
    own = [prose(k, 40) for k in range(6)]
    rows = [(k, f"https://Host.example:80/{k}", f"<div>{notice}</div><p>{own[k]}</p><p>{own[k][:50]} All rights reserved 2020</p>") for k in range(3)]
    rows += [
        (3, "http://other.example/", f"<div>{notice}</div><p>{own[3]}</p>"),
        # The same page under two addresses, and an article that repeats another's text.
        (4, "http://twice.example/a", f"<p>{own[4]}</p>"),
        (5, "http://twice.example/b", f"<p>{own[4]}</p>"),
        (6, "http://host.example/6", f"<article><p>{notice}</p></article><div>{notice}</div>"),
        (7, None, "<p>no address</p>"),
        (None, "http://host.example/8", None),
        (9, "", ""),
    ]
    frame = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as host", "'x' as text", "'y' as block")
    found = {r.page_id: r.text for r in extract(frame).collect()}
    expected = {k: f"{own[k]}\n\n{own[k][:50]}" for k in range(3)}
    expected |= {3: f"{notice}\n\n{own[3]}", 4: own[4], 5: own[4], 6: notice, 7: "no address", None: "", 9: ""}
    assert found == expected
    repeated = {r.page_id: r.n_repeated for r in extract(frame).collect()}
    assert repeated == {0: 15, 1: 15, 2: 15, 3: 0, 4: 0, 5: 0, 6: 11, 7: 0, None: 0, 9: 0}


def test_whole_pages_come_back(spark, tmp_path):
    """Texts wrapped in a made-up page template come back whole, long ones too."""
    texts = [[prose(k, 30 * k + 5), f'"{k}" <&> ä', "same for all of them " * 3] for k in range(30)] + [[prose(99, 300_000)]]
    body = [f"<nav>Home</nav><article>{''.join(f'<p>{html.escape(t)}</p>' for t in text)}</article><footer>&copy;</footer>" for text in texts]
    spark.createDataFrame([(k, f"http://h{k % 3}.example/", t) for k, t in enumerate(body)], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    for row in main_texts(spark, str(tmp_path)).collect():
        text = "\n\n".join(t.strip() for t in texts[row.page_id])
        assert (row.text, row.n_chars) == (text, len(text))
    assert extract(spark.createDataFrame([], PAGES)).count() == 0
