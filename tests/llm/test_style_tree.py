"""Main text of pages made up for the tests."""

import math
from collections import Counter, defaultdict

from tessera.llm import style_tree as st

PAGE = """<!DOCTYPE html><html lang="en"><head><title>T {i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- ad --><div class="ad">Buy!</div><div class="x7">Same on all</div>
<article><h1>Title&nbsp;{i}</h1><p><b>First &amp; {i}<br><p>second <i>part</i> {i}
 goes   on</p><div class="box">Subscribe now</div><ul><li>one {i}<li>two</ul></article><footer>&copy; me</footer>"""
WANT = "Title {i}\nFirst & {i}\nsecond part {i} goes on\none {i}\ntwo"


def test_article_without_the_branches_that_repeat(spark):
    rows = [(i, "https://A.example/" + str(i), PAGE.format(i=i), "x") for i in range(12)]
    rows += [(20, "https://b.example/1", PAGE.format(i=20), "x"), (21, None, None, None), (22, "u", "", None), (23, "u", "plain <b>text", None)]
    rows += [(30 + i, f"https://c.example/{i}", f"<body><div class=top>Hello</div><div>Story {i} &lt;p&gt;</div><p>More {i * 7}", "") for i in range(8)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, Text string")
    got = {r.page_id: r.text for r in st.extract_main_text(df).collect()}
    for i in range(12):
        assert got[i] == WANT.format(i=i)
    assert got[20] == "Title 20\nFirst & 20\nsecond part 20 goes on\nSubscribe now\none 20\ntwo"  # one page can't tell
    assert (got[21], got[22], got[23]) == ("", "", "plain text")
    assert got[33] == "Story 3 <p>\nMore 21"
    assert st.extract_main_text(df.limit(0)).count() == 0


def test_copies_of_one_article_stay(spark):
    rows = [(i, "https://a.example/" + str(i), PAGE.format(i=1)) for i in range(9)]
    got = st.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {WANT.format(i=1)}


def test_cut_and_broken_pages():
    assert st.main_text("<article><p>a</p><p>b &amp", set()) == "a\nb &"
    assert st.main_text("<article><p>a<p class='x", set()) == "a"
    assert st.main_text("</div></p>a < b<article></article>", set()) == "a < b"
    assert st.main_text("<main><table><tr><td>1<td>2<tr><td>3</table>x" + "<div>" * 3000 + "deep", set()).startswith("1\n2\n3\nx\ndeep")


def test_names_on_the_article_and_its_text_do_not_remove_it(spark):
    for html in ('<article><h2 id="login">How to log in</h2><p id="cookies">Bake them</article>',
                 '<article class="post comments-open"><h2>How to log in</h2><p>Bake them</article>',
                 '<body class="home no-sidebar"><h2>How to log in</h2><p>Bake them<div class="left-sidebar">More</div>'):
        assert st.main_text(html, set()) == "How to log in\nBake them"
    assert st.main_text('<main><p>a</p><article class="comment"><p>b</article></main>', set()) == "a"
    df = spark.createDataFrame([(1, "https://a.example/", "<p>x", "y")], "page_id long, url string, html string, dull string")
    assert [(r.text, r.dull) for r in st.extract_main_text(df).collect()] == [("x", "y")]
    assert st.main_text('<div class="post no-sidebar"><p>a</div><div class="site-footer">b</div>', set()) == "a"


def test_importance_matches_a_plain_tree(spark):
    menu = ["Home", "News", "About us", "Contact"]
    rows = []
    for i in range(9):
        turned = menu[i % 4:] + menu[:i % 4]  # the same links in another order on each page
        links = "".join(f"<li><a href=/{m}>{m}</a>" for m in turned)
        rows.append((f"h{i % 2}", f"<div class=top><ul>{links}</ul></div><div class=story><p>Story {i}<p>More <b>of</b> {i}</div><div class=end>Edition {i // 4}</div>"))
    pieces, looks = defaultdict(Counter), defaultdict(Counter)
    for host, html in rows:
        page = st.Page(html)
        for node, text in {(at.node, text) for at, text in page.texts()}:
            pieces[host, node][text] += 1
        for node in {at.node for at, _ in page.texts()}:
            looks[host, node][frozenset(page.looks.get(node, ()))] += 1
    want = set()
    for key, seen in looks.items():
        pages = sum(seen.values())
        most = math.log(pages + st.UNSEEN_PAGES)
        look = -sum(n / pages * math.log(n / pages) for n in seen.values()) / most
        content = sum(n * (1 - math.log(n) / most) for n in pieces[key].values()) / sum(pieces[key].values())
        if max(look, content) < st.IMPORTANT:
            want.add(key)
    got = {r.host: set(r.dull) for r in st.dull_nodes(spark.createDataFrame(rows, "host string, html string")).collect()}
    assert {(host, node) for host, nodes in got.items() for node in nodes} == want
    assert st.main_text(rows[3][1], got["h1"]) == "Story 3\nMore of 3\nEdition 0"


def test_deep_pages_need_memory_in_proportion():
    html = "".join(f"<div class=c{i}>text {i}" for i in range(3000))
    assert len(st.style_nodes(html)) == 6000
    assert st.main_text(html, set()).count("\n") == 2999
