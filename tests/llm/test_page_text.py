"""Article text of made-up pages whose parts are known."""

from __future__ import annotations

from tidewater.llm.page_text import infer_wrappers, page_texts

PAGES = "page_id long, url string, html string"


def page(i: int, article: str, shell: str = "article") -> str:
    return (
        f"<html><head><title>T{i}</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        f"<nav><ul><li><a href=/a>Menu {i}</a></ul></nav><div class=\"cookie-notice\">We use cookies</div>"
        f"<{shell}>{article}</{shell.split()[0]}><div id='comments'><p>A reader says no</p></div>"
        f"<aside>Most read</aside><form><p>Sign up</p></form><footer>&copy; {i}</footer></body></html>"
    )


def test_article_blocks_in_order(spark):
    rows, right = [], {}
    for i in range(30):
        parts = [f"Part {k} of <b>page</b> {i} &amp; more,<br>with\n a <a href=x>link</a>" for k in range(i % 4 + 1)]
        lead = "<h1>Title</h1>" if i % 3 else ""
        shell = ("article", "div class=story")[i % 2]
        rows.append((i, f"http://site{i % 2}.example/{i}", page(i, lead + "".join(f"<p>{p}</p>" for p in parts), shell)))
        plain = [f"Part {k} of page {i} & more, with a link" for k in range(i % 4 + 1)]
        right[i] = " ".join((["Title"] if lead else []) + plain)
    pages = spark.createDataFrame(rows, PAGES)
    found = {r.page_id: r for r in page_texts(pages).collect()}
    assert {i: r.text for i, r in found.items()} == right
    assert all(r.n_chars == len(r.text) for r in found.values())
    wrappers = infer_wrappers(pages.selectExpr("split(url, '/')[2] as host", "html")).collect()
    assert len(wrappers) == 2 and all("p)?+" in r.wrapper or "p)+" in r.wrapper for r in wrappers)


def test_templates_of_one_host(spark):
    shells = ("article", "main", "div class=content", "section class=story")
    words = "Some words of the text that belongs to page"
    rows = [(i, "http://one.example/", page(i, f"<p>{words} {i}</p>", shells[i % 4 if i < 20 else 0])) for i in range(40)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"{words} {i}" for i in range(40)}


def test_names_that_only_mention_other_parts(spark):
    inner = '<h2 id="related-work">Related work</h2><p>First.</p><h2 id="search">Search</h2><p>Second.</p>'
    rows = [
        (1, "http://a.example/", f'<body class="has-sidebar"><div class="layout with-header"><article>{inner}</article></div></body>'),
        (2, "http://b.example/", f'<body class="sidebar"><form><div class="header"><article>{inner}</article></div></form></body>'),
    ]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == dict.fromkeys((1, 2), "Related work First. Search Second.")


def test_names_of_single_pages_do_not_lengthen_wrappers(spark):
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(300)]
    rows = [("one.example", f'<article class="tag-{n}"><h2 id="{n}">{n}</h2><p>Text</p></article>') for n in names]
    wrappers = infer_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()
    assert [(r.pages, r.wrapper) for r in wrappers] == [(300, "(article/h2) (article/p)")]


def test_odd_rows(spark):
    rows = [
        (1, None, None), (2, "http://a.example/", ""), (3, "not a url", "<p>Plain <b>text"), (None, "http://a.example/x", "<article>ä&#228;\U0001f600</article>"),
        (4, "http://b.example/", "no markup < at all"), (4, "http://b.example/", "no markup < at all"), (5, "http://c.example/", "<p>" + "long " * 100_000),
        (6, "http://d.example/", "</div></p><script>x"), (7, "http://e.example/", "<div " * 2000),
    ]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as host", "'x' as text", "2 as article")
    found = {(r.page_id, r.url): r.text for r in page_texts(pages).collect()}
    assert found[1, None] == found[2, "http://a.example/"] == found[6, "http://d.example/"] == ""
    assert found[3, "not a url"] == "Plain text" and found[None, "http://a.example/x"] == "ää\U0001f600"
    assert found[4, "http://b.example/"] == "no markup < at all" and len(found[5, "http://c.example/"]) == 499_999
    assert page_texts(pages).count() == len(rows) and page_texts(pages.where("false")).collect() == []
