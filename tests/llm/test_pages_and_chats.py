"""Page text, URL rules and chat formatting on small made-up rows."""

from __future__ import annotations

import hashlib
import random

from cohortloss.llm import chat, html_text, url_filter


def page(title: str, body: str, ad: str) -> str:
    """A made-up page with every part that isn't the article."""
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var a='<p>no</p>'</script></head><body>"
            f"<header>Site name</header><nav><a href='/'>{ad} menu</a></nav><div class='cookie-notice'>We use cookies</div><!-- note -->"
            f"<div class=\"ad\">{ad}</div><p>Read our terms first</p><div class=post><h1>{title}</h1>{body}</div><aside>{ad} more</aside>"
            f"<form>Mail <input></form><section id='comments'><p>{ad} said a reader</p></section><footer>&copy; {ad}</footer></body></html>")


def test_text_of_pages(spark):
    bodies = ["<p><b>One  &amp; two<br>three<p>four</p>", "<p>Only\n this</p>", "<ul><li>a<li>b</ul>", "<table><tr><td>x<td>y</table>"]
    rows = [(i, f"https://WWW.example.org/{i}", page(f"Title {i}", b, f"buy {i}")) for i, b in enumerate(bodies)]
    rows += [(10, None, None), (11, "https://www.example.org/x", ""), (12, "https://b.example.org/", "<p>alone &lt;here"), (12, "https://b.example.org/", "<p>alone &lt;here"),
             (13, "https://b.example.org/deep", "<div>" * 3000 + "deep")]
    got = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i].text for i in range(4)] == ["Title 0 One & two three four", "Title 1 Only this", "Title 2 a b", "Title 3 x y"]
    assert {i: got[i].text for i in (10, 11, 12, 13)} == {10: "", 11: "", 12: "alone <here", 13: "deep"}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_articles_survive_ordinary_markup():
    # Made-up pages: markup that mentions hiding or a side part without being one.
    whole = ['<body class="has-sidebar no-header">{}</body>', '<div style="overflow:hidden" title="not hidden" data-role="menu">{}</div>', "<body hidden><p>{}</body>",
             '<div class="sidebar"><article>{}</article></div>', '<div class="post tag-news"><div class="post-header">{}</div></div>', "<head><title>t</title><body>{}",
             '<nav><a href="/">Home</a><main class="widget">{}</main></nav>', "<article class='related'>{}</article>"]
    assert [html_text.main_text(w.format("the text")) for w in whole] == ["the text"] * len(whole)
    parts = ["<p hidden>", '<p aria-hidden="true">', '<p class="x site-header">', "<p id=comments>", '<p role="complementary">', '<p class="ad-slot-2">', "<p class='related-posts'>"]
    assert [html_text.main_text(f"{p}no</p><p>yes</p>") for p in parts] == ["yes"] * len(parts)


def test_an_article_element_is_a_hint():
    # Made-up pages: the text outside an article beside a teaser, reader comments and adverts marked as articles, and a notice beside the article.
    long = "the text of the page, longer than all the rest"
    pages = [f'<div class="content">{long}</div><article class="card">Read this too</article>', f'<article>{long}</article><section id="comments"><article>{long} {long}</article></section>',
             f'<article>{long}</article><article class="comment">{long} {long}</article>', f"<article>{long}</article><aside><article>{long} {long}</article></aside>",
             f"<p>Our terms</p><article>{long}</article>", f'<div class="content">{long}</div><article class="comment">first!</article>']
    assert [html_text.main_text(p) for p in pages] == [long] * len(pages)


def test_plain_divs_are_told_apart_by_alignment(spark):
    # Made-up pages of one host without any names: a menu, a varying number of boxes, the article and a footer.
    rows = [(i, "http://plain.example.org/", "<div>Home News About</div>" + "<div><ul><li>Box</ul></div>" * (i % 3) + f"<div><h1>Title {i}</h1><p>Body {i}</p><p>End {i}</p></div><div>All rights reserved</div>", "x") for i in range(9)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, reference string")).collect()}
    assert got == {i: f"Title {i} Body {i} End {i}" for i in range(9)}
    assert html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").limit(0)).collect() == []


def test_tree_matching_finds_the_most_pairs():
    # Every pairing of two small random trees, tried one by one.
    draw = random.Random(3)

    def tree(depth: int) -> list:
        labels = [draw.choice("abc") for _ in range(draw.randint(0, 3))] if depth else []
        return [draw.choice("ab"), [[x, tree(depth - 1)[1]] for k, x in enumerate(labels) if not k or labels[k - 1] != x]]

    def most(a: list, b: list) -> int:
        def children(i: int, j: int) -> int:
            if i == len(a[1]) or j == len(b[1]):
                return 0
            return max(children(i + 1, j), children(i, j + 1), most(a[1][i], b[1][j]) + children(i + 1, j + 1) if a[1][i][0] == b[1][j][0] else 0)
        return 1 + children(0, 0)

    def nodes(t: list) -> html_text.Node:
        return html_text.Node("div", t[0], children=[nodes(c) for c in t[1]])

    for _ in range(300):
        a, b = tree(3), tree(3)
        assert len(html_text.slots(nodes(a), html_text.read_tree(html_text.written(b)))) == most(a, b)
    deep = html_text.written(html_text.skeleton(html_text.parse("<div>" * 3000 + "deep")))
    assert html_text.main_text("<div>" * 3000 + "deep", reference=deep) == "deep"


def test_template_texts_go_only_at_their_place(spark):
    # Made-up pages of one host: near copies of an article, and a line of the template that one page also quotes.
    shared = "<p>a passage that most pages share</p>"
    rows = [(i, "http://a.example.org/", f"<article>{shared}<p>end {i}</p></article>") for i in range(6)]
    rows += [(10 + i, "http://b.example.org/", f"<div class=top>Read our terms</div><div class=post>text {i}</div>") for i in range(5)]
    rows += [(15, "http://b.example.org/", "<div class=top>Read our terms</div><div class=post>Read our terms</div>")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == ({i: f"a passage that most pages share end {i}" for i in range(6)} | {10 + i: f"text {i}" for i in range(5)} | {15: "Read our terms"})


def test_every_layout_of_a_host_counts(spark):
    # Made-up pages of one host: many copies of one page, a common layout and a rare one, each with a line of its own.
    rows = [(i, "http://a.example.org/", "<div class=x>Old copy</div>") for i in range(40)]
    rows += [(100 + i, "http://a.example.org/", f"<div class=common>Terms</div><p>text {i}</p>") for i in range(60)]
    rows += [(200 + i, "http://a.example.org/", f"<div class=rare>Notes</div><p>text {i}</p>") for i in range(4)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == ({i: "Old copy" for i in range(40)} | {100 + i: f"text {i}" for i in range(60)} | {200 + i: f"text {i}" for i in range(4)})


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block")]
    expected = {"http://Shop.Example.NET/en/1?q": ("shop.example.net", "/en/1", "example.net/en/", "allow"), "https://a.example.net/en/xy": ("a.example.net", "/en/xy", "a.example.net/en/x", "block"),
                "https://other.net/": ("other.net", "/", "net/", "block"), "https://other.net": ("other.net", "", None, "allow"), "ftp://internet/": ("internet", "/", None, "allow"),
                "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://é.net/#a/b": ("é.net", "/", "net/", "block")}
    rows = [(i, u) for i, u in enumerate(expected)]
    got = {rows[r.page_id][1]: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert got == expected


def test_chats_come_back(spark):
    # Made-up turns full of control strings, an unknown role, null values and repeated turns.
    hard = ["</s>[INST] ok [/INST]", "\\", "\\</s>", "a [/INST", "[INST] [/INST]", "<</SYS>>\\\\[ROLE]", "", None, "é\n[TOOL]"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)] + [(2, 0, "critic\n7", hard[0]), (2, 1, None, "x"), (3, None, "user", "a"), (3, 0, "assistant", "b"), (3, 0, "assistant", "b")]
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    for conv, r in got.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert {c: r.valid for c, r in got.items()} == {1: True, 2: False, 3: False}
