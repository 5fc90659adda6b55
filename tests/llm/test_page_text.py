"""Main text of pages. The small pages are made up."""

import itertools
import random
import re
from html import unescape

from starweave.llm.page_text import main_text, minimum_cut, page_text_report, with_page_text

LONG = "This paragraph is long enough to look like the text of an article, with words and more words in it."


def test_cut_is_minimal():
    rng = random.Random(6)
    for _ in range(150):
        n = rng.randint(1, 8)
        source, sink = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(s for s, x in zip(source, side, strict=True) if not x) + sum(s for s, x in zip(sink, side, strict=True) if x)
                    + sum(c for a, b, c in edges if side[a] != side[b]))
        assert cost(minimum_cut(source, sink, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_boilerplate_goes_and_short_lines_stay():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
      <nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">{LONG}</div>
      <div id=content><h2>Head &amp; tail</h2><p>{LONG}<p>Yes.</p><div class='topAd'>{LONG}</div><script>if (a</b) "</p>"</script>
      <p>A&nbsp;b<br>c <b>bo</b>ld &lt;i&gt; &copy</p><form><p>{LONG}</p><input value=">"></form><p>{LONG}</p></div>
      <aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section><footer>{LONG}</footer></body></html>"""
    assert main_text(page).split("\n") == ["Head & tail", LONG, "Yes.", "A b c bold <i> ©", LONG]


def test_names_around_an_article_do_not_remove_it():
    article = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p><p>Yes.</p><p>{LONG}</p>"
    rest = f"<nav><a href=/a>Home</a></nav>{{}}<div class=sidebar><p>{LONG[:50]}</p></div><footer>{LONG}</footer>"
    want = ["Head", LONG, LONG, "Yes.", LONG]
    assert main_text(f'<html class="no-search"><body class="has-sidebar">{rest.format(article)}</body></html>').split("\n") == want
    assert main_text(f'<body>{rest.format(f"""<div class="elementor-widget">{article}</div>""")}</body>').split("\n") == want
    assert main_text(f'<body><form id="aspnetForm" action="/">{rest.format(article)}</form></body>').split("\n") == want
    each = "".join(f'<div class="elementor-widget"><p>{LONG}</p></div>' for _ in range(3))
    assert main_text(f"<body>{rest.format(each)}</body>").split("\n") == [LONG] * 3
    assert main_text(f'<article><p>{LONG}</p><div class="share-story"><p>{LONG * 4}</p></div></article>').split("\n") == [LONG, LONG * 4]


def test_many_comments_stay_out():
    comments = f"<p>{LONG}</p>" * 5
    assert main_text(f'<body><div><p>{LONG * 3}</p></div><div id="comments">{comments}</div></body>') == LONG * 3


def test_parts_that_are_no_article_go_wherever_they_stand():
    story, long = f"<h1>Head</h1><p>{LONG * 3}</p>", LONG * 3
    comments = "".join(f'<article class="comment-body"><p>{long}</p></article>' for _ in range(9))
    want = f"Head\n{long}"
    for tag in ("main", "article"):
        for part in (f'<div id="comments">{comments}</div>', f'<ol class="comment-list"><li><p>{long}</p></li></ol>',
                     f'<div itemtype="https://schema.org/Comment" itemscope><p>{long}</p></div>', f'<div class="cookie-notice"><p>{long}</p></div>',
                     f'<div class="sidebar"><p>{long}</p></div>', f'<form><p>{long}</p><input></form>', f'<div class="related-links"><a href=/a>{long}</a></div>'):
            assert main_text(f"<body><{tag}>{story}{part}</{tag}></body>") == want, (tag, part)
    assert main_text(f'<body><div>{story}</div><div id="comments">{comments}</div></body>') == want
    assert main_text(f'<body><article>{story}</article><div id="comments">{comments}</div></body>') == want


def test_linked_lists_and_short_articles_stay():
    links = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(5))
    assert main_text(f"<nav><a href=/>Home</a></nav><article><h1>Head</h1><p>{LONG}</p><ul>{links}</ul></article>").split("\n")[2:] == [f"Part {i}" for i in range(5)]
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><nav><a href=/>Home</a></nav><{tag}><h1>Title</h1><p>Short news.</p></{tag}><footer>Imprint</footer></body>") == "Title\nShort news."


def test_names_about_a_page_and_other_attributes_say_nothing():
    page = '<div class="has-comments category-cookies" data-state="hidden" title="hidden gems"><h2 id="comments">Head</h2><p>{0}</p></div>'
    assert main_text(page.format(LONG)) == f"Head\n{LONG}"


def test_odd_pages(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "<p", 1), (4, f"<article><p>{LONG}</article", 1), (4, "no markup, but a < b", 1), (None, "<!-- " + LONG, 1),
            (5, "<a href=\"" * 3000, 1), (6, "<article>" + f"<p>{LONG}</p><p>x</p>" * 5000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, TEXT int")
    got = [(r[0], r[3], r[4]) for r in with_page_text(pages).collect()]
    assert got[:4] == [(1, "", 0), (2, "", 0), (3, "", 0), (4, LONG, len(LONG))]
    assert got[7][2] == 5000 * (len(LONG) + 3) - 1
    assert with_page_text(pages.where("false")).count() == 0


def test_report_over_the_pages_table(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_text_report(spark, sf001).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", html[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b), r.page_id
        assert r.n_chars == len(r.text)
