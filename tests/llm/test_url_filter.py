"""URL rules and the spread of trust over hosts. All small pages are made up."""

import re

import pytest

from starweave.llm.url_filter import RULES, filter_urls, propagate, url_report

COLUMNS = "page_id long, url string, html string, Rule int"


def rule_of(url):
    m = re.match("(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fit)[1:] if fit else (None, None))


def test_rules(spark):
    urls = ["http://A.Net/x", "http://net", "net/", "http://example.net/en/1?x=://y", "https://m.example.net/en", "ftp://bad-example.com/de/", "x://b.EXAMPLE.com/de/?q",
            "http://a.org/fr/#x", "http://a.org/de/", None, "", "://", "http://É.net/a", "http://user@a.net:80/", "a\nb://net/\n"]
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls)] * 2, COLUMNS)
    rows = filter_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = rule_of(urls[r.page_id])
        assert (r[4], r[5], r[6]) == (host, path, rule)
        assert r[7] == (verdict or r[7]) and r[7] in ("allow", "block")
    assert filter_urls(pages.where("false")).count() == 0


def test_links_decide_where_no_rule_does(spark):
    link = '<a class="x" HREF="http://{}/p">x</a>'
    pages = spark.createDataFrame([
        (1, "http://good.org/fr/1", link.format("friend.io"), 1), (2, "http://friend.io/1", "<a href='/own'>", 1),
        (3, "http://bad.net/1", None, 1), (4, "http://spam.io/1", link.format("bad.net"), 1), (5, "http://lonely.io/1", "", 1)], COLUMNS)
    got = {r.page_id: r.verdict for r in filter_urls(pages).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_a_host_is_judged_by_the_share_of_its_blocked_pages(spark):
    pages = [(0, "http://large.example.com/de/1", None, 1), *((i, f"http://large.example.com/en/{i}", None, 1) for i in range(1, 50)),
             (50, "http://bad.example.com/en/1", None, 1), *((i, f"http://bad.example.com/de/{i}", None, 1) for i in range(51, 60))]
    got = {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(pages, COLUMNS)).collect()}
    assert {i for i, v in got.items() if v == "block"} == {0, *range(50, 60)}


def test_many_hosts_that_link_to_a_blocked_one_are_blocked(spark):
    pages = [(0, "http://bad.net/1", None, 1), *((i, f"http://spam{i}.io/1", "<a href='http://bad.net/1'>", 1) for i in range(1, 40))]
    assert {r.verdict for r in filter_urls(spark.createDataFrame(pages, COLUMNS)).collect()} == {"block"}


def test_propagation_equals_the_power_method(spark):
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 1}
    got = {r.host: r.score for r in propagate(spark.createDataFrame([(*k, v) for k, v in links.items()], "source string, target string, links long"),
                                              spark.createDataFrame([("trust", "a", 2)], "kind string, host string, weight long"), rounds=5).collect()}
    score = {"a": 1.0, "b": 0.0, "c": 0.0}
    for _ in range(5):
        score = {h: 0.15 * (h == "a") + 0.85 * sum(score[s] * n / sum(m for (x, _), m in links.items() if x == s) for (s, t), n in links.items() if t == h) for h in score}
    assert got == pytest.approx(score)


def test_report_over_the_pages_table(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = url_report(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = rule_of(urls[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or r.verdict)
