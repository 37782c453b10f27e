import numpy as np

from loanscope.llm.url_filter import judge_urls


def judged(spark, pages, **options):
    rows = [(i, url, html, "host") for i, (url, html) in enumerate(pages)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, trust string"), **options)
    return {r.page_id: r for r in found.collect()}


def test_longest_rule_decides(spark):
    urls = [
        ("https://WWW.Example.com/en/1?x", "allow", "www.example.com/en/"),
        ("http://m.example.com/en/", "block", "example.com/en/"),
        ("http://notexample.com/en/", "allow", "com/"),
        ("http://example.com", "allow", None),
        ("ftp://a.net/fr/x#y", "block", "net/fr/"),
        ("a.net/fr/x", "allow", None),
        (None, "allow", None),
    ]
    found = judged(spark, [(url, None) for url, _, _ in urls])
    assert [(found[i].verdict, found[i].rule) for i in range(len(urls))] == [(v, r) for _, v, r in urls]
    assert (found[0].host, found[0].path) == ("www.example.com", "/en/1")
    assert (found[3].host, found[3].path, found[6].host) == ("example.com", "", "")


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    rules = (("block", "bad.org/"), ("allow", "good.org/"))
    pages = [
        ("http://bad.org/", '<a href="http://victim.org/">'),
        ("http://good.org/", '<a href="https://friend.org/x">'),
        ("http://farm.org/", "<a href='//bad.org/1'> <a href=http://farm.org/2>"),
        ("http://friend.org/", '<a href="http://bad.org/"> <a href="http://good.org/">'),
        ("http://victim.org/", "no links"),
    ]
    found = judged(spark, pages, rules=rules)
    assert [found[i].verdict for i in range(5)] == ["block", "allow", "block", "allow", "allow"]


def test_scores_equal_those_of_the_linear_system(spark):
    """A long chain that ends at a blocked host, and hosts that link in a circle and to it."""
    chain = [(i, i + 1) for i in range(12)]
    circle = [(20, 21), (21, 22), (22, 20), (20, 12), (21, 12)]
    pages = [(f"http://h{a}.org/", f'<a href="//h{b}.org/">') for a, b in chain + circle]
    found = judged(spark, [*pages, ("http://h12.org/", None)], rules=(("block", "h12.org/"), ("allow", "h0.org/")))
    hosts = sorted({h for edge in chain + circle for h in edge})
    shares = np.zeros((len(hosts), len(hosts)))
    for a, b in chain + circle:
        shares[hosts.index(a), hosts.index(b)] = 1 / sum(s == a for s, _ in chain + circle)
    seeds = [np.array([float(h == seed) for h in hosts]) for seed in (12, 0)]
    distrust = np.linalg.solve(np.eye(len(hosts)) - 0.85 * shares, seeds[0])
    trust = np.linalg.solve(np.eye(len(hosts)) - 0.85 * shares.T, seeds[1])
    for row in found.values():
        place = hosts.index(int(row.host[1:-4]))
        assert abs(row.distrust - distrust[place]) < 1e-3 and abs(row.trust - trust[place]) < 1e-3
    assert distrust[0] > 0.1


def test_very_long_urls_and_pages(spark):
    found = judged(spark, [("http://a.net/fr/" + "x" * 500_000, "<a href=//b.net/>" * 50_000), ("http://b.net/", "")])
    assert (found[0].verdict, len(found[0].path)) == ("block", 500_004)


def test_no_pages(spark):
    assert judged(spark, []) == {}
