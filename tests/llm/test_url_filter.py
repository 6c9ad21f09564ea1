"""URL verdicts: parsing and rules case by case, and the models on held-out URLs."""

import math
from collections import Counter

from attrition.llm.url_filter import filter_urls, gram_scores


def test_rules_and_parts(spark):
    cases = {
        "http://WWW.Example.NET/en/1?x=/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1#top": ("example.net", "/de/1", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/?u=http://y.net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "http://x.org?/fr/": ("x.org", "", None, None),
        "x.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, 1) for u in [*cases, *cases]], "url string, host int")
    rows = filter_urls(df).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        host, path, rule, verdict = cases[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") and verdict in (None, row.verdict)
    assert filter_urls(df.limit(0)).count() == 0


def test_models_generalise(spark):
    """Made-up hosts: those without a rule resemble one kind of the ruled ones."""
    urls = [f"http://{name}{i}.{site}/p/{i}" for i in range(40) for name, site in (("casino-win", "bad"), ("library", "good"))]
    new = {"http://casino-wins.info/p/7": "block", "http://libraries.info/p/7": "allow"}
    rules = [("block", "bad", "/"), ("allow", "good", "/")]
    result = filter_urls(spark.createDataFrame([(u,) for u in [*urls, *new]], "url string"), rules=rules)
    assert {r.url: r.verdict for r in result.collect() if r.url in new} == new


def test_smoothing_equals_direct_recursion(spark):
    counts = {"abc": (3, 0), "bbc": (1, 2), "aba": (0, 5), "cbc": (0, 0)}

    def chance(gram, kind):
        if not gram:
            return 1 / 256
        number = sum(c[kind] for g, c in counts.items() if g.endswith(gram))
        total = sum(n for part, n in Counter({(g, g[3 - len(gram) : 2]): c[kind] for g, c in counts.items()}).items() if part[1] == gram[:-1])
        return (number + 2 * chance(gram[1:], kind)) / (total + 2)

    df = spark.createDataFrame([(g, *c) for g, c in counts.items()], "gram string, allowed long, blocked long")
    for row in gram_scores(df, 2, 2.0).collect():
        assert math.isclose(row.difference, math.log(chance(row.gram, 0) / chance(row.gram, 1)), rel_tol=1e-9)
