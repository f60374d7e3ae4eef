"""Address verdicts against rules tried one by one, on made-up addresses."""

from __future__ import annotations

import random

from ordermart.llm import url_filters

SITES = {"net/": "block", "example.net/en/": "allow", "Example.com/de/": "block", "org/fr/": "allow", "shop.test": "block",
         "example.net/en/Ab": "block"}
ODD = [None, "", "no address", "://", "http://", "http://net", "http://net/", "HTTP://EXAMPLE.NET/en/", "a://b.net/en/x",
       "http://example.net/en", "http://example.net/EN/", "http://x.example.net/en/Ab?q=/fr/", "http://example.net/en/ab",
       "http://notexample.com/de/1", "http://a.example.com/de/", "http://x.org?u=http://y.net/", "http://x.org#/fr/",
       "http://sub.shop.test", "http://shop.test/x", "http://shop.testing/x", "http://é.org/fr/ü", "http://a.org/fr/\nb",
       "http://www.casino-x.example/1", "http://supercasino.example/1", "http://a.b/Login?x", "http://a.b/login-page",
       "http://a.b/logins", "http://user@net:80/", "http://a.b/x/adserver", "http://a.b/c.ads", "http://a.b/tmp12zz9/q"]


def _expected(url: str | None, patterns: dict[str, str]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest
    for sign in "/?#":
        host = host.split(sign)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join([c.lower() if c.isascii() else c for c in host])
    fits = []
    for site, verdict in SITES.items():
        name, slash, start = site.partition("/")
        if f".{host}".endswith(f".{name.lower()}") and path.startswith(slash + start):
            fits.append((len(site), site, verdict))
    if fits:
        _, rule, verdict = max(fits)
        return host, path, rule, verdict, None
    text = "".join([c.lower() if c.isascii() else c for c in host + path])
    found = [(len(p), p, v) for p, v in patterns.items() if _matches(p.lower(), text, 0, True)]
    _, pattern, verdict = max(found, default=(0, None, "allow"))
    return host, path, None, verdict, pattern


def _matches(pattern: str, text: str, at: int, anywhere: bool) -> bool:
    """Whether the pattern is found from ``at`` on, tried sign by sign."""
    if anywhere:
        return any(_matches(pattern, text, k, False) for k in range(at, len(text) + 1))
    if not pattern:
        return True
    sign, rest = pattern[0], pattern[1:]
    if sign == "*":
        return _matches(rest, text, at, True)
    if sign == "^":
        other = at < len(text) and not (text[at].isascii() and text[at].isalnum())
        return (at in (0, len(text)) and _matches(rest, text, at, False)) or (other and _matches(rest, text, at + 1, False))
    return text[at: at + 1] == sign and _matches(rest, text, at + 1, False)


def test_verdicts_equal_rules_tried_one_by_one(spark):
    patterns = url_filters.PATTERNS | {"tmp*9/": "block", "b/x": "allow", "*": "allow"}
    pick = random.Random(3).choice
    made = ["".join([pick(["http://", "://", ""]), pick(["", "www.", "ads.", "Casino-"]), pick(["example", "x", "shop"]),
                     pick([".net", ".com", ".org", ".test", ""]), pick(["/en/", "/de/", "/fr/", "?", "#", "", "/EN/"]),
                     pick(["cart/", "Ab", "b/x", "", "pills", "xxx."])]) for _ in range(300)]
    urls = [*ODD, *made, ODD[8], ODD[8], None]
    rows = [(i % 320, u, "clash", i) for i, u in enumerate(urls)] + [(None, ODD[9], "", 0), (7, ODD[7], "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, word string, place long")
    found = url_filters.judge_addresses(pages, SITES, patterns)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict", "pattern"]
    assert sorted(map(repr, map(tuple, found.collect()))) == \
        sorted([repr((r[0], *_expected(r[1], patterns))) for r in rows])


def test_no_pages(spark):
    assert url_filters.judge_addresses(spark.createDataFrame([], "page_id long, url string"), SITES).count() == 0


def test_runs_without_python_workers(spark):
    plan = url_filters.judge_addresses(spark.range(3).selectExpr("id page_id", "'http://a.net/' url"), SITES) \
        ._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
