"""URL rules against regular expressions and plain string tests."""

import random
import re

from riverbed.llm.url_rules import DEFAULT, RULES, GlobSet, judge_urls


def test_globs_equal_regular_expressions():
    rng = random.Random(4)
    patterns = ["".join(rng.choices(["a", "b", "/", "*", "**", "."], k=rng.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rng.choices("ab/.", k=rng.randint(0, 12))) for _ in range(500)]
    got = GlobSet(patterns).match([t.encode() for t in texts])
    for k, pattern in enumerate(patterns):
        regex = re.compile("".join(".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.findall(r"\*\*|.", pattern)), re.S)
        assert [bool(regex.fullmatch(t)) for t in texts] == got[:, k].tolist(), pattern


def plain(url):
    if not url or "://" not in url:
        return "", "", None, DEFAULT
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (not best or len(rule) > len(best[0])):
            best = (rule, verdict)
    return (host, path, *(best or (None, DEFAULT)))


def test_rules_on_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://ORG", "http://org/", "https://a.Example.org/es/x?q=1", "http://example.org/en/12#t",
            "http://notexample.org/es/", "http://example.org/EN/1", "http://x.com/de/", "http://x.com/fr", "http://com/fr/a/b?c/d", "http://É.com/de/ü",
            "http://example.net/x.org/", "http://a.org?x", "x://y.com/de/://z", "http://a.com:80/de/", "http://a.com/de/" + "z" * 100_000, "http://a.org/\nb"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(df).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls + urls)}
    assert judge_urls(df.limit(0)).count() == 0
    assert judge_urls(df, rules=[]).where("rule is not null").count() == 0
