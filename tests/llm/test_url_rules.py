"""Url rules against a plain scan of the rule list."""

from mailstats.llm import url_rules as U

RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("both.net", "/", "allow"), ("both.net", "/", "block"), (None, "/", "block"),
         ("plain.org", None, "block")]
URLS = ["http://a.example.com/en/1", "https://WWW.Example.com/en/2?q=/es/", "http://example.com/en", "http://example.com",
        "http://x.net/es/#top", "http://x.net?u=/es/", "http://both.net/", "http://notexample.com/en/", "ftp://plain.org",
        "http://sub.plain.org/x", "no scheme", "", None, "http://", "http://é.com/é?", "://.com/", "http://a.b.c.d.net/es/",
        "http://x.net/es/#top"]


def plain(url):
    host, path = U.url_parts(url)
    best, blocked = None, False
    for rule_host, rule_path, verdict in RULES:
        if not rule_host:
            continue
        rule = (rule_host.lower(), rule_path or "")
        if (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1]):
            if best is None or len("".join(rule)) > len(best):
                best, blocked = "".join(rule), verdict == "block"
            elif "".join(rule) == best:
                blocked |= verdict == "block"
    return host, path, best, "block" if blocked else "allow"


def judged(spark, urls, **extra):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = U.judge_urls(pages, U.rule_table(spark, RULES))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    return {row[0]: tuple(row[1:]) for row in found.collect()}


def test_longest_rule_decides(spark):
    assert judged(spark, URLS) == {k: plain(u) for k, u in enumerate(URLS)}
    assert judged(spark, []) == {}


def test_long_lists_are_looked_up_in_parts(spark, monkeypatch):
    monkeypatch.setattr(U, "KEYS_PER_CASCADE", 3)
    assert judged(spark, URLS) == {k: plain(u) for k, u in enumerate(URLS)}


def test_cascade_is_exact_for_the_corpus(spark):
    inside, outside = [f"in{k}.com/" for k in range(2000)], [f"out{k}.com/" for k in range(50_000)]
    keys = U.rule_digests(spark.createDataFrame([(k,) for k in inside], "key string"))
    others = U.rule_digests(spark.createDataFrame([(k,) for k in outside], "key string"))
    levels = U.cascade(keys, others.unionByName(keys))
    assert len(levels) > 1
    assert U.listed(levels, U.digests(inside)).all() and not U.listed(levels, U.digests(outside)).any()
    assert sum(len(bits) for bits in levels) * 8 < 3 * len(inside)
