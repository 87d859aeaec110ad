"""URL parts, listed rules and mined rules on URLs made up for the tests."""

import collections
import itertools
import random

import pytest

from tessera.llm import url_rules as ur


@pytest.fixture(scope="module")
def judged(spark):
    urls = {
        "HTTP://WWW.A-b.Net/En?x=/y": ("www.a-b.net", "/En", "net/", "block"),
        "https://m.example.net/en/1#top": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/end": ("example.net", "/end", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"), "https://x.org/fr": ("x.org", "/fr", None, "allow"),
        "https://net": ("net", "", None, "allow"), "x://b.c?d://e/f": ("b.c", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "https://casino.shop.org/win": ("casino.shop.org", "/win", None, "block"),
        "https://casino.shop.org/news": ("casino.shop.org", "/news", None, "allow"),
    }
    train = [f"https://{h}.b.net/{p}/{i}" for i in range(30) for h, p in (("casino", "win"), ("casino", "win"), ("blog", "x"))]
    train += [f"https://{h}.example.net/en/{p}/{i}" for i in range(30) for h, p in (("casino", "news"), ("blog", "win"), ("blog", "x"))]
    rows = [(i, u, "x") for i, u in enumerate([*urls, *urls, *train])]
    got = ur.judge_urls(spark.createDataFrame(rows, "page_id long, url string, Verdict string")).collect()
    return urls, got, len(rows)


def test_parts_rules_and_verdicts(judged):
    urls, got, n = judged
    assert len(got) == n
    for r in got:
        if r.url in urls:
            assert (r.host, r.path, r.rule, r.verdict) == urls[r.url], r.url


def test_no_labels_and_no_rows(spark):
    df = spark.createDataFrame([(1, "https://a.org/x")], "page_id long, url string")
    assert [r.verdict for r in ur.judge_urls(df).collect()] == ["allow"]
    assert [r.verdict for r in ur.judge_urls(df, rules={}).collect()] == ["allow"]
    assert ur.judge_urls(df.limit(0)).count() == 0


def brute_force(rows, support, confidence, lift):
    """All token sets that mean "block", from counts over every subset of every row."""
    count = {}
    for tokens, rule, label in rows:
        for k in range(1, len(tokens) + 1):
            for some in itertools.combinations(sorted(tokens), k):
                count.setdefault(some, []).append((rule, label))
    blocked = [r for _, r, label in rows if label == "block"]
    out = set()
    for some, found in count.items():
        by = collections.Counter(rule for rule, label in found if label == "block")
        often = [r for r, n in by.items() if n >= support * len(rows)]
        if len(often) >= min(2, len(set(blocked))) and sum(by.values()) >= max(confidence, lift * len(blocked) / len(rows)) * len(found):
            out.add(some)
    return out


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        bad = rng.random() < 0.5
        tokens = {t for t in "abcdef" if rng.random() < 0.4} | ({"v", "w", "x", "y"} if bad and rng.random() < 0.4 else {"x"})
        rows.append((sorted(tokens), rng.choice(["r1", "r2"]) if bad else "r3", "block" if bad else "allow"))
    df = spark.createDataFrame(rows, "tokens array<string>, rule string, label string")
    got = {tuple(r.tokens) for r in ur.mine_rules(df).collect()}
    assert got == brute_force(rows, ur.SUPPORT, ur.CONFIDENCE, ur.LIFT) and any(len(t) > 3 for t in got)


def test_words_of_listed_rules_block_no_other_host(spark):
    urls = [f"https://{h}/{p}/{i}" for i in range(40) for h, p in
            [("a.net", "de"), ("a.net", "es"), ("b.example.com", "de"), ("b.example.net", "en"), ("c.org", "de"), ("c.org", "es")]]
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, mined string")
    got = {r.verdict for r in ur.judge_urls(df).filter("host = 'c.org'").collect()}
    assert got == {"allow"}
