"""Source differences against a plain count over all words; texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import source_audit as audit


def brute_force(rows, min_docs, top):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(words)
        docs[lang].update(set(words))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]
        total = Counter()
        for s in names:
            total.update({w: uses[lang, s][w] for w in kept})

        def shares(count, kept=kept):
            n = sum(count[w] for w in kept)
            return {w: 1 + 1000000000 * (count[w] + 2) // (n + 2 * len(kept)) for w in kept}

        def ranked(part, items, limit=None):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
            return {(lang, s, part, item, value, k) for k, (item, value) in enumerate(items, 1)}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        q, by_source = shares(total), {s: shares(uses[lang, s]) for s in names}
        for s, p in by_source.items():
            out |= ranked("pair", [(r, sum(differ(p[w], o[w]) for w in kept)) for r, o in by_source.items() if r != s])
            out |= ranked("term", [(w, differ(p[w], q[w])) for w in kept if uses[lang, s][w] and p[w] > q[w]], top)
    return out


def made_up_rows(seed, n=300):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßΩ", k=rng.randrange(1, 5))) for _ in range(150)]
    rows = [(None, None, None), ("", "xx", "empty"), ("only once", "xx", "b"), ("123 _", "en", "digits"), (None, "yy", "a")]
    for _ in range(n):
        chosen = rng.choices(words[:rng.choice([20, 80, 150])], k=rng.randrange(0, 60))
        text = rng.choice([" ", "\n", "1", "_"]).join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in chosen)
        rows.append((text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "É", None])))
    return rows


def answers(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_count(spark, seed):
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    got = audit.audit_sources(df).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(rows, 10, 10)


def test_words_that_share_a_digest_are_split(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    assert answers(audit.audit_sources(df, bits=5)) == brute_force(rows, 10, 10)


def test_clashing_digests_come_apart():
    data = np.frombuffer(b"ab cd ab CD", np.uint8)
    starts, ends = np.array([0, 3, 6, 9]), np.array([2, 5, 8, 11])
    first = audit.digests(data, starts, ends, [], bits=1)
    split = audit.digests(data, starts, ends, [first], bits=1)
    assert split[0] == split[2] and split[1] == split[3] and split[0] != split[1]


def test_odd_columns_and_empty_table(spark):
    rows = [("a b", "en", "s", "x", 1), ("a c", "en", "t", None, 2)]
    df = spark.createDataFrame(rows, "text string, lang string, source string, digest string, n int")
    got = answers(audit.audit_sources(df, min_docs=2))
    assert got == {("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1)}
    assert audit.audit_sources(df.limit(0)).count() == 0
