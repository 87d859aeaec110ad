"""Near-duplicate groups against a brute-force comparison of all pairs; texts are made up for the tests."""

import random
import re

import numpy as np

from tessera.llm import near_duplicates as nd


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_up_texts(rng, groups=12, copies=12):
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 6))) for _ in range(300)]
    texts = ["", " \n", "one", "ONE", "one two", "ÉA b c d e", "éa b c d e", None]
    for _ in range(groups):
        base = rng.choices(words, k=rng.randrange(10, 200))
        for _ in range(copies):
            edited = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.08]) else rng.choice(words) for w in base]
            texts.append(rng.choice([" ", "\n", "  "]).join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def answers(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = made_up_texts(random.Random(1))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert answers(nd.near_duplicates(df, words=4)) == brute_force(rows, 4, 80)


def test_hot_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(nd, "BIN_ELEMENTS", 700)
    rows = made_up_texts(random.Random(2), groups=3, copies=50)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert answers(nd.near_duplicates(df)) == brute_force(rows, 5, 80)


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "y"), (2, "A b c d e f", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in nd.near_duplicates(df).collect()))
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(5)
    a = rng.integers(1, 1 << 62, 300, dtype=np.uint64)
    errors = []
    for shared in (60, 150, 240):
        for trial in range(30):
            b = np.concatenate([a[:shared], rng.integers(1, 1 << 62, 300 - shared, dtype=np.uint64)])
            x = np.concatenate([a, b]) ^ np.uint64(trial)
            s = nd.superminhash(x, np.repeat([0, 1], 300), 2)
            errors.append((s[0] == s[1]).mean() - shared / (600 - shared))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04
