"""Phrase matches against a plain search of every position; texts are made up for the tests."""

import random
import re

from tessera.llm import phrase_index as pi


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, size):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for k in range(max(1, len(p) - size + 1) if p else 0):
                run = p[k:k + size]
                for s in range(len(w) - len(run) + 1):
                    if w[s:s + len(run)] == run:
                        hit |= set(range(s, s + len(run)))
                        found.add(str(item))
        out.append((i, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


def test_equals_plain_search(spark):
    rng = random.Random(6)
    few, many = ["a", "b", "É", "é"], [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(rng.choice([few, many]), k=rng.choice([1, 2, 5, 6, 12])))) for i in range(25)]
    items += [(25, None), (26, " -- "), (3, "the same Id")]
    docs = [(1, None), (2, ""), (3, "..."), (4, "THE SAME id"), (4, "THE SAME id"), (None, "the same-id"), (None, "x the same id")]
    for i in range(5, 60):
        text = rng.choices(few + many, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = words(rng.choice(items)[1])
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs.append((99, "a b " * 3000))
    got = pi.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"), size=5).drop("digest").collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(docs, items, 5)


def test_proximity(spark):
    texts = [(1, "x one two extra three four y"), (2, "one two three four"), (3, "one two and so much more until three four")]
    df = spark.createDataFrame(texts, "id long, text string").selectExpr("id", "xxhash64(text) digest", "text")
    phrases = pi.item_phrases(spark.createDataFrame([(7, "one two three four")], "item_id long, text string"), "item_id", "text")
    got = {(r.id, r.exact) for r in pi.phrase_matches(df, phrases, slop=2).collect()}
    assert got == {(1, False), (2, True)}


def test_proximity_at_the_beginning_of_a_text(spark):
    """The rarest word, "two", comes first, so the phrase would start before the text."""
    texts = [(1, "two one three four one one"), (2, "two one three x x x four one one")]
    df = spark.createDataFrame(texts, "id long, text string").selectExpr("id", "xxhash64(text) digest", "text")
    phrases = pi.item_phrases(spark.createDataFrame([(7, "one two three four")], "item_id long, text string"), "item_id", "text")
    assert {(r.id, r.exact) for r in pi.phrase_matches(df, phrases, slop=2).collect()} == {(1, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, items string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in pi.contamination(docs, items).drop("digest").collect()] == [(1, 2, 0, [], False)]
    assert pi.contamination(docs.limit(0), items).count() == 0
