"""Repeated passages in texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from tessera.llm import chunk_dedup as cd


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghioué", k=rng.randrange(1, 9))) for _ in range(n))


def test_gear_hash_equals_the_rolling_rule():
    data = np.frombuffer(random.Random(1).randbytes(300), np.uint8)
    h, want = 0, []
    for b in data:
        h = ((h << 1) + int(cd.GEAR[b])) & 0xFFFFFFFF
        want.append(h)
    assert cd.gear_hashes(data).tolist() == want
    near = [all(want[i] < x for x in want[i - 20:i]) and all(want[i] <= x for x in want[i + 1:i + 21]) for i in range(20, 280)]
    assert cd.smallest_nearby(cd.gear_hashes(data))[20:280].tolist() == near


def test_chunks_depend_on_nearby_text_only():
    rng = random.Random(2)
    text = prose(rng, 2000)
    moved = prose(rng, 7) + " inserted " + text[:4000] + " again " + text[4000:]
    a, b = (set(cd.chunk_texts(pa.array(["other", t, None]))[0].tolist()) for t in (text, moved))
    assert len(a - b) <= 6 and len(a) > 150
    for _ in range(300):  # the texts around it in a batch change nothing
        short, other = prose(rng, rng.randrange(1, 60)), prose(rng, 40)
        digests, _, _, _, first = cd.chunk_texts(pa.array([other, short, other[::-1]]))
        assert digests[first[1]:first[2]].tolist() == cd.chunk_texts(pa.array([short]))[0].tolist()


def test_planted_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    passages = [prose(rng, 55) for _ in range(30)]
    licence = "Licensed under the Example License, Version 2.0."
    rows, holders = [], {}
    for i in range(200):
        parts = [prose(rng, rng.randrange(5, 120)), licence, prose(rng, rng.randrange(5, 120))]
        if i % 2:
            k = rng.randrange(30)
            parts.insert(rng.choice([0, 3]), passages[k])  # never beside the licence, which is shared too
            holders.setdefault(k, []).append(i)
        rows.append((i, rng.choice(["\n", " "]).join(parts), "x"))
    df = spark.createDataFrame(rows, "doc_id long, text string, repeats string").repartition(4)
    got = {r.doc_id: r for r in cd.cut_repeated_passages(df).collect()}
    shared = {i: k for k, ids in holders.items() if len(ids) > 1 for i in ids}
    assert len(got) == 200
    for i, text, _ in rows:
        keeps = i not in shared or i == min(holders[shared[i]])
        assert got[i].repeats == (i in shared)
        assert (got[i].text == text and got[i].n_removed == 0) if keeps else (
            passages[shared[i]] not in got[i].text and 25 <= got[i].n_removed <= 55 and licence in got[i].text)


def test_odd_rows(spark):
    long = prose(random.Random(4), 80)
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, long), (4, "no " * 30_000), (5, "n" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text, r.n_removed) for r in cd.cut_repeated_passages(df).collect()), key=lambda r: r[0])
    assert got == [(0, "", 80), (1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (4, "no " * 30_000, 0), (5, "n" * 100_000, 0)]
    assert cd.cut_repeated_passages(df.limit(0)).count() == 0
