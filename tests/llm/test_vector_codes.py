"""Vector codes against plain k-means over all distances."""

import hashlib
import math
import random

import numpy as np

from tessera.llm import vector_codes as vc


def brute_force(rows, parts=4, entries=256, rounds=4):
    kept = {}
    for i, v, label in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = ([math.floor(1024 * x) for x in v], label)
    ids = sorted(kept)
    x = np.array([kept[i][0] for i in ids], np.int64).reshape(len(ids), parts, -1)
    codes, books, errors = [], [], 0
    for k in range(parts):
        book = x[:entries, k].copy()
        for step in range(rounds + 1):
            d = ((x[:, k, None] - book[None]) ** 2).sum(axis=2)
            code = d.argmin(axis=1)
            if step < rounds:
                for e in set(code.tolist()):
                    members = x[code == e, k]
                    book[e] = members.sum(axis=0) // len(members)
        codes.append(code)
        books.append(book)
        errors = errors + d.min(axis=1)
    by_label = {}
    for i, e in zip(ids, errors):
        by_label[kept[i][1]] = by_label.get(kept[i][1], 0) + e
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.reshape(-1)).encode()).hexdigest()
    return {(i, "".join(f"{c[n]:02x}" for c in codes), errors[n], by_label[kept[i][1]], digest) for n, i in enumerate(ids)}


def write_embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def as_floats(v):
    return v and [None if x is None else float(np.float32(x)) for x in v]


def made_up_rows(n, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(12)]
    rows = [(i, as_floats([rng.gauss(c, 0.1) for c in rng.choice(centres)]), rng.choice([0, 0, 1, None])) for i in range(10, n)]
    return rows + [(0, None, 1), (1, [0.1] * 7 + [None], 1), (2, [math.nan] * 8, 1), (3, [math.inf] * 8, 0)] + [
        (n + k, rows[0][1], 5) for k in range(20)]


def test_equals_plain_k_means(spark, tmp_path):
    for n in (900, 60):
        rows = made_up_rows(n, n)
        got = vc.coded_embeddings(spark, write_embeddings(spark, tmp_path / str(n), rows)).collect()
        assert {tuple(r) for r in got} == brute_force(rows) and len(got) == len(set(got))


def test_bounds_hold_and_spare_most_scans():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (64, 6))
    x = (centres[rng.integers(0, 64, 3000)] + rng.integers(-30, 30, (3000, 6))).astype(np.float64)
    history = centres[None].astype(np.int64)
    code, low, stamp = (np.zeros(s, np.int64) for s in (3000, (3000, 8), (3000, 8)))
    for _ in range(5):
        vc.reassign(x, history, code, low, stamp)
        distances = np.sqrt(((x[:, None] - history[stamp.max()][None]) ** 2).sum(axis=2))
        assert (code == distances.argmin(axis=1)).all()
        history = np.concatenate([history, history[-1:] + rng.integers(-3, 4, history[-1:].shape)])
    assert (stamp == 0).mean() > 0.5


def test_empty_table_and_other_lengths(spark, tmp_path):
    assert vc.coded_embeddings(spark, write_embeddings(spark, tmp_path / "none", [(1, None, 1)])).count() == 0
    rows = [(1, [0.5] * 4, 1), (2, [0.5] * 8, 1), (3, [0.25] * 4, None)]
    assert vc.coded_embeddings(spark, write_embeddings(spark, tmp_path / "mixed", rows)).count() == 2
