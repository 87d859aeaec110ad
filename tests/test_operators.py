"""Operators checked against brute force on small inputs built here, odd rows included."""

from __future__ import annotations

import collections
import itertools
import random
import re
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.logs import split_parsed
from tessera.operators import graph, ml, ordered, ranges, signals, spectra
from tessera.operators.joins import range_join
from tessera.plans import people
from tessera.sources import text
from tessera.sources.tables import SCHEMAS


def _ts(sec: int) -> datetime:
    return datetime.fromtimestamp(sec, tz=timezone.utc)


def test_rank_decayed_sum_brute_force(spark):
    rnd = random.Random(5)
    rows = [(u, rnd.randint(1, 5)) for u in range(20) for _ in range(rnd.randint(1, 12))]
    df = spark.createDataFrame(rows, "user_id long, rating int")
    got = {r.user_id: r.total for r in ordered.rank_decayed_sum(df, "user_id", "rating").collect()}
    for u in set(x[0] for x in rows):
        vals = sorted((v for uu, v in rows if uu == u), reverse=True)
        assert got[u] == sum(max(v - k, 0) for k, v in enumerate(vals))


def test_concordant_gap_sum_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for u in range(15):
        for _ in range(rnd.randint(1, 25)):
            # few distinct seconds so equal times and buckets are exercised
            rows.append((u, 1_600_000_000 + rnd.choice([0, 5, 3600, 3605, 7300, 90000]) + rnd.randint(0, 3),
                         rnd.randint(1, 5)))
    df = spark.createDataFrame(rows, "user_id long, x long, v int")
    adaptive = {r.user_id: r.total for r in ordered.concordant_gap_sum(df, "user_id", "x", "v").collect()}
    got = {r.user_id: r.total for r in ordered.concordant_gap_sum(df, "user_id", "x", "v", bucket=3600).collect()}
    assert adaptive == got
    for u in set(r[0] for r in rows):
        pts = [(x, v) for uu, x, v in rows if uu == u]
        want = sum(xj - xi for (xi, vi), (xj, vj) in itertools.permutations(pts, 2) if xi < xj and vi <= vj)
        assert got[u] == want


def test_global_row_number_and_folds(spark):
    rnd = random.Random(11)
    keys = rnd.sample(range(10_000), 503)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.pos for r in ordered.global_row_number(df, ["k"], num_partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    folds = {r.k: r.fold for r in ordered.equal_folds(df, ["k"], 5).collect()}
    sizes = [sum(1 for f in folds.values() if f == i) for i in range(5)]
    assert sizes == [101, 101, 101, 100, 100]
    assert all(folds[a] <= folds[b] for a, b in zip(sorted(keys), sorted(keys)[1:]))


def test_top_n_per_group_exact_with_hot_group(spark):
    rows = [(0, i) for i in range(500)] + [(g, i) for g in range(1, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = sorted(tuple(r) for r in ordered.top_n_per_group(df, ["g"], [F.col("v").desc()], 4, salt_buckets=5)
                 .select("g", "v", "rank").collect())
    want = sorted([(0, 499 - k, k + 1) for k in range(4)] + [(g, 2 - k, k + 1) for g in range(1, 5) for k in range(3)])
    assert got == want


def test_count_range_sums_brute_force(spark):
    rnd = random.Random(13)
    rows = [(d, t, rnd.choice([0, 1, 2, 3, 5, 8, -1])) for d in range(3) for t in range(60)]
    df = spark.createDataFrame(rows, "d long, t int, x long")
    got = {r.d: r.n for r in ranges.count_range_sums(df, "d", "t", "x", 10, 14).collect()}
    for d in range(3):
        x = [v for dd, _, v in sorted(rows) if dd == d]
        want = sum(1 for i in range(len(x)) for j in range(i, len(x)) if 10 <= sum(x[i:j + 1]) <= 14)
        assert got[d] == want


def test_count_range_sums_over_blocks_and_flat_series(spark):
    rnd = random.Random(14)
    for lo, hi in [(10, 14), (-3, 60), (0, 0), (5, 5)]:
        x = [rnd.choice([0, 1, 2, 3, 5, 8, -4]) for _ in range(90)]
        df = spark.createDataFrame([(1, t, v) for t, v in enumerate(x)], "d long, t int, x long")
        want = sum(lo <= sum(x[i:j + 1]) <= hi for i in range(90) for j in range(i, 90))
        assert [r.n for r in ranges.count_range_sums(df, "d", "t", "x", lo, hi, block=16).collect()] == [want]
    n = 1_000_000
    flat = spark.range(n).select(F.lit(7).alias("d"), "id", F.lit(0).alias("x"))
    assert [tuple(r) for r in ranges.count_range_sums(flat, "d", "id", "x", 0, 0).collect()] == [(7, n * (n + 1) // 2)]


def test_range_join_half_open_and_overlapping(spark):
    pts = spark.createDataFrame([(1, t) for t in range(0, 30)], "k long, t int")
    iv = spark.createDataFrame([(1, 0, 5, 10), (1, 1, 8, 20), (1, 2, 29, 31)], "k long, label int, lo int, hi int")
    got = sorted((r.label, r.t) for r in range_join(pts, iv, ["k"], "t", "lo", "hi", bucket=4).collect())
    want = sorted([(0, t) for t in range(5, 10)] + [(1, t) for t in range(8, 20)] + [(2, 29)])
    assert got == want


# A directed graph of 11 vertices with known strongly connected components.
ARCS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (7, 6), (7, 8), (8, 9), (9, 7), (10, 10)]


def _reach(adj, s):
    seen, stack = {s}, [s]
    while stack:
        for n in adj.get(stack.pop(), []):
            if n not in seen:
                seen.add(n)
                stack.append(n)
    return seen


def test_components_against_brute_force(spark):
    verts = spark.createDataFrame([(v,) for v in range(1, 12)], "id long")
    edges = spark.createDataFrame(ARCS, "src long, dst long")
    cc = {r.id: r.component for r in graph.connected_components(verts, edges).collect()}
    und: dict[int, list] = {}
    for a, b in ARCS:
        und.setdefault(a, []).append(b)
        und.setdefault(b, []).append(a)
    assert cc == {v: min(_reach(und, v)) for v in range(1, 12)}
    scc = {r.id: r.component for r in graph.strong_components(verts, edges).collect()}
    adj: dict[int, list] = {}
    for a, b in ARCS:
        adj.setdefault(a, []).append(b)
    want = {v: min(u for u in range(1, 12) if u in _reach(adj, v) and v in _reach(adj, u)) for v in range(1, 12)}
    assert scc == want


def test_hop_distances_and_separation(spark):
    edges = spark.createDataFrame(ARCS, "src long, dst long")
    dist = {r.id: r.distance for r in graph.hop_distances(edges, 1, 10).collect()}
    assert dist == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}
    row = graph.degrees_of_separation(edges, 1, 6, 10).first()
    assert (row.depth, row.n_directions) == (5, 1)
    none = graph.degrees_of_separation(edges, 1, 7, 10).first()
    assert (none.depth, none.n_directions) == (None, 0)


def test_adjacency_parsing_odd_lines(spark):
    lines = spark.createDataFrame([("  5  6 6  7 ",), ("5",), ("",), ("   ",), ("8 5",)], "line string")
    assert sorted(tuple(r) for r in graph.parse_edges(lines).collect()) == [(5, 6), (5, 7), (8, 5)]
    assert {r.id: r.n for r in graph.connection_counts(lines).collect()} == {5: 3, 8: 1}
    names = spark.createDataFrame([('5 "A "B" C"',), ("6",), ('x "NO"',), ('5 "AA"',)], "line string")
    assert sorted(tuple(r) for r in graph.parse_names(names).collect()) == [(5, 'A "B" C'), (5, "AA")]


def test_access_log_parsing(spark):
    # Made-up log lines for the test: valid variants and broken ones.
    lines = [
        '10.0.0.1 - - [02/Mar/2026:10:00:00 -0700] "GET /a?x=1 HTTP/1.1" 200 512 "-" "agent"',
        'host.example - - [02/Mar/2026:10:00:00 +0130] "POST /b" 404 -',
        '::1 - - [02/Mar/2026:10:00:00 +0000] "GET /c HTTP/2.0" 301 7',
        'truncated - - [02/Mar/2026:10:00',
        '',
        '\x02junk - - [02/Mar/2026:10:00:00 +0000] "GET /\x01d HTTP/1.1" 200 3',
        '\x02not a log line',
    ]
    df = spark.createDataFrame([("f", x) for x in lines], "file_name string, line string")
    good, bad = split_parsed(df, ["file_name"])
    rows = {r.host: r for r in good.withColumn("sec", F.unix_seconds("ts")).collect()}
    assert set(rows) == {"10.0.0.1", "host.example", "::1", "\x02junk"}
    assert rows["\x02junk"].endpoint == "/\x01d" and rows["\x02junk"].content_size == 3
    assert rows["10.0.0.1"].sec == int(datetime(2026, 3, 2, 17, 0, tzinfo=timezone.utc).timestamp())
    assert rows["host.example"].sec == int(datetime(2026, 3, 2, 8, 30, tzinfo=timezone.utc).timestamp())
    assert rows["10.0.0.1"].endpoint == "/a?x=1" and rows["10.0.0.1"].protocol == "HTTP/1.1"
    assert rows["host.example"].protocol is None and rows["host.example"].content_size is None
    assert rows["::1"].status == 301 and rows["::1"].content_size == 7
    assert bad.count() == 3


def test_segments_match_numpy(spark):
    n, w, s = 37, 10, 4
    sig = spark.createDataFrame([(1, t, float(t)) for t in range(n)], "rec long, t int, value double")
    got = sorted((r.seg, r.pos, r.value) for r in signals.segment(sig, ["rec"], 1.0, 0.6, 10).collect())
    assert (w, s) == (10, 4)
    want = sorted((g, p, float(g * s + p)) for g in range((n - w) // s + 1) for p in range(w))
    assert got == want


def test_welch_matches_direct_dft():
    rng = np.random.default_rng(0)
    x = rng.normal(size=600)
    freqs, psd = spectra.welch(x, 20.0)
    nfft, length = 1024, 256
    w = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(length) / length)
    k = np.arange(nfft // 2 + 1)
    acc = np.zeros(len(k))
    starts = list(range(0, len(x) - length + 1, length // 2))
    for st in starts:
        seg = (x[st:st + length] - x[st:st + length].mean()) * w
        ang = 2 * np.pi * np.outer(k, np.arange(length)) / nfft
        acc += (seg @ np.cos(ang).T) ** 2 + (seg @ np.sin(ang).T) ** 2
    want = acc / len(starts) / (20.0 * (w ** 2).sum())
    want[1:-1] *= 2
    assert np.allclose(psd, want) and np.isclose(freqs[1], 20.0 / nfft)


def test_hann_smooth_and_xcorr(spark):
    vals = [(1, 0, i, float((i * 7) % 11)) for i in range(40)] + [(1, 1, i, None if i == 5 else 1.0) for i in range(40)]
    df = spark.createDataFrame(vals, "rec_day long, label int, idx int, value double")
    out = {(r.label, r.i): r.value for r in spectra.hann_smooth(df, ["rec_day", "label"]).collect()}
    x = np.array([float((i * 7) % 11) for i in range(40)])
    wgt = spectra.symmetric_hann(10)
    assert all(np.isclose(out[(0, i)], (x[i:i + 10] * wgt).sum()) for i in range(31))
    assert out[(1, 0)] is None and np.isclose(out[(1, 6)], 1.0)
    probes = spark.createDataFrame([(1, 0, [0, 1, 2], [1.0, 2.0, 1.0])], "probe_day long, label int, tx array<int>, x array<double>")
    cands = spark.createDataFrame([(7, list(range(6)), [0.0, 0.0, 1.0, 2.0, 1.0, 0.0]),
                                   (3, list(range(4)), [1.0, 0.0, 0.0, 0.0])],
                                  "candidate_day long, ty array<int>, y array<double>")
    best = spectra.best_xcorr(probes, cands).first()
    assert (best.candidate_day, best.lag, round(best.peak, 6)) == (7, 2, 6.0)


def test_unpivot_and_non_finite(spark):
    v = [float(c) for c in range(32)]
    v[3], v[17], v[30] = float("nan"), float("inf"), float("-inf")
    wide = spark.createDataFrame([(1, 0, v)], "rec_day long, t int, v array<double>")
    long = {(r.channel, r.label): r.value for r in signals.unpivot_wide(wide).collect()}
    assert long[(0, 3)] is None and long[(2, 1)] is None and long[(3, 6)] is None and long[(1, 2)] == 10.0
    kinds = {r.position: r.kind for r in signals.non_finite_cells(wide).collect()}
    assert kinds == {3: "nan", 17: "inf", 30: "-inf"}


@pytest.mark.parametrize("k", [0, 1, 2])
def test_neighbourhood_sums(spark, k):
    rng = np.random.default_rng(k)
    mat = rng.integers(0, 9, size=(9, 32)).astype(float)
    wide = spark.createDataFrame([(1, t, mat[t].tolist()) for t in range(9)], "rec_day long, t int, v array<double>")
    got = {(r.t, r.c): r.total for r in signals.neighbourhood_sums(wide, k).collect()}
    for t in range(9):
        for c in range(32):
            assert got[(t, c)] == mat[max(0, t - k):t + k + 1, max(0, c - k):c + k + 1].sum()


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_range_sums_with_updates(spark, block):
    rnd = random.Random(17)
    vals = [(1, p, float(rnd.randint(-3, 9))) for p in range(0, 40, 2)]  # sparse positions
    upd = [(1, 5, 4.0), (1, 6, -2.0), (1, 39, 1.0)]
    rngs = [(1, 0, 10), (1, 5, 5), (1, 3, 39), (1, 41, 50)]
    got = {(r.lo, r.hi): r.total for r in ranges.range_sums(
        spark.createDataFrame(vals, "k long, p int, v double"), spark.createDataFrame(upd, "k long, p int, v double"),
        spark.createDataFrame(rngs, "k long, lo int, hi int"), "k", "p", "v", block=block).collect()}
    arr = {}
    for _, p, v in vals + upd:
        arr[p] = arr.get(p, 0.0) + v
    for _, lo, hi in rngs:
        assert got[(lo, hi)] == sum(v for p, v in arr.items() if lo <= p <= hi)


@pytest.mark.parametrize("block", [1 << 16, 2])
def test_rectangle_sums(spark, block):
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 9, size=(6, 7)).astype(float)
    cells = spark.createDataFrame([(1, r, c, float(grid[r, c])) for r in range(6) for c in range(7)],
                                  "k long, r int, c int, v double")
    rects = [(1, 0, 0, 5, 0, 6), (1, 1, 2, 3, 1, 4), (1, 2, 3, 3, 6, 6)]
    df = spark.createDataFrame(rects, "k long, rect_id int, r0 int, r1 int, c0 int, c1 int")
    got = {r.rect_id: r.total for r in ranges.rectangle_sums(cells, df, "k", block=block).collect()}
    for _, i, r0, r1, c0, c1 in rects:
        assert got[i] == grid[r0:r1 + 1, c0:c1 + 1].sum()
    grid[2] = grid[:, 6] = grid[3, 1] = 0  # as if these cells were missing
    some = cells.filter("r != 2 and c != 6 and not (r = 3 and c = 1)")
    got = {r.rect_id: r.total for r in ranges.rectangle_sums(some, df, "k", block=block).collect()}
    assert got == {i: grid[r0:r1 + 1, c0:c1 + 1].sum() for _, i, r0, r1, c0, c1 in rects}


def test_corners_of_many_rectangles_are_not_broadcast(spark):
    cells = spark.createDataFrame([(1, r, r, 1.0) for r in range(4)], "k long, r int, c int, v double")
    rects = cells.select("k").distinct().select("k", F.explode(F.sequence(F.lit(0), F.lit(999))).alias("rect_id"), *[
        F.lit(x).alias(n) for n, x in {"r0": 0, "r1": 2, "c0": 1, "c1": 3}.items()])
    sums = ranges.rectangle_sums(cells, rects, "k")
    last_join = re.search(r"\w+Join", sums._jdf.queryExecution().executedPlan().toString())[0]
    assert last_join == "SortMergeJoin" and [tuple(r) for r in sums.groupBy("total").count().collect()] == [(2.0, 1000)]


def test_readers_and_small_functions(spark, tmp_path):
    from tessera.functions.arrays import argmax_class
    from tessera.operators.udf import apply_scalar_udf

    # Made-up dictionary and rating files for the test.
    (tmp_path / "items.txt").write_text("1|Alpha|x\n2|Beta\nbad|Gamma\n3\n\n9|Late\n", encoding="latin-1")
    names = sorted(tuple(r) for r in text.read_id_names(spark, str(tmp_path / "items.txt"), "|", "ISO-8859-1", 5).collect())
    assert names == [(1, "Alpha"), (2, "Beta")]
    (tmp_path / "r.dat").write_text("1::10::5::99\n2::11::3::98::extra\n3::x::1::5\n")
    schema = "user long, item long, rating int, ts long"
    from pyspark.sql import types as T
    rows = text.read_delimited(spark, str(tmp_path / "r.dat"), T._parse_datatype_string(schema), "::").collect()
    assert sorted((r.user, r.item, r.rating) for r in rows) == [(1, 10, 5), (2, 11, 3)]
    lines = spark.createDataFrame([("1,Ann,30",), ("2,Bob,x",)], "value string")
    typed = sorted(tuple(r) for r in text.typed_rows(lines, "id int, name string, age int").collect())
    assert typed == [(1, "Ann", 30), (2, "Bob", None)]
    arr = spark.createDataFrame([([0.1, 0.7, 0.7],), ([],)], "s array<double>")
    assert [r.p for r in arr.select(argmax_class("s").alias("p")).collect()] == [1, None]
    doubled = apply_scalar_udf(spark.createDataFrame([(2,)], "x int"), lambda x: x * 2, "int", ["x"], "y")
    assert doubled.first().y == 4


def _moments(x):
    x = x[~np.isnan(x)]
    m = x.mean()
    m2 = ((x - m) ** 2).mean()
    skew = ((x - m) ** 3).mean() / m2 ** 1.5 if m2 > 0 else None
    kurt = ((x - m) ** 4).mean() / m2 ** 2 - 3 if m2 > 0 else None
    return [m, float(np.median(x)), x.max(), x.min(), np.sqrt(m2), m2, x.max() - x.min(), skew, kurt]


def test_segment_features_brute_force(spark):
    rng = np.random.default_rng(1)
    n = 450  # three full 200-sample windows at a 100-sample step (10 s, 5 s overlap, 20 Hz)
    sig = rng.normal(size=(4, n))
    sig[1, 7] = np.nan  # a missing value inside the first window
    rows = [(1, 3, ch, t, None if np.isnan(sig[ch, t]) else float(sig[ch, t])) for ch in range(4) for t in range(n)]
    df = spark.createDataFrame(rows, "rec_day long, label int, channel int, t int, value double")
    segs = signals.segment(df, ["rec_day", "label", "channel"], 10, 5, 20)
    got = {r.seg: r.features for r in signals.segment_feature_table(segs, ["rec_day", "label"]).collect()}
    assert sorted(got) == [0, 1, 2]
    eps = 2.0 ** -52
    for seg in range(3):
        want = []
        for ch in range(4):
            x = sig[ch, seg * 100: seg * 100 + 200]
            stats = _moments(x)
            d1 = np.abs(np.diff(x))
            d2 = np.abs(x[2:] - x[:-2])
            mad1, mad2 = np.nanmean(d1), np.nanmean(d2)
            want += stats + [round(mad1, 2), round(mad2, 2), round(mad1 / (stats[4] + eps), 2),
                             round(mad2 / (stats[4] + eps), 2)]
        for g, w in zip(got[seg], want):
            assert (g is None and w is None) or np.isclose(g, w, rtol=1e-9, atol=1e-12)


def test_strong_components_of_long_chains_and_rings(spark):
    """Chains and rings longer than any fixed number of rounds would allow are labelled in full."""
    from tessera.operators.graph import strong_components

    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 100 + (i + 1) % 30) for i in range(30)] + [(5, 105), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    ids = spark.createDataFrame([(i,) for i in [*range(41), *range(100, 130), 500]], "id long")
    got = {r.id: r.component for r in strong_components(ids, df).collect()}
    assert got == {i: i for i in [*range(41), 500]} | {i: 100 for i in range(100, 130)}


def test_exact_ties_of_correlation_go_to_the_smallest_lag():
    import numpy as np

    from tessera.operators.spectra import _exact_peak

    rng = np.random.default_rng(3)
    for _ in range(50):
        x = rng.normal(size=37) * 100
        y = np.concatenate([x, np.zeros(50), x, np.zeros(50), x])
        full = np.correlate(y, x, "full") + rng.normal(size=len(x) + len(y) - 1) * 1e-9
        assert _exact_peak(x, y, full)[1] == 0


def test_people_with_other_columns_are_rejected(spark, tmp_path):
    from tessera.plans.people import people_typed_load

    good = spark.createDataFrame([(1, "A", 20, None)], "person_id long, name string, age int, friends int")
    good.write.parquet(f"{tmp_path}/good/people.parquet")
    good.withColumn("age", good.age.cast("string")).write.parquet(f"{tmp_path}/bad/people.parquet")
    assert [r.type for r in people_typed_load(spark, f"{tmp_path}/good").collect()] == ["bigint", "string", "int", "int"]
    with pytest.raises(ValueError, match="declared"):
        people_typed_load(spark, f"{tmp_path}/bad")


def _rings(spark):
    """Rings around each other, which no plane separates; every fourth point is fold 0, and so on."""
    rng = np.random.default_rng(4)
    angle, radius = rng.uniform(0, 2 * np.pi, 240), np.repeat([0.5, 1.5, 2.5], 80) + rng.normal(0, 0.08, 240)
    points = np.column_stack([radius * np.cos(angle), radius * np.sin(angle)])
    rows = [(i, i // 80, i % 4, p.tolist()) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id long, label int, fold int, features array<double>")


def test_kernel_machine_separates_rings(spark):
    df = _rings(spark)
    train = df.filter("id % 2 = 0")
    kernel, weights = ml.fit_rbf_svm(train, ["id"], 10.0, 1.0, classes=3)
    found = ml.predict_rbf_svm((kernel, weights), df.filter("id % 2 = 1")).collect()
    assert np.mean([r.label == r.prediction for r in found]) >= 0.98
    # At the optimum the objective's gradient is zero.
    moments = ml.margin_moments(train, kernel, weights, np.arange(3), np.full(3, -2))
    for k, (_, gram, rhs) in moments.items():
        gradient = np.append(weights[:-1, k], 0) + 20.0 * (gram @ weights[:, k] - rhs)
        assert np.abs(gradient).max() < 0.05


def test_kernel_machines_fitted_together_equal_those_fitted_alone(spark, monkeypatch):
    df = _rings(spark)
    kernel = ml.KernelMap(ml.kernel_landmarks(df, ["id"], 60), 1.0)
    settings = [(c, f) for f in (0, 1, None) for c in (0.1, 100.0)]
    together = ml.fit_kernel_svms(df, kernel, settings, fold="fold", classes=3)
    monkeypatch.setattr(ml, "MOMENTS_AT_ONCE", 20_000)
    for w, (c, f) in zip(together, settings):
        alone = ml.fit_kernel_svms(df.filter("true" if f is None else f"fold != {f}"), kernel, [(c, None)], classes=3)[0]
        assert np.allclose(w, alone, atol=1e-3 * np.abs(alone).max())
    hits = ml.kernel_hits(df.filter("fold < 2"), kernel, {f: [together[2 * f + 1]] for f in (0, 1)}, group="fold")
    assert all(h / n >= 0.98 for h, n in hits.values())


def test_partials_of_many_tasks_add_up(spark):
    parts = spark.range(90).selectExpr("id % 3 AS k", "array(double(id), 1.0) AS v").repartition(30)
    got = ml.sum_partials(parts, ["k"], fan_in=3)
    assert {k[0]: v.tolist() for k, v in got.items()} == {k: [float(sum(range(k, 90, 3))), 30.0] for k in range(3)}


def _fetched(spark, monkeypatch) -> list:
    """The tables that the driver fetches from now on."""
    frame = type(spark.range(0))
    tables, fetch = [], frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda self: tables.append(fetch(self)) or tables[-1])
    return tables


def test_kernel_machines_send_weights_instead_of_matrices(spark, monkeypatch):
    df = _rings(spark).repartition(40, "id")
    alone = ml.fit_rbf_svm(df, ["id"], 10.0, 1.0, classes=3)[1]
    monkeypatch.setattr(ml, "BLOCK_ROWS", 60)
    tables = _fetched(spark, monkeypatch)
    assert np.allclose(ml.fit_rbf_svm(df, ["id"], 10.0, 1.0, classes=3)[1], alone, atol=1e-6 * np.abs(alone).max())
    assert tables and all(t.num_rows <= 3 and len(v) == len(alone) + 1 for t in tables for v in t["v"])


# Names made up for the test, to hold whatever text fields may hold.
ODD_NAMES = ["Ann", "", " Bo ", 'Cy "C"', 'a,"b"', "x\ny", "r\rs", "é\\", '"', "007", "null", "\t"]


def test_csv_types_are_found_and_text_survives(spark, tmp_path):
    rows = [(2 ** 40 + i, n, None if i % 4 == 0 else i, None) for i, n in enumerate(ODD_NAMES)]
    df = spark.createDataFrame(rows, "person_id long, name string, age int, friends int")
    df.repartition(3).write.options(**text.CSV_TEXT).csv(str(tmp_path / "people"))
    found = text.read_csv_inferred(spark, str(tmp_path / "people"))
    assert found.dtypes == [("person_id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "string")]
    assert sorted(tuple(r) for r in people.people_from_csv(spark, str(tmp_path / "people")).collect()) == rows


def test_rows_that_do_not_fit_the_sampled_types_are_kept(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,n\n" + "".join(f"{i},{i}\n" for i in range(2000)) + "x,5\n")
    shares = [text.read_csv_inferred(spark, str(tmp_path / "one.csv"), share, "_bad") for share in (1.0, 0.01)]
    assert [dict(df.dtypes)["id"] for df in shares] == ["string", "int"]
    assert [tuple(r) for r in shares[1].filter("id is null").collect()] == [(None, 5, "x,5")]
    assert shares[0].agg(F.count("_bad"), F.count("id")).first() == (0, 2001)


def test_lines_that_fit_and_lines_that_do_not(spark):
    good = ["1,Ann,30,4", "+2,,-1,0,more", "3, B \"b\",7,8"]
    bad = ["4,Cy,,5", "5,Di,3", "6,E,1 ,2", "7,F,99999999999,1", "8,G,1\n,2", "x,H,1,2", "", "9,I, J,1,2", None]
    rows, rejected = text.parse_fields(spark.createDataFrame([(v,) for v in good + bad], "value string"), SCHEMAS["people"])
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "Ann", 30, 4), (2, "", -1, 0), (3, ' B "b"', 7, 8)]
    assert collections.Counter(r.value for r in rejected.collect()) == collections.Counter(bad)


def test_nearest_rows_without_most_comparisons(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 10, (40, 6))
    x = (centres[rng.integers(0, 40, 1200)] + rng.normal(0, 0.5, (1200, 6))).round(1)
    x[1000:1100] = x[:100]  # equal distances: the smaller key counts
    rows = [(int(i % 7), i, int(i % 8), v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "day long, seg int, label int, features array<double>").repartition(3)
    train, test = df.filter("seg % 5 != 0"), df.filter("seg % 5 = 0")
    got = {(r.day, r.seg): (r.prediction, r.nearest_day, r.nearest_seg) for r in
           ml.nearest_neighbour(train, test, ["day", "seg"], test_rows=16, train_rows=32, pivots=50).collect()}
    kept = [r for r in rows if r[1] % 5]
    for day, seg, _, v in rows:
        if seg % 5 == 0:
            _, near_day, near_seg, label = min((np.sqrt(((np.array(r[3]) - v) ** 2).sum()), r[0], r[1], r[2]) for r in kept)
            assert got[day, seg] == (label, near_day, near_seg)
    cells = ml.PivotCells(x[:50])
    home, far = cells.own(x)
    for c in range(50):
        inside = far[home == c]
        cells.near[c], cells.far[c], cells.rows[c] = inside.min(), inside.max(), len(inside)
    assert cells.others(x, np.full(len(x), 0.8)).mean() < 0.1
    assert ml.nearest_neighbour(train.limit(0), test, ["day", "seg"]).count() == 0


def test_best_correlation_without_most_transforms(spark):
    rng = np.random.default_rng(9)
    ys = {d: (rng.normal(3, 1, 60 + d) * 1.15 ** (d % 40)).round(2) for d in range(80)}
    ys[90] = ys[39].copy()  # a tie: the smaller day wins
    xs = {(1, k): rng.normal(k - 1, 1, 20).round(2) for k in range(4)} | {(2, 0): np.zeros(20), (2, 1): np.full(20, -1.0)}
    probes = spark.createDataFrame([(*k, list(range(20)), x.tolist()) for k, x in xs.items()],
                                   "probe_day long, label int, tx array<int>, x array<double>")
    cands = spark.createDataFrame([(d, list(range(len(y))), y.tolist()) for d, y in ys.items()],
                                  "candidate_day long, ty array<int>, y array<double>")
    got = {(r.probe_day, r.label): (r.candidate_day, r.lag, r.peak) for r in spectra.best_xcorr(probes, cands, 2, 4).collect()}
    for key, x in xs.items():
        peaks = {(d, lag - 19): c for d, y in ys.items() for lag, c in enumerate(np.correlate(y, x, "full"))}
        top = max(peaks.values())
        day, lag = min(k for k, c in peaks.items() if c >= top - 1e-6)
        assert got[key][:2] == (day, lag) and np.isclose(got[key][2], top)
    norms = np.sort([spectra.window_norm(y, 20) for y in ys.values()])[::-1][::4]
    asked = spectra.blocks_in_reach(np.array([np.linalg.norm(xs[1, 3])]), np.array([got[1, 3][2]]), norms)
    assert asked[0] < 0.2 * len(norms)


def test_triangles_of_a_dense_graph_with_a_hub(spark):
    rnd = random.Random(6)
    edges = [(rnd.randrange(25), rnd.randrange(25)) for _ in range(150)] + [(0, i) for i in range(60)] + [(3, 3)]
    df = spark.createDataFrame(edges + edges[:9], "src long, dst long")
    near = {i: {b if a == i else a for a, b in edges if i in (a, b)} - {i} for i in range(62)}
    want = {i: (len(n), sum(b in near[a] for a, b in itertools.combinations(n, 2))) for i, n in near.items()}
    got = {r.id: (r.n_neighbours, r.triangles) for r in graph.triangles(spark.range(62), df).collect()}
    assert got == want and want[0][1] > 0 and want[61] == (0, 0)


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    from tessera.operators.joins import broadcast_if_small

    def marked(df, **limits):
        return "broadcast" in broadcast_if_small(df, **limits)._jdf.queryExecution().analyzed().toString().lower()

    df = spark.range(100).selectExpr("id", "repeat('x', 50) AS `a.b`", "array(id, id) AS ids", "array(struct('yyyyyyyy' AS s)) AS deep", "CAST(NULL AS binary) AS none")
    assert marked(df) and not marked(df, max_rows=99) and not marked(df, max_bytes=5_000)
    assert marked(df.limit(0), max_rows=0, max_bytes=0)


def test_strong_components_broadcast_no_labels(spark, monkeypatch):
    """A broadcast would send a table as long as the graph to the driver in every round."""
    from tessera.operators import graph

    plans, cut = [], graph.cut_lineage

    def cut_and_note(df):
        done = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())  # as it ran: joins may become broadcasts meanwhile
        return done

    monkeypatch.setattr(graph, "cut_lineage", cut_and_note)
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)], "src long, dst long")
    got = {r.id: r.component for r in graph.strong_components(spark.range(1, 7), df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    assert plans and not any("BroadcastExchange" in plan.split("Initial Plan")[0] for plan in plans)
