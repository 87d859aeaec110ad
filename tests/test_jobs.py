"""Whole jobs whose results SQL can't state: influence, cross-validation, text files and emotion classifiers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import graph, signals
from tessera.plans import emotion_ml, heroes, movies, unseen_days
from tessera.sources.sinks import write_delimited
from tessera.sources.text import read_delimited


def test_page_rank_solves_its_equation(spark, sf001):
    edges = [(r.src, r.dst) for r in heroes._edges(spark, sf001).collect()]
    got = {r.id: r.rank for r in heroes.hero_page_rank(spark, sf001).collect()}
    ids = sorted(got)
    place = {v: i for i, v in enumerate(ids)}
    step = np.full((len(ids), len(ids)), 1.0 / len(ids))
    for u in {u for u, _ in edges}:
        step[:, place[u]] = 0.0
    for u, v in edges:
        step[place[v], place[u]] = 1.0 / sum(1 for a, _ in edges if a == u)
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids)))
    assert np.allclose([got[i] for i in ids], want, rtol=1e-3)


def test_page_rank_with_loops_ends_and_lone_vertices(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    edges = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "src long, dst long")
    got = {r.id: r.rank for r in graph.page_rank(vertices, edges).collect()}
    step = np.array([[.5, 0, .25, .25], [.5, 0, .25, .25], [0, 1, .25, .25], [0, 0, .25, .25]])
    want = np.linalg.solve(np.eye(4) - 0.85 * step, np.full(4, 0.15 / 4))
    assert np.allclose([got[i] for i in range(1, 5)], want, rtol=1e-4)
    assert graph.page_rank(vertices.limit(0), edges.limit(0)).count() == 0


def test_page_rank_never_collects_the_ranks_to_broadcast_them(spark, monkeypatch):
    plans, cut = [], graph.cut_lineage

    def cut_and_note(df):
        done = cut(df)
        plans.append(df._jdf.queryExecution().toString())  # as it ran, since joins may change on the way
        return done

    monkeypatch.setattr(graph, "cut_lineage", cut_and_note)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    assert graph.page_rank(spark.range(1, 5), edges).count() == 4
    steps = plans[2:]  # after the tables of edges and vertices
    assert steps and not any("Broadcast" in p for p in steps)


def test_delimited_text_brings_odd_titles_back(spark, tmp_path):
    # Made-up titles with everything that could end a field or line.
    titles = ["a::b", ":", "x:", " outer ", "", '"quoted", "', "two\nlines\r\n", "back\\slash \\n \\c", "tab\t", "Amélie", "#first", "\x00\x01"]
    rows = [(i, t, "Drama|War") for i, t in enumerate(titles)] + [(99, "Łódź 😀", "")]
    write_delimited(spark.createDataFrame(rows, "item_id long, title string, genres string"), str(tmp_path / "m"), "::", "ISO-8859-1")
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType())])
    got = {r.item_id: r.title for r in read_delimited(spark, str(tmp_path / "m"), schema, "::", "ISO-8859-1", escaped=True).collect()}
    assert got == {**dict(enumerate(titles)), 99: "?ód? ?"}


def test_another_record_function_changes_only_its_columns(spark, sf001):
    plain = {r.item_id: r.n for r in movies.counts_with_records(spark, sf001).collect()}
    other = movies.counts_with_records(spark, sf001, lambda item, title: (item % 7, title is None), "week int, missing boolean")
    rows = other.collect()
    assert other.columns == ["item_id", "n", "week", "missing"]
    assert {r.item_id: r.n for r in rows} == plain and all(r.week == r.item_id % 7 for r in rows)
    assert [(r.n, r.item_id) for r in rows] == sorted((r.n, r.item_id) for r in rows)


@pytest.fixture(scope="module")
def many_days(sf001, tmp_path_factory) -> str:
    """A data folder whose recordings span twelve days, so that classifiers can be held to an accuracy."""
    folder = tmp_path_factory.mktemp("days")
    os.symlink(os.path.join(sf001, "physio_days.parquet"), folder / "physio_a.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["knn_classify", "softmax_classifier", "decision_tree", "linear_discriminant", "rbf_svm", "mlp_classifier"])
def test_classifiers_beat_chance_on_many_days(spark, many_days, job):
    found = getattr(emotion_ml, job)(spark, many_days)
    rows = found.select("rec_day", "label", "seg", "prediction").collect()
    _, test = emotion_ml.split_rows(spark, many_days)
    assert sorted(r[:3] for r in rows) == sorted(tuple(r) for r in test.select("rec_day", "label", "seg").collect())
    right = np.mean([r.label == r.prediction for r in rows])
    assert all(0 <= r.prediction < 8 for r in rows)
    assert right >= 0.25, right


def test_emotions_of_unseen_days(spark, sf001):
    rows = unseen_days.emotion_unseen_days(spark, sf001, trees=40).collect()
    assert len({r[:3] for r in rows}) == len(rows) > 1500
    assert all(abs(sum(r.scores) - 1) < 1e-6 and r.prediction == r.scores.index(max(r.scores)) for r in rows)
    assert np.mean([r.label == r.prediction for r in rows]) >= 0.35


def test_emotion_scores_without_other_days_are_even(spark):
    rows = spark.createDataFrame([(1, 2, 3, [0.5, 0.1])], "rec_day long, label int, seg int, features array<double>")
    got = unseen_days.class_scores(rows.filter(F.lit(False)), rows, 5, 3, 0).first()
    assert got.scores == [0.125] * 8


def test_factorisation_orders_held_out_movies_better_than_means(spark, sf001):
    rows = movies.held_out_ranking(spark, sf001).collect()
    assert rows and len({r.user_id for r in rows}) == len(rows)
    assert all(0 < r.n_pairs <= 45 and 0 <= r.als_right <= r.n_pairs and 0 <= r.mean_right <= r.n_pairs for r in rows)
    assert sum(r.als_right for r in rows) > sum(r.mean_right for r in rows)


def _shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]


def test_samples_are_shuffled_once_for_all_overlaps(spark):
    rows = [(1, 0, c, t, float(t % 7)) for c in range(4) for t in range(40)]
    long = spark.createDataFrame(rows, "rec_day long, label int, channel int, t long, value double")
    step = ((F.lit(2) - F.col("overlap")) * 10).cast("int")
    cut = signals._segment_expr(long, ["rec_day", "label", "channel"], F.lit(20), step, "overlap", [0, 1])
    assert {(r.overlap, r.seg) for r in cut.collect()} == {(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)}
    assert _shuffle_keys(cut) and not any("overlap" in keys for keys in _shuffle_keys(cut))


FAR = 1 << 40  # ids from here on don't fit in 32 bits


def _far_ratings(spark, folder, table):
    """Made-up ratings of 12 users and 15 movies; every movie is good or bad for everyone."""
    rows = [(FAR + u, FAR + i, 1 + (i + (u * i) % 2) % 5, u * 100 + (i * 7 + u) % 15) for u in range(12) for i in range(15)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating int, s long")
    df.select("user_id", "item_id", "rating", F.timestamp_seconds("s").alias("ts")).write.parquet(f"{folder}/{table}.parquet")
    return rows


def test_cross_validation_takes_ids_beyond_32_bits(spark, tmp_path):
    rows = _far_ratings(spark, tmp_path, "panel_ratings")
    got = movies.recommender_cv(spark, str(tmp_path)).collect()
    assert sorted(r.fold for r in got) == list(range(5)) and sum(r.n for r in got) == len(rows)
    assert all((r.rmse is None) == (r.n == r.n_cold) for r in got)


def test_recommendations_take_ids_beyond_32_bits(spark, tmp_path):
    _far_ratings(spark, tmp_path, "ratings")
    names = spark.createDataFrame([(FAR + 3, " Three ", None, "Drama")], "item_id long, title string, release_date date, genres string")
    names.write.parquet(f"{tmp_path}/movies.parquet")
    got = movies.als_recommendations(spark, str(tmp_path)).collect()
    assert {(r.user_id, r["rank"]) for r in got} == {(FAR + u, k) for u in range(12) for k in range(1, 11)} and len(got) == 120
    assert all(FAR <= r.item_id < FAR + 15 and r.title == ("Three" if r.item_id == FAR + 3 else None) for r in got)


def test_held_out_movies_may_have_ids_beyond_32_bits(spark, tmp_path):
    _far_ratings(spark, tmp_path, "panel_ratings")
    got = movies.held_out_ranking(spark, str(tmp_path)).collect()
    assert {r.user_id for r in got} == {FAR + u for u in range(12)} and sum(r.als_right for r in got) > 0
