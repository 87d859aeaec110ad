"""The chain against enumeration of all labellings, and its accuracy on held-out documents."""

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import line_quality as lq


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    sizes = [1, 4, 2, 5]
    first = np.concatenate([[0], np.cumsum(sizes)])
    lean, moves = rng.normal(size=first[-1]) * 3, rng.normal(size=(2, 2)) * 2
    good, moved, total = lq.marginals(lean, first, moves)
    want, want_moved, want_total = [], np.zeros((2, 2)), 0.0
    for a, n in zip(first, sizes):
        paths = list(itertools.product((0, 1), repeat=n))
        weight = np.exp([sum(lean[a + i] * y for i, y in enumerate(p)) + sum(moves[p[i], p[i + 1]] for i in range(n - 1)) for p in paths])
        want += [sum(w for w, p in zip(weight, paths) if p[i]) / weight.sum() for i in range(n)]
        for w, p in zip(weight, paths):
            for i in range(n - 1):
                want_moved[p[i], p[i + 1]] += w / weight.sum()
        want_total += np.log(weight.sum())
    assert np.allclose(good, want) and np.allclose(moved, want_moved) and np.isclose(total, want_total)


def test_lines_are_cut_at_breaks_only():
    own, length, first = lq.line_features(pa.array(["ab\n\nc", None, "", "x\n", "é\ty"]))
    assert length.tolist() == [2, 0, 1, 0, 0, 1, 0, 4] and first.tolist() == [0, 3, 4, 5, 7, 8]
    assert own.shape == (8, lq.FEATURES)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = lq.document_quality(spark, folder).join(labels, "doc_id").filter("held_out").select("score", "predicted", "quality").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert np.mean([r.predicted == 1 for r in good]) > 0.97 and np.mean([r.predicted == 0 for r in bad]) > 0.8
    ranked = np.mean([a.score > b.score for a in good for b in bad])
    assert ranked > 0.93


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "x" * 100_000, None), (3, "\n\n", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    none = df.select("text", "doc_id", F.lit(None).cast("int").alias("quality"))
    model = lq.train_line_model(none)
    assert {r.score for r in lq.score_quality(df, model).collect()} == {1.0}
    mixed = df.select("text", "doc_id", (F.length("text") > 0).cast("int").alias("quality"))
    got = lq.score_quality(df, lq.train_line_model(mixed)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert lq.score_quality(df.limit(0), model).count() == 0
    assert lq.score_quality(df.withColumnRenamed("lang", "Score"), model).columns == ["doc_id", "text", "score"]


def test_features_do_not_depend_on_the_batch():
    texts = pa.array(["a b b c", "c c d", None, "", "d x\nx y y", "long " * 900])
    whole, _, first = lq.line_features(texts)
    alone = np.concatenate([lq.line_features(texts[i:i + 1])[0] for i in range(len(texts))])
    assert np.array_equal(whole, alone) and len(first) == len(texts) + 1
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = list(lq.small_batches([batch] * 2, 0))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch] * 2))
