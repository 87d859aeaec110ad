"""The whole pipeline over a given table; planted rows are made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.sources.tables import read_table


def test_each_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    passage = read_table(spark, folder, "benchmark").filter("length(text) > 200").first().text
    base = docs.filter("length(text) between 2000 and 4000 and lang = 'en' and text not rlike '[#|]|!!' ").orderBy("doc_id").first().text
    plant = spark.createDataFrame(
        [(10**6, base + " leak " + passage), (10**6 + 1, base[:-900] + " Write to ann.poe77@mail.example.com soon."), (10**6 + 2, "### $$$ %%% " * 90)],
        "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "'x' source", "length(text) n_chars")
    now, ids = docs.unionByName(plant.select(plant.doc_id, "text", "lang", "source", F.col("n_chars").cast("long"))), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        last, now = now, stage(spark, now, folder).persist()
        ids[name] = {r.doc_id for r in now.select("doc_id").collect()}
        if k < 4:
            assert now.columns == docs.columns
        if name == "personal data":
            assert not now.filter("text like '%ann.poe77%' or n_chars != length(text)").count() and now.count() == last.count()
    assert 10**6 + 2 not in ids["quality classifier"] and 10**6 in ids["quality classifier"]
    assert 10**6 not in ids["benchmark decontamination"]
    assert now.filter("same_text").count() == now.count() > 300


def test_odd_tables(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert out.filter("same_text").count() == out.count() > 0


def test_one_copy_of_each_group_stays(spark):
    text, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"term{i}" for i in range(300))
    rows = [(3, text), (5, text), (5, other), (8, text + " more"), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(3, text), (5, other), (9, ""), (10, "")]
