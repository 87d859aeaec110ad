"""Counts against plain Python, the binomial sum against exact fractions, and the guarantee on made-up strata."""

import math
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tessera.llm import risk_rules as rr


def plain_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    hit = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a", "a a", "a a a", "a a a a", "\n\n", "x\ny\nx\n x", "#|é\x0b中 \U0001F600\xa0b"]
    texts += [rng.choice([" ", "\n", "  \t"]).join(rng.choices(["a", "b", "c#", "É"], k=rng.randrange(40))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rr.measure(df, "text", ["doc_id"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id]), texts[r.doc_id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 900), (3, 10), (10, 10), (40, 2000), (120, 9000)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("p", rr.binomial_tail(F.col("k"), F.col("n"), 0.01))
    for r in df.collect():
        p = Fraction(1, 100)
        want = float(sum(math.comb(r.n, i) * p ** i * (1 - p) ** (r.n - i) for i in range(r.k + 1)))
        assert math.isclose(r.p, want, rel_tol=1e-8)


def test_cutoffs_keep_their_promise(spark):
    rng = random.Random(9)
    rules = {"x": "x"}
    rows = [("many", rng.random() ** 3 * 100) for _ in range(20000)] + [("few", rng.random()) for _ in range(20)] + [(None, 1.0)] * 600
    good = spark.createDataFrame(rows, "lang string, x double")
    cutoffs = {r.stratum: r.cutoffs for r in rr.certified_cutoffs(good, "lang", rules).collect()}
    assert set(cutoffs) == {"many", None} and cutoffs[None] == {"x": 1}
    share = (1 - (cutoffs["many"]["x"] / 100) ** (1 / 3))
    assert 0.01 < share < rr.RISK
    judged = rr.judge(spark.createDataFrame([("many", 99.9), ("few", 99.9), (None, 2.0)], "lang string, x double"),
                      rr.certified_cutoffs(good, "lang", rules), "lang", rules)
    assert {r.lang: r.failed_rules for r in judged.collect()} == {"many": ["x"], "few": [], None: ["x"]}


def test_small_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, None), (2, " ".join(map(str, range(60))), "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: (r.base_failed, r.kept) for r in rr.rule_verdicts(spark, str(tmp_path)).collect()}
    assert got == {1: (True, False), 2: (False, True)}
