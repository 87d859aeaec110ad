"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each rule rejects a text when one share (symbols, repeated words, ...) lies above a cutoff.
For every stratum and rule, the labelled good documents give the number a cutoff would
falsely reject; a cutoff may be used if the exact binomial probability of so few false
rejections, were the true risk at its limit, is below the error level. The limit is shared
out among the rules, the error level among all strata and rules (Bonferroni). The share of
falsely rejected documents only grows towards strict cutoffs, so testing from the loosest
one needs no further correction. The strictest certified cutoff is used; a stratum with too
few labels has none and keeps what the base rules keep.

Null texts count as empty and fail the base rules. A null stratum is one of its own.
Repeated rows are judged alike; empty tables give empty results.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RISK = 0.02  # largest share of good documents that all rules together may reject in a stratum
ERROR = 0.05  # chance that any stratum exceeds it

# Rules: shares in per cent, higher is worse.
RULES = {
    "symbols": "100 * n_symbols / greatest(word_chars, 1)",
    "capitals": "100 * n_capitals / greatest(word_chars, 1)",
    "repeated_words": "100 * n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines / greatest(n_lines, 1)",
}


def characters_in(text: str, members: str) -> Column:
    """How many characters of ``text`` are among ``members``."""
    return (F.length(text) - F.length(F.translate(text, members, ""))).cast("long")


def repeated_window_words(df: DataFrame, words: str, out: str, size: int = 3) -> DataFrame:
    """``df`` with the number of words inside windows of ``size`` words that occur twice or more in the row.

    Sorting the hashed windows brings equal ones together; their positions are then merged
    in text order, so a row costs n log n however often its words repeat.
    """
    count = F.greatest(F.size(words) - (size - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice(words, k + 1, count).alias(f"w{k}") for k in range(size)])
    hashed = F.transform(shifted, lambda w, i: F.struct(F.xxhash64(*[w[f"w{k}"] for k in range(size)]).alias("h"), i.alias("i")))
    sides = F.arrays_zip(F.col("_sorted").alias("own"), F.slice("_sorted", 2, F.size("_sorted")).alias("next"))
    # Both places of every equal neighbour pair; a place may come up twice.
    pairs = F.filter(sides, lambda s: s["own"]["h"] == s["next"]["h"])
    at = F.sort_array(F.flatten(F.transform("_pairs", lambda s: F.array(s["own"]["i"], s["next"]["i"]))))
    covered = F.aggregate(
        at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, i: F.struct((i + size).alias("end"), (done["total"] + i + size - F.greatest(done["end"], i)).alias("total")),
        lambda done: done["total"].cast("long"))
    return (df.withColumn("_sorted", F.sort_array(hashed)).withColumn("_pairs", pairs)
            .withColumn(out, covered).drop("_sorted", "_pairs"))


def measure(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts that the rules use, over each whole text."""
    rows = df.select(*keep, F.coalesce(text, F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    rows = rows.select(
        *keep, F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "").alias("_words"), lines.alias("_lines"),
        F.length(F.translate("_text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        characters_in("_text", SYMBOLS).alias("n_symbols"), characters_in("_text", ascii_uppercase).alias("n_capitals"))
    rows = repeated_window_words(rows, "_words", "n_repeat_words")
    return rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        "n_capitals", F.size("_lines").cast("long").alias("n_lines"),
    ).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials, summed exactly in logarithms."""
    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * (p / (1 - p)))
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    none = n * F.log(F.lit(1 - p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda s: F.exp(s["total"]))


def certified_cutoffs(good: DataFrame, stratum: str, rules: dict[str, str], risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, cutoffs): for each rule the strictest cutoff that the ``good`` rows certify, as a map."""
    shares = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(F.expr(share)).alias("bin")) for name, share in rules.items()]))
    bins = good.select(F.col(stratum).alias("stratum"), shares.alias("s")).groupBy("stratum", "s.rule", "s.bin").agg(F.count("*").alias("rows"))
    tests = (bins.groupBy("stratum", "rule")
             .agg(F.sum("rows").alias("n"), F.collect_list(F.struct("bin", "rows")).alias("bins")))
    tests = write_table(tests, scratch_path(good.sparkSession, "cutoff-tests"))
    level, limit = error / max(1, tests.count()), risk / len(rules)
    above = F.aggregate("bins", F.lit(0).cast("long"), lambda k, b: k + F.when(b["bin"] > F.col("cutoff"), b["rows"]).otherwise(0))
    tried = tests.select("*", F.explode("bins.bin").alias("cutoff")).withColumn("k", above)
    passed = tried.filter((F.col("k") < F.col("n") * limit)).filter(binomial_tail(F.col("k"), F.col("n"), limit) <= level)
    strictest = passed.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str, rules: dict[str, str]) -> DataFrame:
    """``measured`` with ``failed_rules``, the names of the rules whose cutoff a row exceeds."""
    broken = F.filter(F.array(*[
        F.when(F.ceil(F.expr(share)) > F.col("cutoffs")[name], F.lit(name)) for name, share in rules.items()]), F.isnotnull)
    joined = measured.join(broadcast_if_small(cutoffs), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    return joined.withColumn("failed_rules", broken).drop("stratum", "cutoffs")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether the certified rules keep it.

    Cutoffs are certified for each language on the documents labelled good.
    """
    measured = write_table(measure(read_table(spark, data_dir, "documents"), "text", ["doc_id", "lang"]), scratch_path(spark, "measures"))
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    passing = measured.filter("NOT base_failed").join(good, "doc_id", "left_semi")
    judged = judge(measured, certified_cutoffs(passing, "lang", RULES), "lang", RULES)
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"), "failed_rules")
