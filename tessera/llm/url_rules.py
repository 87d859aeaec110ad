"""URL verdicts from a rule list and from token combinations that FP-growth mines out of labels.

A listed rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. URLs that no rule decides are judged by
association rules: sets of URL tokens that, among labelled URLs, come with the label
"block" often enough (support), nearly always (confidence) and clearly more often than labelled
URLs do at all (lift). Since labels come from listed rules, a combination must also hold under two
of them, and it can't use words that listed rules name: else it would only repeat one of them for
all hosts. An inverted index from each rule's rarest token to the rule finds the rules that a URL
can satisfy.

A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated
rows are judged alike; empty tables and missing labels give no association rules. Columns
of the input named like a result column are overwritten.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"
LISTED = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
SUPPORT, CONFIDENCE, LIFT = 0.02, 0.95, 1.1


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: site labels with their parts, and words of the path.

    The registered domain is left out, so that what is learned carries over to other sites.
    """
    labels = F.split("host", r"\.")
    site = F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0)))
    words = F.filter(F.split("path", r"[^\p{L}]+"), lambda w: w != "")
    parts = F.flatten(F.transform(site, lambda x: F.array_append(F.split(x, "-"), x)))
    return F.array_distinct(F.concat(F.transform(parts, lambda x: F.concat(F.lit("site:"), x)),
                                     F.transform(words, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(tokens, index_token, confidence): token sets that mean "block" among rows of (tokens, rule, label).

    They do so under two of the rules that block labelled rows, or under the only one.
    """
    spark = labelled.sparkSession
    known = labelled.filter("label is not null")
    n, blocked, rules = known.agg(F.count("*"), F.count_if(F.col("label") == BLOCK),
                                  F.count_distinct(F.when(F.col("label") == BLOCK, F.col("rule")))).first()
    if not blocked:
        return spark.createDataFrame([], "tokens array<string>, index_token string, confidence double")
    by_rule = F.when(F.col("label") == BLOCK, F.array(F.lit(f"={BLOCK}"), F.concat(F.lit("=by "), "rule"))).otherwise(F.array().cast("array<string>"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(known.select(F.concat("tokens", by_rule).alias("items")))
    sets = write_table(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), scratch_path(spark, "token-sets"))
    marks = F.filter("items", lambda x: x.startswith("="))
    marked = sets.select(F.array_except("items", marks).alias("items"), marks.alias("marks"), "freq").filter((F.size("items") > 0) & (F.size("marks") == 1))
    block = F.array_contains("marks", f"={BLOCK}")
    means = marked.groupBy("items").agg(F.max(F.when(block, F.col("freq"))).alias("blocked"), F.count_if(~block).alias("under"))
    rules = (means.filter(F.col("under") >= min(2, rules)).join(sets, "items").withColumn("confidence", F.col("blocked") / F.col("freq"))
             .filter(F.col("confidence") >= max(confidence, LIFT * blocked / n)))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), F.col("freq").alias("common"))
    rarest = (rules.select("items", "confidence", F.explode("items").alias("token")).join(single, "token")
              .groupBy("items", "confidence").agg(F.min_by("token", F.struct("common", "token")).alias("index_token")))
    return rarest.select(F.col("items").alias("tokens"), "index_token", "confidence")


def judge_urls(df: DataFrame, url: str = "url", rules: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``host``, ``path``, the listed ``rule`` that decided (or null) and the ``verdict``.

    The URLs that listed rules decide are the labels from which the association rules are mined.
    """
    rules = LISTED if rules is None else rules
    df = df.drop(*[c for c in df.columns if c.lower() in ("host", "path", "rule", "verdict") and c != url])
    host, path = host_and_path(url)
    parted = df.withColumns({"host": host, "path": path}).withColumn("rule", listed_rule(rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")

    named = [f"path:{w}" for rule in rules for w in re.findall(r"[^\W\d_]+", rule.partition("/")[2])]
    tokens = F.array_except(url_tokens(), F.array(*map(F.lit, named)).cast("array<string>"))
    known = parted.filter("rule is not null").select(tokens.alias("tokens"), "rule", F.try_element_at(listed, "rule").alias("label"))
    mined = write_table(mine_rules(known), scratch_path(df.sparkSession, "url-rules"))
    asked = parted.filter("rule is null and host != ''").select("host", "path").distinct().withColumn("has", url_tokens())
    found = (asked.select("host", "path", "has", F.explode("has").alias("index_token")).join(broadcast_if_small(mined), "index_token")
             .filter(F.size(F.array_except("tokens", "has")) == 0).select("host", "path").distinct().withColumn("_mined", F.lit(BLOCK)))
    verdict = F.coalesce(F.try_element_at(listed, "rule"), "_mined", F.lit(ALLOW))
    return parted.join(found, ["host", "path"], "left").select(*df.columns, "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which listed rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
