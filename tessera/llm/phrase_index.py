"""Benchmark passages found in training texts through a distributed positional inverted index.

Every item is cut into phrases of consecutive words. The training texts' postings (text,
word position) are stored for the two rarest words of each phrase. Moving a posting back by
its word's offset gives the place where the phrase would start, so a place named by both
words is a candidate, which is then read in the text itself. A phrase with a word that no
text has is never looked up.

Null texts and texts without words match nothing; items without words are left out. Rows
that repeat an id are matched each for themselves; rows equal in id and text alike.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

PHRASE_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The words of a text in order, A-Z in lower case: runs of digits, letters and non-ASCII characters."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def item_phrases(items: DataFrame, item_id: str, text: str, size: int = PHRASE_WORDS) -> DataFrame:
    """(phrase, n, items): each distinct run of ``size`` words and the items that have it.

    An item of fewer words is one phrase.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words_of(text).alias("w")).filter(F.size("w") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    runs = cut.select("item", "w", at.alias("at")).select("item", F.slice("w", F.col("at"), size).alias("run"))
    return runs.groupBy(F.array_join("run", " ").alias("phrase")).agg(
        F.any_value(F.size("run")).alias("n"), F.collect_set("item").alias("items"))


def phrase_matches(texts: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """(id, digest, phrase, start, n, exact) for each place of ``texts`` (id, digest, text) with a phrase.

    With ``slop``, places also count where the two rarest words are up to that many words
    off and all words of the phrase lie within as many words of it; ``exact`` is then false
    and ``start`` may lie before the text.
    """
    spark = texts.sparkSession
    parts = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "word"))
    vocabulary = broadcast_if_small(parts.select("word").distinct())
    every_word = texts.select(F.explode(words_of("text")).alias("word"))
    counts = write_table(every_word.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("found")),
                         scratch_path(spark, "word-counts"))
    ranked = (parts.join(counts, "word", "left").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "offset", "word"))).alias("w"))
              .filter(F.col("w")[0]["found"] > 0))
    anchors = write_table(ranked.select("phrase", F.posexplode(F.slice("w", 1, 2)).alias("rank", "a"))
                          .select("phrase", "rank", "a.offset", "a.word"), scratch_path(spark, "anchors"))

    posted = texts.select("id", "digest", F.posexplode(words_of("text")).alias("at", "word"))
    postings = write_table(posted.join(broadcast_if_small(anchors.select("word").distinct()), "word"),
                           scratch_path(spark, "postings"))
    places = postings.join(broadcast_if_small(anchors), "word").select(
        "id", "digest", "phrase", "rank", (F.col("at") - F.col("offset")).alias("start"))
    first, second = places.filter((F.col("rank") == 0) & (F.col("start") >= -slop)), places.filter("rank = 1")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.digest") == F.col("b.digest")) & (F.col("a.phrase") == F.col("b.phrase"))
    meet = (F.col("a.start") == F.col("b.start")) if slop == 0 else (F.abs(F.col("a.start") - F.col("b.start")) <= slop)
    both = first.alias("a").join(second.alias("b"), same & meet, "left_semi")
    single = first.filter(F.instr("phrase", " ") == 0)
    candidates = both.unionByName(single).groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", F.split("phrase", " ").alias("run"))).alias("places"))
    candidates = write_table(candidates, scratch_path(spark, "candidates"))

    asked = broadcast_if_small(candidates.select(F.col("id").alias("_id"), F.col("digest").alias("_digest")))
    held = texts.join(asked, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi")
    held = held.dropDuplicates(["id", "digest"]).select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), words_of("text").alias("w"))
    read = candidates.join(held, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")))

    def is_there(place: Column) -> Column:
        run = F.slice(F.col("w"), F.greatest(place["start"], F.lit(0)) + 1, F.size(place["run"]))
        return (place["start"] >= 0) & (run == place["run"])

    def is_near(place: Column) -> Column:
        begin, end = F.greatest(place["start"] + 1 - slop, F.lit(1)), place["start"] + F.size(place["run"]) + slop
        return F.size(F.array_except(place["run"], F.slice(F.col("w"), begin, end - begin + 1))) == 0

    found = read.select("id", "digest", F.explode(F.transform(
        F.filter("places", is_near if slop else is_there),
        lambda p: F.struct(F.array_join(p["run"], " ").alias("phrase"), p["start"].alias("start"),
                           F.size(p["run"]).alias("n"), is_there(p).alias("exact")))).alias("m"))
    return found.select("id", "digest", "m.*")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """(id_col, digest, n_words, n_hit, items, contaminated) for each row of ``docs``.

    ``digest`` is ``xxhash64`` of the text (null: empty) and tells rows of one id apart. ``n_hit``
    counts the words inside any exact phrase, each once; ``items`` lists the items found, in
    string order.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"), F.col(text).alias("text"))
    phrases = write_table(item_phrases(items, item_id, item_text, size), scratch_path(spark, "phrases"))
    matches = phrase_matches(texts, phrases).join(broadcast_if_small(phrases.select("phrase", "items")), "phrase")
    covered = F.aggregate(
        F.array_sort("places"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda done, p: F.struct(
            F.greatest(done["end"], p["start"] + p["n"]).alias("end"),
            (done["total"] + F.greatest(p["start"] + p["n"] - F.greatest(done["end"], p["start"]), F.lit(0))).alias("total")),
        lambda done: done["total"].cast("long"))
    hits = (matches.groupBy("id", "digest")
            .agg(F.collect_set(F.struct("start", "n")).alias("places"), F.collect_set("items").alias("found"))
            .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), covered.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("found"))).alias("items")))
    rows = texts.select("id", "digest", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_WORD)).cast("long").alias("n_words"))
    out = rows.join(hits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    return out.select(F.col("id").alias(id_col), "digest", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      F.col("n_hit").isNotNull().alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
