"""Short-message jobs: word counts, tokens, dictionary matching, time text and mentions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions.time import utc_date, utc_text
from tessera.operators.udf import apply_table_function as run_table_function
from tessera.sources.tables import read_table

POSTS_ONCE_CTE = "posts_once AS (SELECT DISTINCT post_id, ts, lang, text FROM posts)"


def unique_posts(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("post_id", "text")) -> DataFrame:
    """Posts with redelivered copies removed, keeping ``columns`` (post_id first).

    Copies of a post_id are identical rows, so a hash ``distinct`` over the
    columns used removes them with map-side combine and no sort.
    """
    return read_table(spark, data_dir, "posts").select(*columns).distinct()


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of tokens split at single spaces; case, punctuation, tabs and line breaks kept."""
    posts = unique_posts(spark, data_dir)
    words = posts.select(F.explode(tx.space_tokens("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_RAW_SQL = f"""
WITH {POSTS_ONCE_CTE}
SELECT word, COUNT(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts_once)
WHERE word <> '' GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word frequencies (split on non-word characters), most frequent first."""
    posts = unique_posts(spark, data_dir)
    words = posts.select(F.explode(tx.word_tokens("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc())


WORD_COUNT_SQL = f"""
WITH {POSTS_ONCE_CTE}
SELECT lower(word) AS word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word FROM posts_once)
WHERE word <> '' GROUP BY lower(word) ORDER BY n DESC, word
"""


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-cased word of each post with its 0-based position among kept words."""
    posts = unique_posts(spark, data_dir)
    return posts.select("post_id", F.posexplode(tx.word_tokens("text")).alias("pos", "word"))


TOKENIZE_POSTS_SQL = f"""
WITH {POSTS_ONCE_CTE},
t AS (SELECT post_id, list_transform(list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: x <> ''),
                                      lambda x: lower(x)) AS w FROM posts_once)
SELECT post_id, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM t
"""


def short_tokens(spark: SparkSession, data_dir: str, lo: int = 3, hi: int = 4) -> DataFrame:
    """White-space tokens of 3 or 4 characters, case and repeats kept, with their position."""
    posts = unique_posts(spark, data_dir)
    toks = posts.select("post_id", F.posexplode(tx.whitespace_tokens("text")).alias("pos", "word"))
    return toks.filter(F.length("word").between(lo, hi))


SHORT_TOKENS_SQL = f"""
WITH {POSTS_ONCE_CTE},
t AS (SELECT post_id, list_filter(regexp_split_to_array(text, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS w FROM posts_once),
e AS (SELECT post_id, CAST(unnest(range(len(w))) AS INTEGER) AS pos, unnest(w) AS word FROM t)
SELECT post_id, pos, word FROM e WHERE length(word) BETWEEN 3 AND 4
"""


def match_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct post word: is it a word of the movie-title dictionary, or a prefix of one.

    The dictionary is exploded into its distinct prefixes once, each flagged
    when it is a whole word; probes then need a single equi-join.
    """
    titles = read_table(spark, data_dir, "movies")
    dict_words = titles.select(F.explode(tx.word_tokens("title")).alias("w")).distinct()
    prefixes = (dict_words.select(F.explode(tx.prefixes("w")).alias("word"), F.col("w"))
                .groupBy("word").agg(F.max(F.col("word") == F.col("w")).alias("_whole")))
    probes = unique_posts(spark, data_dir).select(F.explode(tx.word_tokens("text")).alias("word")).distinct()
    joined = probes.join(prefixes, "word", "left")
    return joined.select("word", F.coalesce(F.col("_whole"), F.lit(False)).alias("is_word"),
                         F.col("_whole").isNotNull().alias("is_prefix"))


MATCH_DICTIONARY_SQL = f"""
WITH {POSTS_ONCE_CTE},
d AS (SELECT DISTINCT lower(w) AS w FROM (SELECT unnest(regexp_split_to_array(title, '[^A-Za-z0-9_]+')) AS w FROM movies) WHERE w <> ''),
p AS (SELECT DISTINCT lower(w) AS word FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS w FROM posts_once) WHERE w <> '')
SELECT word, EXISTS (SELECT 1 FROM d WHERE d.w = p.word) AS is_word,
       EXISTS (SELECT 1 FROM d WHERE starts_with(d.w, p.word)) AS is_prefix
FROM p
"""


def post_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its UTC calendar date and 'yyyy-MM-dd HH:mm:ss' text in UTC."""
    posts = unique_posts(spark, data_dir, ("post_id", "ts"))
    return posts.select("post_id", utc_date("ts").alias("day"), utc_text(spark, "ts").alias("text"))


POST_TIME_TEXT_SQL = """
SELECT DISTINCT post_id, CAST(ts AS DATE) AS day, strftime(ts, '%Y-%m-%d %H:%M:%S') AS text FROM posts
"""

_MENTION = re.compile(r"@(\w+)")


def mentions(row: dict):
    """The @-mentions of one post with their order of appearance."""
    for i, m in enumerate(_MENTION.finditer(row["text"] or "")):
        yield (row["post_id"], i, m.group(1))


def apply_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a per-row Python function that yields zero or more rows: here, each post's @-mentions."""
    posts = unique_posts(spark, data_dir)
    return run_table_function(posts, mentions, "post_id long, pos int, mention string", ["post_id", "text"])
