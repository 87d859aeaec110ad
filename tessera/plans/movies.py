"""Rating and movie jobs: ingestion, popularity, similarity, recommendations and splits."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.time import epoch_seconds
from tessera.operators import ordered, recommend
from tessera.operators.udf import apply_struct_udf
from tessera.session import cut_lineage, output_dir
from tessera.sources.sinks import write_sorted_text, write_table
from tessera.sources.tables import SCHEMAS, read_table, read_typed, table_path
from tessera.sources.text import read_delimited

SIMILAR_ITEM = 1
SIMILAR_MIN_SCORE = 0.97
SIMILAR_MIN_PAIRS = 50
SIMILAR_K = 10
LOOKUP_IDS = [1, 2, 3]
RATING_FILE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("seconds", T.LongType())])
MOVIE_FILE = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType())])

CLEAN_RATINGS_CTE = """
clean AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1)
"""

PAIR_SIMILARITY_CTE = """
pairs AS (
  SELECT a.item_id AS item1, b.item_id AS item2, a.rating AS r1, b.rating AS r2
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id),
sim AS (
  SELECT item1, item2,
         SUM(r1 * r2) / (SQRT(SUM(r1 * r1)) * SQRT(SUM(r2 * r2))) AS score,
         COUNT(*) AS n_pairs
  FROM pairs GROUP BY item1, item2)
"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.clean_ratings(_ratings(spark, data_dir))


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.movie_titles(read_table(spark, data_dir, "movies"))


# --- ingestion -------------------------------------------------------------

def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rating events, quarantine bad rows with a reason, keep one clean rating per user and movie.

    Exact duplicates and superseded re-ratings are dropped silently; ratings of
    movies missing from the dictionary are kept. Both tables are overwritten on
    every run, so re-running gives the same rows.
    """
    raw = read_typed(spark, table_path(data_dir, "ratings"), SCHEMAS["ratings"])
    out = output_dir(spark, "ingest_ratings")
    write_table(recommend.rejected_ratings(raw), f"{out}/quarantine")
    return write_table(recommend.clean_ratings(raw), f"{out}/clean")


INGEST_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT user_id, item_id, rating, ts FROM clean"


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie dictionary with a declared schema, trim titles and write a unique-key dimension."""
    raw = read_typed(spark, table_path(data_dir, "movies"), SCHEMAS["movies"])
    clean = raw.select("item_id", F.trim("title").alias("title"), "release_date", "genres")
    dup = clean.groupBy("item_id").count().filter("count > 1").limit(1).count()
    if dup:
        raise ValueError("movies.item_id is not unique; a dimension table needs a unique key")
    return write_table(clean, output_dir(spark, "ingest_movies") + "/movies")


INGEST_MOVIES_SQL = "SELECT item_id, trim(title) AS title, release_date, genres FROM movies"


def lookup_movies(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Dictionary rows of the given ids (pushed down to the scan as an IN filter)."""
    wanted = LOOKUP_IDS if ids is None else ids
    return read_table(spark, data_dir, "movies").filter(F.col("item_id").isin(wanted))


LOOKUP_MOVIES_SQL = "SELECT * FROM movies WHERE item_id IN (1, 2, 3)"


def rating_files(spark: SparkSession, ratings: str, movies: str) -> DataFrame:
    """Ratings from tab-separated text, with titles from a '::'-separated Latin-1 dictionary (null if missing)."""
    rows = read_delimited(spark, ratings, RATING_FILE, "\t")
    titles = read_delimited(spark, movies, MOVIE_FILE, "::", "ISO-8859-1", escaped=True)
    return rows.join(titles, "item_id", "left").select("user_id", "item_id", "rating", F.timestamp_seconds("seconds").alias("ts"), "title")


# --- raw counts -------------------------------------------------------------

def rating_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and count, minimum, maximum and sum of the raw rating column."""
    r = _ratings(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("n"), F.min("rating").alias("lo"),
                 F.max("rating").alias("hi"), F.sum("rating").cast("long").alias("total"))


RATING_COLUMN_TOTALS_SQL = """
SELECT COUNT(*) AS rows, COUNT(rating) AS n, MIN(rating) AS lo, MAX(rating) AS hi,
       CAST(SUM(rating) AS BIGINT) AS total FROM ratings
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivered rating value, out-of-range and null values included."""
    return _ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_HISTOGRAM_SQL = "SELECT rating, COUNT(*) AS n FROM ratings GROUP BY rating"


def popular_movies_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows per movie with its trimmed title (null when unknown), most rated first."""
    counts = _ratings(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(_titles(spark, data_dir), "item_id", "left")
    return named.select("item_id", "title", "n").orderBy(F.col("n").desc(), F.col("item_id").asc())


POPULAR_MOVIES_NAMED_SQL = """
SELECT r.item_id, trim(m.title) AS title, r.n
FROM (SELECT item_id, COUNT(*) AS n FROM ratings GROUP BY item_id) r
LEFT JOIN movies m ON m.item_id = r.item_id
ORDER BY r.n DESC, r.item_id
"""


# --- similarity -------------------------------------------------------------

def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's pairs of distinct clean-rated movies (item1 < item2) with both ratings."""
    return recommend.co_rated_pairs(_clean(spark, data_dir))


CO_RATED_PAIRS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS r1, b.rating AS r2
FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated pair, sums over common raters only."""
    return recommend.item_similarity(_clean(spark, data_dir))


ITEM_SIMILARITY_SQL = f"WITH {CLEAN_RATINGS_CTE}, {PAIR_SIMILARITY_CTE} SELECT item1, item2, score, n_pairs FROM sim"


def similar_movies(spark: SparkSession, data_dir: str, item: int = SIMILAR_ITEM,
                   min_score: float = SIMILAR_MIN_SCORE, min_pairs: int = SIMILAR_MIN_PAIRS,
                   k: int = SIMILAR_K) -> DataFrame:
    """The k movies most similar to ``item`` above strict score and co-rater thresholds, with titles."""
    scored = recommend.similar_to(_clean(spark, data_dir), item)
    kept = scored.filter((F.col("score") > min_score) & (F.col("n_pairs") > min_pairs))
    order = [F.col("score").desc(), F.col("n_pairs").desc(), F.col("item_id").asc()]
    top = kept.orderBy(*order).limit(k)
    # At most k rows: ranking and the title lookup run on a bounded side.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    named = F.broadcast(ranked).join(_titles(spark, data_dir), "item_id", "left")
    return named.select("rank", "item_id", "title", "score", "n_pairs")


SIMILAR_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {PAIR_SIMILARITY_CTE},
cand AS (
  SELECT CASE WHEN item1 = {SIMILAR_ITEM} THEN item2 ELSE item1 END AS item_id, score, n_pairs
  FROM sim WHERE (item1 = {SIMILAR_ITEM} OR item2 = {SIMILAR_ITEM})
    AND score > {SIMILAR_MIN_SCORE} AND n_pairs > {SIMILAR_MIN_PAIRS}),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, n_pairs DESC, item_id) AS INTEGER) AS rank,
         item_id, score, n_pairs FROM cand)
SELECT t.rank, t.item_id, trim(m.title) AS title, t.score, t.n_pairs
FROM top t LEFT JOIN movies m ON m.item_id = t.item_id WHERE t.rank <= {SIMILAR_K}
"""


def panel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of the panel, whose users all rate movies of one list."""
    return cut_lineage(recommend.clean_ratings(read_table(spark, data_dir, "panel_ratings")))


def most_similar_movies(spark: SparkSession, data_dir: str, min_score: float = SIMILAR_MIN_SCORE,
                        min_pairs: int = 1000, k: int = 50) -> DataFrame:
    """For every movie of the panel, the k most similar ones above strict score and co-rater thresholds."""
    near = recommend.neighbours(panel_ratings(spark, data_dir), min_score, min_pairs)
    order = [F.round("score", 12).desc(), F.col("n_pairs").desc(), F.col("partner_id")]
    top = ordered.top_n_per_group(near, ["item_id"], order, k, salt_by=["partner_id"])
    titles = _titles(spark, data_dir).select(F.col("item_id").alias("partner_id"), F.col("title").alias("partner_title"))
    return top.join(titles, "partner_id", "left").select("item_id", "rank", "partner_id", "partner_title", "score", "n_pairs")


PANEL_NEIGHBOURS_CTE = f"""
{CLEAN_RATINGS_CTE.replace("FROM ratings", "FROM panel_ratings")}, {PAIR_SIMILARITY_CTE},
both_ways AS (
  SELECT item1 AS item_id, item2 AS partner_id, score, n_pairs FROM sim
  UNION ALL SELECT item2, item1, score, n_pairs FROM sim)
"""

MOST_SIMILAR_MOVIES_SQL = f"""
WITH {PANEL_NEIGHBOURS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 12) DESC, n_pairs DESC, partner_id) AS rank
      FROM both_ways WHERE score > {SIMILAR_MIN_SCORE} AND n_pairs > 1000)
SELECT r.item_id, CAST(r.rank AS INTEGER) AS rank, r.partner_id, trim(m.title) AS partner_title, r.score, r.n_pairs
FROM r LEFT JOIN movies m ON m.item_id = r.partner_id WHERE r.rank <= 50
"""


def unseen_movie_picks(spark: SparkSession, data_dir: str, k: int = SIMILAR_K) -> DataFrame:
    """For every panel user, the k best movies they have not rated, judged by similar ones they have."""
    clean = panel_ratings(spark, data_dir)
    found = recommend.unseen_candidates(clean, recommend.neighbours(clean, SIMILAR_MIN_SCORE, SIMILAR_MIN_PAIRS))
    top = ordered.top_n_per_group(found, ["user_id"], [F.round("score", 9).desc(), F.col("item_id")], k, salt_by=["item_id"])
    return top.join(_titles(spark, data_dir), "item_id", "left").select("user_id", "rank", "item_id", "title", "score")


UNSEEN_MOVIE_PICKS_SQL = f"""
WITH {PANEL_NEIGHBOURS_CTE},
votes AS (
  SELECT c.user_id, b.partner_id AS item_id, SUM(b.score * c.rating) AS score
  FROM clean c JOIN both_ways b USING (item_id)
  WHERE b.score > {SIMILAR_MIN_SCORE} AND b.n_pairs > {SIMILAR_MIN_PAIRS} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
      FROM votes ANTI JOIN clean USING (user_id, item_id))
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, trim(m.title) AS title, r.score
FROM r LEFT JOIN movies m USING (item_id) WHERE r.rank <= {SIMILAR_K}
"""


def title_and_year(item_id: int, title: str | None) -> tuple[str | None, int | None]:
    """The trimmed title without its closing year in brackets, and that year."""
    if title is None:
        return None, None
    dated = re.fullmatch(r"(.*)\(([0-9]{4})\)", title.strip(), re.DOTALL)
    return (dated[1].strip(), int(dated[2])) if dated else (title.strip(), None)


def counts_with_records(spark: SparkSession, data_dir: str, record: Callable = title_and_year,
                        schema: str = "title string, year int") -> DataFrame:
    """Rating rows per movie with the fields that ``record`` makes of its id and dictionary title, fewest first.

    The dictionary entry (null if missing) comes by a join, so the function carries no table with it.
    """
    counts = _ratings(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    entries = counts.join(read_table(spark, data_dir, "movies").select("item_id", F.col("title").alias("_title")), "item_id", "left")
    told = apply_struct_udf(entries, record, schema, ["item_id", "_title"], "_record")
    return told.select("item_id", "n", "_record.*").orderBy("n", "item_id")


COUNTS_WITH_RECORDS_SQL = """
WITH c AS (SELECT item_id, COUNT(*) AS n FROM ratings GROUP BY item_id),
t AS (SELECT item_id, n, trim(title) AS t, regexp_matches(trim(title), '\\([0-9]{4}\\)$') AS dated FROM c LEFT JOIN movies USING (item_id))
SELECT item_id, n, CASE WHEN dated THEN trim(t[:-7]) ELSE t END AS title, CASE WHEN dated THEN CAST(t[-5:-2] AS INTEGER) END AS year
FROM t ORDER BY n, item_id
"""


def export_similarities_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pair similarities as tab-separated lines (score to 6 places or 'null'), files in key order."""
    sim = recommend.item_similarity(_clean(spark, data_dir))
    score_text = F.coalesce(F.format_string("%.6f", F.round("score", 6)), F.lit("null"))
    lines = sim.select("item1", "item2", F.concat_ws(
        "\t", F.col("item1").cast("string"), F.col("item2").cast("string"), score_text,
        F.col("n_pairs").cast("string")).alias("line"))
    return write_sorted_text(lines, ["item1", "item2"], "line", output_dir(spark, "export_similarities_text"))


EXPORT_SIMILARITIES_TEXT_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {PAIR_SIMILARITY_CTE}
SELECT concat_ws(chr(9), item1::VARCHAR, item2::VARCHAR,
                 coalesce(printf('%.6f', round(score, 6)), 'null'), n_pairs::VARCHAR) AS line
FROM sim
"""


# --- recommendations --------------------------------------------------------

def als_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Fit ALS (rank 10, 5 iterations, reg 0.01, seeded), save and reload it, recommend k movies per user.

    Already-rated movies are not excluded. Recommendations come from the
    reloaded model, so the saved model is the one that is served. The ids behind
    the model's integers are saved next to it.
    """
    from pyspark.ml.recommendation import ALSModel

    rated = recommend.with_int_ids(cut_lineage(_clean(spark, data_dir)))
    model = recommend.fit_als(rated)
    out = output_dir(spark, "als_recommendations")
    model.write().overwrite().save(out + "/model")
    users = write_table(rated.select("user", "user_id").distinct(), out + "/users")
    items = write_table(rated.select("item", "item_id").distinct(), out + "/items")
    reloaded = ALSModel.load(out + "/model")
    recs = recommend.recommend(reloaded, users, items, k)
    named = recs.join(_titles(spark, data_dir), "item_id", "left")
    return named.select("user_id", "rank", "item_id", "title", "score")


def recommender_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Error of the factorisation on each of five consecutive folds of the panel's ratings, next to a plain mean's."""
    order = [F.col("ts"), F.col("user_id"), F.col("item_id")]
    return recommend.cross_validate(ordered.equal_folds(panel_ratings(spark, data_dir), order, folds), folds)


def held_out_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel user, how many pairs of held-out movies the factorisation puts in the order of the user's ratings.

    Next to it stands what the movies' mean ratings get right. Users and movies without ratings to
    learn from are left out. The overall shares go to the table ``held_out_ranking``.
    """
    split = recommend.with_int_ids(cut_lineage(_held_out(panel_ratings(spark, data_dir))))
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    known = test.join(means, "item_id").join(train.select("user_id").distinct(), "user_id", "left_semi")
    predicted = recommend.fit_als(train).transform(known).select("user_id", "item_id", F.col("prediction").alias("als"))
    scored = known.join(predicted, ["user_id", "item_id"], "left")
    found = cut_lineage(recommend.pairs_in_order(scored, ["als", "mean"]))
    write_table(found.agg(*[(F.sum(f"{s}_right") / F.sum("n_pairs")).alias(f"{s}_share") for s in ("als", "mean")]),
                output_dir(spark, "held_out_ranking"))
    return found.select("user_id", "n_pairs", "als_right", "mean_right")


# --- splits and ordered aggregates -------------------------------------------

def holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    """Each user's ratings at positions start..stop by (ts, item_id) are test, the rest train.

    With ``max_test > 0`` only the first ``max_test`` candidates in global
    (ts, user_id, item_id) order become test.
    """
    return _held_out(_clean(spark, data_dir), start, stop, max_test)


def _held_out(clean: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    first = ordered.top_n_per_group(clean, ["user_id"], [F.col("ts"), F.col("item_id")], stop,
                                    rank="_rank", salt_by=["item_id"])
    cand = first.filter(F.col("_rank") >= start).select("user_id", "item_id", "ts")
    if max_test > 0:
        cand = ordered.global_row_number(cand, [F.col("ts"), F.col("user_id"), F.col("item_id")], "_g")
        cand = cand.filter(F.col("_g") <= max_test)
    flags = cand.select("user_id", "item_id", F.lit(True).alias("_test"))
    marked = clean.join(flags, ["user_id", "item_id"], "left")
    split = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return marked.select("user_id", "item_id", "rating", "ts", split.alias("split"))


HOLDOUT_PER_USER_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, item_id, rating, ts,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) <= 10
            THEN 'test' ELSE 'train' END AS split
FROM clean
"""


def contiguous_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five equal consecutive folds of the clean ratings in global (ts, user_id, item_id) order."""
    clean = _clean(spark, data_dir)
    folded = ordered.equal_folds(clean, [F.col("ts"), F.col("user_id"), F.col("item_id")], k, "fold")
    return folded.select("user_id", "item_id", "fold")


CONTIGUOUS_FOLDS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, item_id,
       CAST(ntile(5) OVER (ORDER BY ts, user_id, item_id) - 1 AS INTEGER) AS fold
FROM clean
"""


def rank_decayed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, Σ max(rating - rank, 0) with rank the 0-based position by rating descending."""
    return ordered.rank_decayed_sum(_clean(spark, data_dir), "user_id", "rating", "total")


RANK_DECAYED_SUM_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, CAST(SUM(GREATEST(rating - rk, 0)) AS BIGINT) AS total FROM (
  SELECT user_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) - 1 AS rk
  FROM clean) GROUP BY user_id
"""


def concordant_gap_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, Σ (x_j - x_i) over rating pairs with x_i < x_j (seconds) and v_i <= v_j."""
    clean = _clean(spark, data_dir).select("user_id", epoch_seconds("ts").alias("x"), "rating")
    return ordered.concordant_gap_sum(clean, "user_id", "x", "rating", name="total")


CONCORDANT_GAP_SUM_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
c AS (SELECT user_id, item_id, rating AS v, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS x FROM clean)
SELECT u.user_id, CAST(COALESCE(SUM(b.x - a.x), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT user_id FROM c) u
LEFT JOIN c a ON a.user_id = u.user_id
LEFT JOIN c b ON b.user_id = a.user_id AND a.x < b.x AND a.v <= b.v
GROUP BY u.user_id
"""
