"""Set A sensor jobs: day matrices -> long signals -> overlapping segments -> 52-value features.

A recording is one (rec_day, label): the 2,001 samples of four channels under
one emotion class. Segments are 10 s windows at 20 Hz; the default overlap is
5 s (W = 200, S = 100).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ranges as rg
from tessera.operators import signals as sg
from tessera.session import output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

RATE = 20
LENGTH_S = 10
OVERLAP_S = 5
SERIES = ["rec_day", "label", "channel"]
RECORDING = ["rec_day", "label"]
OVERLAPS = list(range(10))

LONG_SIGNAL_CTE = """
sig AS (
  SELECT rec_day, CAST((c - 1) % 8 AS INTEGER) AS label, CAST((c - 1) // 8 AS INTEGER) AS channel, t,
         CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS value
  FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a))
"""

SEGMENT_ROWS_CTE = """
n AS (SELECT rec_day, label, channel, MAX(t) + 1 AS n FROM sig GROUP BY ALL),
seg AS (
  SELECT s.rec_day, s.label, s.channel, CAST(g AS INTEGER) AS seg, CAST(s.t - g * 100 AS INTEGER) AS pos, s.value
  FROM sig s JOIN n USING (rec_day, label, channel),
       LATERAL (SELECT unnest(range(0, (n.n - 200) // 100 + 1)) AS g) w
  WHERE s.t >= g * 100 AND s.t < g * 100 + 200)
"""


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "physio_a")


def long_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rec_day, label, channel, t, value) with non-finite values as null."""
    return sg.unpivot_wide(_wide(spark, data_dir))


def segments(spark: SparkSession, data_dir: str, overlap_s: float = OVERLAP_S) -> DataFrame:
    return sg.segment(long_signals(spark, data_dir), SERIES, LENGTH_S, overlap_s, RATE)


def unpivot_set_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long signal table, written partitioned by channel and reloaded."""
    long = long_signals(spark, data_dir).select("rec_day", "label", "channel", "t", "value")
    return write_table(long, output_dir(spark, "set_a_signals"), ["channel"])


UNPIVOT_SET_A_SQL = f"WITH {LONG_SIGNAL_CTE} SELECT rec_day, label, channel, t, value FROM sig"


def find_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NaN, +infinity and -infinity cell of the day matrices."""
    return sg.non_finite_cells(_wide(spark, data_dir))


FIND_NON_FINITE_SQL = """
SELECT rec_day, t, CAST(c - 1 AS INTEGER) AS position,
       CASE WHEN isnan(x) THEN 'nan' WHEN x > 0 THEN 'inf' ELSE '-inf' END AS kind
FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a)
WHERE isnan(x) OR isinf(x)
"""


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 10 s windows every 5 s of each series, one row per sample per window."""
    return segments(spark, data_dir).select("rec_day", "label", "channel", "seg", "pos", "value")


SEGMENT_SERIES_SQL = f"WITH {LONG_SIGNAL_CTE}, {SEGMENT_ROWS_CTE} SELECT rec_day, label, channel, seg, pos, value FROM seg"


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine summary statistics per (series, segment), nulls skipped."""
    seg = segments(spark, data_dir)
    return seg.groupBy("rec_day", "label", "channel", "seg").agg(*sg.stat_columns())


SERIES_STATS_SQL = f"""
WITH {LONG_SIGNAL_CTE}, {SEGMENT_ROWS_CTE}
SELECT rec_day, label, channel, seg, AVG(value) AS mean, MEDIAN(value) AS median, MAX(value) AS max,
       MIN(value) AS min, STDDEV_POP(value) AS std, VAR_POP(value) AS var, MAX(value) - MIN(value) AS range,
       CASE WHEN VAR_POP(value) > 0 THEN AVG(power(value - centre, 3)) / power(VAR_POP(value), 1.5) END AS skewness,
       CASE WHEN VAR_POP(value) > 0 THEN KURTOSIS_POP(value) END AS kurtosis
FROM (SELECT *, AVG(value) OVER (PARTITION BY rec_day, label, channel, seg) AS centre FROM seg) GROUP BY rec_day, label, channel, seg
"""


def mean_abs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-1 and lag-2 mean absolute differences per whole series."""
    return sg.mean_abs_diff(long_signals(spark, data_dir), SERIES, "t", (1, 2))


MEAN_ABS_DIFF_SQL = f"""
WITH {LONG_SIGNAL_CTE}
SELECT a.rec_day, a.label, a.channel,
       AVG(abs(a.value - b.value)) FILTER (WHERE b.t = a.t - 1) AS mad1,
       AVG(abs(a.value - b.value)) FILTER (WHERE b.t = a.t - 2) AS mad2
FROM sig a LEFT JOIN sig b ON a.rec_day = b.rec_day AND a.label = b.label AND a.channel = b.channel
  AND b.t IN (a.t - 1, a.t - 2)
GROUP BY ALL
"""


def zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series standardized by its own mean and population std (+ 2^-52)."""
    z = sg.zscore(long_signals(spark, data_dir), SERIES)
    return z.select("rec_day", "label", "channel", "t", "z")


ZSCORE_SERIES_SQL = f"""
WITH {LONG_SIGNAL_CTE}
SELECT rec_day, label, channel, t,
       (value - AVG(value) OVER w) / (STDDEV_POP(value) OVER w + pow(2, -52)) AS z
FROM sig WINDOW w AS (PARTITION BY rec_day, label, channel)
"""


def feature_rows(wide: DataFrame) -> DataFrame:
    """(rec_day, label, seg, features) of every segment of the day matrices present on all four channels."""
    return sg.segment_feature_table(sg.segment(sg.unpivot_wide(wide), SERIES, LENGTH_S, OVERLAP_S, RATE), RECORDING)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52-value feature vector of every segment present on all four channels."""
    return feature_rows(_wide(spark, data_dir))


def segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen statistics behind the features as named, unrounded columns, one row per segment and channel."""
    return sg.segment_statistics(segments(spark, data_dir), [*SERIES, "seg"])


def emotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables for overlaps 0..9 s in one pass, written partitioned by overlap and reloaded."""
    step = ((F.lit(LENGTH_S) - F.col("overlap")) * F.lit(RATE)).cast("int")
    seg = sg._segment_expr(long_signals(spark, data_dir), SERIES, F.lit(LENGTH_S * RATE), step, "overlap", OVERLAPS)
    feats = sg.segment_feature_table(seg, ["overlap", *RECORDING])
    feats = feats.select(F.col("overlap").cast("int"), "rec_day", "label", "seg", "features")
    return write_table(feats, output_dir(spark, "emotion_features"), ["overlap"])


def recordings_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rec_day, label, seg) of every full 10 s / 5 s window, from the recording lengths."""
    w, s = LENGTH_S * RATE, (LENGTH_S - OVERLAP_S) * RATE
    days = _wide(spark, data_dir).groupBy("rec_day").agg((F.max("t") + 1).alias("_n")).filter(F.col("_n") >= w)
    labels = F.explode(F.sequence(F.lit(0), F.lit(sg.N_CLASSES - 1)))
    segs = F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - w) / s).cast("int")))
    return days.select("rec_day", labels.alias("label"), "_n").select("rec_day", F.col("label").cast("int"),
                                                                      segs.alias("seg"))


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: middle segment 'test', its overlapping neighbours dropped, the rest 'train'."""
    w, s = LENGTH_S * RATE, (LENGTH_S - OVERLAP_S) * RATE
    return sg.purged_split(recordings_segments(spark, data_dir), RECORDING, w, s).select(
        "rec_day", "label", F.col("seg").cast("int"), "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of split rows scaled by the train rows' mean and population std."""
    feats = segment_features(spark, data_dir)
    rows = feats.join(purged_split(spark, data_dir), ["rec_day", "label", "seg"])
    scaled = sg.standardize(rows)
    return scaled.select("rec_day", "label", "seg", "split", "features")


def regroup_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's emotion class mapped to neutral (0), negative (1) or positive (2)."""
    feats = segment_features(spark, data_dir)
    return feats.select("rec_day", "label", "seg", sg.regroup("label").alias("group"))


def second_channel_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of each day matrix over one-second row bands and channel column blocks."""
    return sg.rectangle_sums(_wide(spark, data_dir), RATE, sg.N_CLASSES)


SECOND_CHANNEL_SUMS_SQL = """
SELECT rec_day, CAST(t // 20 AS INTEGER) AS s, CAST((c - 1) // 8 AS INTEGER) AS ch,
       SUM(CASE WHEN isnan(x) OR isinf(x) THEN 0 ELSE x END) AS total
FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a) GROUP BY ALL
"""


def row_bands(days: DataFrame, size: int = LENGTH_S * RATE, step: int = (LENGTH_S - OVERLAP_S) * RATE) -> DataFrame:
    """Every ten-second row band of each day, five seconds apart, with every span of the 32 columns."""
    last = days.groupBy("rec_day").agg(F.max("t").alias("_last")).filter(F.col("_last") >= size - 1)
    tops = last.select("rec_day", F.explode(F.sequence(F.lit(0), F.col("_last") - (size - 1), F.lit(step))).alias("top"))
    width = sg.N_CLASSES * len(sg.SET_A_CHANNELS)
    first = tops.select("*", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("first_col"))
    return first.select("rec_day", "top", (F.col("top") + (size - 1)).alias("bottom"), "first_col",
                        F.explode(F.sequence(F.col("first_col"), F.lit(width - 1))).alias("last_col"))


def rectangle_sums(spark: SparkSession, data_dir: str, rectangles: DataFrame | None = None) -> DataFrame:
    """Totals of overlapping rectangles of each day matrix, by default of :func:`row_bands`.

    ``rectangles`` (rec_day, top, bottom, first_col, last_col) include their borders; missing and
    non-finite cells count as 0.
    """
    wide = _wide(spark, data_dir)
    cells = wide.select("rec_day", "t", F.posexplode("v").alias("c", "x"))
    cells = cells.select("rec_day", "t", "c", F.coalesce(sg.finite_or_null("x"), F.lit(0.0)).alias("x"))
    bounds = ["top", "bottom", "first_col", "last_col"]
    rects = (row_bands(wide) if rectangles is None else rectangles).select("rec_day", *bounds).distinct()
    named = rects.select("rec_day", F.struct(*bounds).alias("rect_id"), *[F.col(b).alias(n) for b, n in zip(bounds, ["r0", "r1", "c0", "c1"])])
    totals = rg.rectangle_sums(cells, named, "rec_day", "t", "c", "x")
    return totals.select("rec_day", "rect_id.*", (F.round("total", 4) + 0.0).alias("total"))


RECTANGLE_SUMS_SQL = """
WITH cells AS (
  SELECT rec_day, t, CAST(c - 1 AS INTEGER) AS c, CASE WHEN isnan(x) OR isinf(x) THEN 0 ELSE x END AS x
  FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a)),
bands AS (SELECT rec_day, CAST(unnest(range(0, MAX(t) - 198, 100)) AS INTEGER) AS top FROM physio_a GROUP BY rec_day),
sums AS (SELECT b.rec_day, b.top, c.c, SUM(c.x) AS x
         FROM bands b JOIN cells c ON c.rec_day = b.rec_day AND c.t BETWEEN b.top AND b.top + 199 GROUP BY ALL)
SELECT a.rec_day, a.top, a.top + 199 AS bottom, a.c AS first_col, b.c AS last_col, round(SUM(m.x), 4) AS total
FROM sums a JOIN sums b ON b.rec_day = a.rec_day AND b.top = a.top AND b.c >= a.c
JOIN sums m ON m.rec_day = a.rec_day AND m.top = a.top AND m.c BETWEEN a.c AND b.c GROUP BY ALL
"""


def block_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each cell's neighbourhood within two rows and two columns, clipped at the border."""
    return sg.neighbourhood_sums(_wide(spark, data_dir), 2)


BLOCK_SUMS_SQL = """
WITH cells AS (
  SELECT rec_day, t, CAST(c - 1 AS INTEGER) AS c, CASE WHEN isnan(x) OR isinf(x) THEN 0 ELSE x END AS x
  FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a))
SELECT a.rec_day, a.t, a.c, SUM(b.x) AS total
FROM cells a JOIN cells b ON a.rec_day = b.rec_day AND b.t BETWEEN a.t - 2 AND a.t + 2 AND b.c BETWEEN a.c - 2 AND a.c + 2
GROUP BY ALL
"""


SEGMENT_FEATURE_ROWS_CTE = f"""
{LONG_SIGNAL_CTE}, {SEGMENT_ROWS_CTE},
lagged AS (
  SELECT a.rec_day, a.label, a.channel, a.seg, a.value, b1.value AS v1, b2.value AS v2,
         AVG(a.value) OVER (PARTITION BY a.rec_day, a.label, a.channel, a.seg) AS centre
  FROM seg a
  LEFT JOIN seg b1 ON b1.rec_day = a.rec_day AND b1.label = a.label AND b1.channel = a.channel
    AND b1.seg = a.seg AND b1.pos = a.pos - 1
  LEFT JOIN seg b2 ON b2.rec_day = a.rec_day AND b2.label = a.label AND b2.channel = a.channel
    AND b2.seg = a.seg AND b2.pos = a.pos - 2),
st AS (
  SELECT rec_day, label, channel, seg, AVG(value) AS mean, MEDIAN(value) AS median, MAX(value) AS mx,
         MIN(value) AS mn, STDDEV_POP(value) AS std, VAR_POP(value) AS var,
         CASE WHEN VAR_POP(value) > 0 THEN AVG(power(value - centre, 3)) / power(VAR_POP(value), 1.5) END AS skew,
         CASE WHEN VAR_POP(value) > 0 THEN KURTOSIS_POP(value) END AS kurt,
         AVG(abs(value - v1)) AS m1, AVG(abs(value - v2)) AS m2
  FROM lagged GROUP BY rec_day, label, channel, seg),
fv AS (
  SELECT rec_day, label, seg, channel,
         [mean, median, mx, mn, std, var, mx - mn, skew, kurt, round_even(m1, 2), round_even(m2, 2),
          round_even(m1 / (std + pow(2, -52)), 2), round_even(m2 / (std + pow(2, -52)), 2)] AS f
  FROM st),
feats AS (
  SELECT rec_day, label, CAST(seg AS INTEGER) AS seg, flatten(list(f ORDER BY channel)) AS features
  FROM fv GROUP BY rec_day, label, seg HAVING COUNT(*) = 4)
"""

SEGMENT_STATISTICS_SQL = f"""
WITH {SEGMENT_FEATURE_ROWS_CTE}
SELECT rec_day, label, channel, seg, mean, median, mx AS max, mn AS min, std, var, mx - mn AS range, skew AS skewness,
       kurt AS kurtosis, m1 AS mad1, m2 AS mad2, m1 / (std + pow(2, -52)) AS zmad1, m2 / (std + pow(2, -52)) AS zmad2
FROM st
"""

SEGMENT_FEATURES_SQL = f"WITH {SEGMENT_FEATURE_ROWS_CTE} SELECT rec_day, label, seg, features FROM feats"

SPLIT_ROWS_CTE = """
days AS (SELECT rec_day, MAX(t) + 1 AS n FROM physio_a GROUP BY rec_day HAVING MAX(t) + 1 >= 200),
recs AS (
  SELECT d.rec_day, CAST(l.range AS INTEGER) AS label, CAST(g.range AS INTEGER) AS seg, (d.n - 200) // 100 + 1 AS nseg
  FROM days d CROSS JOIN range(8) l CROSS JOIN LATERAL range(0, (d.n - 200) // 100 + 1) g),
sp AS (
  SELECT rec_day, label, seg, CASE WHEN seg = nseg // 2 THEN 'test' ELSE 'train' END AS split FROM recs
  WHERE seg = nseg // 2 OR abs(seg - nseg // 2) > 1)
"""

PURGED_SPLIT_SQL = f"WITH {SPLIT_ROWS_CTE} SELECT rec_day, label, seg, split FROM sp"

REGROUP_EMOTIONS_SQL = f"""
WITH {SEGMENT_FEATURE_ROWS_CTE}
SELECT rec_day, label, seg,
       CAST(CASE WHEN label IN (0, 7) THEN 0 WHEN label IN (4, 5, 6) THEN 2 ELSE 1 END AS INTEGER) AS "group"
FROM feats
"""

STANDARDIZED_ROWS_CTE = f"""
{SEGMENT_FEATURE_ROWS_CTE}, {SPLIT_ROWS_CTE},
rows AS (SELECT f.rec_day, f.label, f.seg, sp.split, f.features FROM feats f JOIN sp USING (rec_day, label, seg)),
cells AS (SELECT rec_day, label, seg, split, i.range AS i, features[i.range] AS x FROM rows CROSS JOIN range(1, 53) i),
stats AS (SELECT i, AVG(x) AS m, STDDEV_POP(x) AS s FROM cells WHERE split = 'train' AND x IS NOT NULL GROUP BY i),
scaled AS (
  SELECT c.rec_day, c.label, c.seg, c.split, c.i,
         (c.x - st.m) / CASE WHEN st.s IS NULL OR st.s = 0 THEN 1 ELSE st.s END AS z
  FROM cells c JOIN stats st USING (i)),
std AS (SELECT rec_day, label, seg, split, list(z ORDER BY i) AS features FROM scaled GROUP BY ALL)
"""

STANDARDIZE_FEATURES_SQL = f"WITH {STANDARDIZED_ROWS_CTE} SELECT rec_day, label, seg, split, features FROM std"
