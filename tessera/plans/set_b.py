"""Set B sensor jobs: whole-day channels cut into emotion pieces by nine daily boundaries, then
levels, smoothing, scaling, baseline removal, spectra and the ten per-recording features f1..f10.

A piece for the feature jobs is the last 2,001 samples before each boundary
but the first (one recording per (rec_day, label)).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import ranges as rg
from tessera.operators import signals as sg
from tessera.operators import spectra
from tessera.operators.relational import position_in
from tessera.operators.udf import apply_group_function as run_group_function
from tessera.session import cut_lineage, output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table
from tessera.sources.text import read_signal_files

TAIL = 2001
RATE = 20.0
BANDS = 4
BAND_BINS = 10
RANGE_LO = 1000
RANGE_HI = 1010

TAIL_ROWS_CTE = """
tails AS (
  SELECT b.rec_day, b.channel, CAST(m.k - 1 AS INTEGER) AS label, CAST(b.t - (m.t - 2001) AS INTEGER) AS idx,
         CAST((m.k - 1) * 2001 + b.t - (m.t - 2001) AS INTEGER) AS pos, b.t,
         CASE WHEN CAST(b.value AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE b.value END AS value
  FROM physio_b b JOIN day_marks m ON m.rec_day = b.rec_day AND m.k >= 1 AND b.t >= m.t - 2001 AND b.t < m.t)
"""

PIECE_ROWS_CTE = """
iv AS (SELECT rec_day, k, t AS lo, lead(t) OVER (PARTITION BY rec_day ORDER BY k) AS hi FROM day_marks),
pieces AS (
  SELECT b.rec_day, b.channel, CAST(iv.k AS INTEGER) AS label, CAST(b.t - iv.lo AS INTEGER) AS "offset", b.t,
         CASE WHEN CAST(b.value AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE b.value END AS value
  FROM physio_b b JOIN iv ON iv.rec_day = b.rec_day AND b.t >= iv.lo AND b.t < iv.hi)
"""


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "physio_b")


def _marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_marks")


def tails(spark: SparkSession, data_dir: str, channel: str | None = None) -> DataFrame:
    sig = _signals(spark, data_dir)
    if channel is not None:
        sig = sig.filter(F.col("channel") == channel)
    return sg.tails_before(sig, _marks(spark, data_dir), TAIL)


def setb_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample inside its day's emotion piece [t_k, t_(k+1)), written partitioned by channel."""
    pieces = sg.cut_pieces(_signals(spark, data_dir), _marks(spark, data_dir))
    return write_table(pieces, output_dir(spark, "setb_pieces"), ["channel"])


SETB_PIECES_SQL = f'WITH {PIECE_ROWS_CTE} SELECT rec_day, channel, label, "offset", t, value FROM pieces'


def tail_before_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 2,001 samples before each boundary but the first, laid end to end per day and channel."""
    return tails(spark, data_dir)


TAIL_BEFORE_BOUNDARIES_SQL = f"WITH {TAIL_ROWS_CTE} SELECT rec_day, channel, label, idx, pos, t, value FROM tails"


def piece_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of non-NaN values and sample count of each channel over each emotion piece."""
    pieces = sg.cut_pieces(_signals(spark, data_dir), _marks(spark, data_dir))
    return pieces.groupBy("rec_day", "channel", F.col("label").alias("k")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n"))


PIECE_SUMS_SQL = f"""
WITH {PIECE_ROWS_CTE}
SELECT rec_day, channel, label AS k, COALESCE(SUM(value), 0.0) AS total, COUNT(*) AS n FROM pieces GROUP BY ALL
"""


def day_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the non-NaN values and sample count of each day and channel."""
    sig = _signals(spark, data_dir).withColumn("value", sg.nan_to_null("value"))
    return sig.groupBy("rec_day", "channel").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                 F.count(F.lit(1)).alias("n"))


DAY_EXTREMA_SQL = """
SELECT rec_day, channel, MIN(value) FILTER (WHERE CAST(value AS VARCHAR) NOT ILIKE '%nan%') AS lo,
       MAX(value) FILTER (WHERE CAST(value AS VARCHAR) NOT ILIKE '%nan%') AS hi, COUNT(*) AS n FROM physio_b GROUP BY ALL
"""


def encode_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names replaced by their 0-based position in the fixed vocabulary (null when unknown)."""
    sig = _signals(spark, data_dir)
    return sig.select("rec_day", position_in("channel", sg.SET_B_CHANNELS).alias("channel_id"), "t", "value")


ENCODE_CHANNELS_SQL = """
SELECT rec_day, CAST(CASE channel WHEN 'BVP' THEN 0 WHEN 'HR' THEN 1 WHEN 'GSR' THEN 2 WHEN 'RESP' THEN 3
                                  WHEN 'EMG' THEN 4 END AS INTEGER) AS channel_id, t, value FROM physio_b
"""


def union_signal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sensor sets in one long table (source 'A' with named channels and labels, 'B' unlabelled)."""
    a = sg.unpivot_wide(read_table(spark, data_dir, "physio_a"))
    names = F.array(*[F.lit(c) for c in sg.SET_A_CHANNELS])
    a = a.select(F.lit("A").alias("source"), "rec_day", names[F.col("channel")].alias("channel"), "label", "t",
                 "value")
    b = _signals(spark, data_dir).select(F.lit("B").alias("source"), "rec_day", "channel",
                                         F.lit(None).cast("int").alias("label"), "t",
                                         sg.finite_or_null("value").alias("value"))
    return a.unionByName(b)


UNION_SIGNAL_SETS_SQL = """
WITH sig AS (
  SELECT rec_day, CAST((c - 1) % 8 AS INTEGER) AS label, CAST((c - 1) // 8 AS INTEGER) AS channel, t,
         CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS value
  FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a))
SELECT 'A' AS source, rec_day, ['EMG', 'BVP', 'GSR', 'RESP'][channel + 1] AS channel, label, t, value FROM sig
UNION ALL
SELECT 'B', rec_day, channel, CAST(NULL AS INTEGER), t,
       CASE WHEN CAST(value AS VARCHAR) ILIKE '%nan%' OR CAST(value AS VARCHAR) ILIKE '%inf%' THEN NULL ELSE value END
FROM physio_b
"""


def pad_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tail piece placed in a full 2,001-sample frame; missing samples are 0.0, present nulls stay null."""
    t = tails(spark, data_dir).select("rec_day", "channel", "label", "idx", "value")
    return sg.pad_and_shift(t, ["rec_day", "channel", "label"], "idx", "value", TAIL, 0, 0.0)


PAD_PIECES_SQL = f"""
WITH {TAIL_ROWS_CTE},
frame AS (SELECT DISTINCT rec_day, channel, label FROM tails),
grid AS (SELECT rec_day, channel, label, CAST(unnest(range(2001)) AS INTEGER) AS idx FROM frame)
SELECT g.rec_day, g.channel, g.label, g.idx, CASE WHEN t.t IS NULL THEN 0.0 ELSE t.value END AS value
FROM grid g LEFT JOIN tails t USING (rec_day, channel, label, idx)
"""


def _levels(pieces: DataFrame) -> DataFrame:
    t = pieces.filter(F.col("channel").isin("HR", "GSR"))
    lagged = sg.with_lagged(t, ["rec_day", "label", "channel"], "idx", (1,))
    return lagged.groupBy("rec_day", "label", "channel").agg(F.avg("value").alias("mean"), sg.mad(1).alias("mad1"))


def level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level and unrounded lag-1 mean absolute step of the HR and GSR pieces."""
    return _levels(tails(spark, data_dir))


LEVEL_FEATURES_SQL = f"""
WITH {TAIL_ROWS_CTE}, p AS (SELECT * FROM tails WHERE channel IN ('HR', 'GSR'))
SELECT a.rec_day, a.label, a.channel, AVG(a.value) AS mean, AVG(abs(a.value - b.value)) AS mad1
FROM p a LEFT JOIN p b ON a.rec_day = b.rec_day AND a.label = b.label AND a.channel = b.channel AND b.idx = a.idx - 1
GROUP BY ALL
"""


def hann_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each HR piece convolved with a unit-sum symmetric Hann window a quarter of its length."""
    return spectra.hann_smooth(tails(spark, data_dir, "HR"), ["rec_day", "label"])


HANN_SMOOTH_SQL = f"""
WITH {TAIL_ROWS_CTE},
hr AS (SELECT rec_day, label, idx, value FROM tails WHERE channel = 'HR'),
n AS (SELECT rec_day, label, MAX(idx) + 1 AS n, (MAX(idx) + 1) // 4 AS m FROM hr GROUP BY ALL),
w AS (SELECT rec_day, label, n, m, j.range AS j, 0.5 - 0.5 * cos(2 * pi() * j.range / (m - 1)) AS w
      FROM n CROSS JOIN LATERAL range(m) j),
tot AS (SELECT rec_day, label, SUM(w) AS s FROM w GROUP BY ALL),
pts AS (SELECT w.rec_day, w.label, i.range AS i, w.j, w.w FROM w CROSS JOIN LATERAL range(w.n - w.m + 1) i)
SELECT p.rec_day, p.label, CAST(p.i AS INTEGER) AS i,
       CASE WHEN COUNT(h.value) = MAX(n.m) THEN SUM(p.w * h.value) / MAX(tot.s) END AS value
FROM pts p JOIN n USING (rec_day, label) JOIN tot USING (rec_day, label)
LEFT JOIN hr h ON h.rec_day = p.rec_day AND h.label = p.label AND h.idx = p.i + p.j
GROUP BY p.rec_day, p.label, p.i
"""


def minmax_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """GSR piece samples scaled to 0-1 by the min and max of all pieces of the same day."""
    t = tails(spark, data_dir, "GSR")
    day = Window.partitionBy("rec_day")
    lo, hi = F.min("value").over(day), F.max("value").over(day)
    return t.select("rec_day", "label", "idx", ((F.col("value") - lo) / (hi - lo + F.lit(sg.EPS))).alias("scaled"))


MINMAX_BY_DAY_SQL = f"""
WITH {TAIL_ROWS_CTE}
SELECT rec_day, label, idx,
       (value - MIN(value) OVER (PARTITION BY rec_day)) /
       (MAX(value) OVER (PARTITION BY rec_day) - MIN(value) OVER (PARTITION BY rec_day) + pow(2, -52)) AS scaled
FROM tails WHERE channel = 'GSR'
"""


def _residuals(pieces: DataFrame) -> DataFrame:
    t = pieces.filter(F.col("channel") == "RESP")
    base = F.avg("value").over(Window.partitionBy("rec_day", "idx"))
    return t.select("rec_day", "label", "idx", (F.col("value") - base).alias("residual"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """RESP piece samples minus the day's mean at the same sample index."""
    return _residuals(tails(spark, data_dir, "RESP"))


def remove_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RESP pieces with the day's per-index mean removed."""
    return residuals(spark, data_dir)


REMOVE_BASELINE_SQL = f"""
WITH {TAIL_ROWS_CTE}
SELECT rec_day, label, idx, value - AVG(value) OVER (PARTITION BY rec_day, idx) AS residual
FROM tails WHERE channel = 'RESP'
"""


def _residual_moments(res: DataFrame) -> DataFrame:
    return res.groupBy("rec_day", "label").agg(F.avg("residual").alias("mean"), F.var_samp("residual").alias("var"))


def residual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of each RESP residual piece (f5, f6)."""
    return _residual_moments(residuals(spark, data_dir))


RESIDUAL_FEATURES_SQL = f"""
WITH {TAIL_ROWS_CTE},
r AS (SELECT rec_day, label, value - AVG(value) OVER (PARTITION BY rec_day, idx) AS residual FROM tails WHERE channel = 'RESP')
SELECT rec_day, label, AVG(residual) AS mean, VAR_SAMP(residual) AS var FROM r GROUP BY ALL
"""


def _psd(res: DataFrame) -> DataFrame:
    return spectra.welch_psd(res, ["rec_day", "label"], TAIL, RATE, "idx", "residual")


def welch_psd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch power spectral density of each complete RESP residual piece (nfft 2048 at 20 Hz)."""
    return _psd(residuals(spark, data_dir))


def _band_shares(psd: DataFrame) -> DataFrame:
    total = F.sum("psd").over(Window.partitionBy("rec_day", "label"))
    shared = psd.withColumn("_total", total).filter(F.col("bin") < BANDS * BAND_BINS)
    return shared.groupBy("rec_day", "label", F.floor(F.col("bin") / BAND_BINS).cast("int").alias("band")).agg(
        F.try_divide(F.sum("psd"), F.first("_total")).alias("share"))


def band_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spectral power in bins 0-9, 10-19, 20-29 and 30-39 of each RESP residual piece (f7..f10).

    A piece without any power, as the only one of its day, has null shares.
    """
    return _band_shares(welch_psd(spark, data_dir))


def setb_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """f1..f10 per (rec_day, label): HR and GSR levels, RESP residual moments and band shares; written.

    The HR, GSR and RESP pieces are cut once and checkpointed; every feature
    family is derived from that one table.
    """
    sig = _signals(spark, data_dir).filter(F.col("channel").isin("HR", "GSR", "RESP"))
    pieces = cut_lineage(sg.tails_before(sig, _marks(spark, data_dir), TAIL))
    lv = _levels(pieces)
    hr = lv.filter(F.col("channel") == "HR").select("rec_day", "label", F.col("mean").alias("f1"), F.col("mad1").alias("f2"))
    gsr = lv.filter(F.col("channel") == "GSR").select("rec_day", "label", F.col("mean").alias("f3"), F.col("mad1").alias("f4"))
    res = cut_lineage(_residuals(pieces))
    moments = _residual_moments(res).select("rec_day", "label", F.col("mean").alias("f5"), F.col("var").alias("f6"))
    bands = (_band_shares(_psd(res)).groupBy("rec_day", "label").pivot("band", list(range(BANDS)))
             .agg(F.first("share")))
    bands = bands.select("rec_day", "label", *[F.col(f"`{b}`").alias(f"f{7 + b}") for b in range(BANDS)])
    keys = ["rec_day", "label"]
    feats = hr.join(gsr, keys, "full").join(moments, keys, "full").join(bands, keys, "left")
    feats = feats.select("rec_day", F.col("label").cast("int"), *[F.col(f"f{i}") for i in range(1, 11)])
    return write_table(feats, output_dir(spark, "setb_features"))


def count_range_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the number of contiguous HR runs whose integer sum lies in [1000, 1010]."""
    hr = _signals(spark, data_dir).filter(F.col("channel") == "HR")
    x = F.bround(F.coalesce(sg.nan_to_null("value"), F.lit(0.0)), 0).cast("long")
    return rg.count_range_sums(hr.select("rec_day", "t", x.alias("x")), "rec_day", "t", "x", RANGE_LO, RANGE_HI)


COUNT_RANGE_SUMS_SQL = f"""
WITH x AS (SELECT rec_day, t, CAST(round_even(CASE WHEN CAST(value AS VARCHAR) ILIKE '%nan%' THEN 0 ELSE value END, 0) AS BIGINT) AS x
           FROM physio_b WHERE channel = 'HR'),
p AS (SELECT rec_day, row_number() OVER (PARTITION BY rec_day ORDER BY t) AS i,
             SUM(x) OVER (PARTITION BY rec_day ORDER BY t ROWS UNBOUNDED PRECEDING) AS p FROM x
      UNION ALL SELECT DISTINCT rec_day, 0, 0 FROM x)
SELECT d.rec_day, CAST(COUNT(b.i) AS BIGINT) AS n
FROM (SELECT DISTINCT rec_day FROM x) d
LEFT JOIN p a ON a.rec_day = d.rec_day
LEFT JOIN p b ON b.rec_day = a.rec_day AND b.i > a.i AND b.p - a.p BETWEEN {RANGE_LO} AND {RANGE_HI}
GROUP BY d.rec_day
"""


def range_sums(spark: SparkSession, data_dir: str, corrections: DataFrame | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Totals of every channel between any two emotion boundaries of its day, after corrections to single samples.

    ``corrections`` (rec_day, channel, t, add) count only where the channel has a sample; by default
    boundary k adds k + 1 on every channel. ``ranges`` (rec_day, i, j, lo, hi) include both ends.
    """
    series = _signals(spark, data_dir).select("rec_day", "channel", "t", F.coalesce(sg.finite_or_null("value"), F.lit(0.0)).alias("value"))
    marks = _marks(spark, data_dir).dropDuplicates(["rec_day", "k"])
    channels = series.select("rec_day", "channel").distinct()
    if corrections is None:
        corrections = marks.join(channels, "rec_day").select("rec_day", "channel", "t", (F.col("k") + 1).alias("add"))
    if ranges is None:
        later = marks.select("rec_day", F.col("k").alias("j"), F.col("t").alias("hi"))
        ranges = marks.select("rec_day", F.col("k").alias("i"), F.col("t").alias("lo")).join(later, "rec_day").filter("i < j")
    asked = ranges.join(channels, "rec_day")
    updates = corrections.join(series.select("rec_day", "channel", "t"), ["rec_day", "channel", "t"]).withColumnRenamed("add", "value")
    totals = rg.range_sums(series, updates, asked, ["rec_day", "channel"], "t", "value")
    return asked.join(totals, ["rec_day", "channel", "lo", "hi"]).select("rec_day", "channel", "i", "j", "total")


RANGE_SUMS_SQL = """
WITH s AS (
  SELECT rec_day, channel, b.t, CASE WHEN CAST(value AS VARCHAR) ILIKE '%nan%' OR isinf(value) THEN 0 ELSE value END
         + COALESCE((SELECT SUM(k + 1) FROM day_marks m WHERE m.rec_day = b.rec_day AND m.t = b.t), 0) AS x
  FROM physio_b b),
r AS (SELECT c.rec_day, c.channel, a.k AS i, b.k AS j, a.t AS lo, b.t AS hi
      FROM (SELECT DISTINCT rec_day, channel FROM physio_b) c
      JOIN day_marks a ON a.rec_day = c.rec_day JOIN day_marks b ON b.rec_day = c.rec_day AND a.k < b.k)
SELECT r.rec_day, r.channel, r.i, r.j, COALESCE(SUM(s.x), 0.0) AS total
FROM r LEFT JOIN s ON s.rec_day = r.rec_day AND s.channel = r.channel AND s.t BETWEEN r.lo AND r.hi GROUP BY ALL
"""


def channel_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Reducer for one (rec_day, channel) series: sample and NaN counts, mean, std and median of finite values."""
    v = pdf["value"].to_numpy(dtype=np.float64)
    finite = v[np.isfinite(v)]
    return pd.DataFrame({
        "rec_day": [pdf["rec_day"].iloc[0]], "channel": [pdf["channel"].iloc[0]], "n": [len(v)],
        "n_nan": [int(np.isnan(v).sum())],
        "mean": [float(finite.mean()) if len(finite) else None],
        "std": [float(finite.std()) if len(finite) else None],
        "median": [float(np.median(finite)) if len(finite) else None],
    })


def apply_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a caller-supplied pandas reducer over each (rec_day, channel) series: here a channel summary."""
    schema = "rec_day long, channel string, n long, n_nan long, mean double, std double, median double"
    return run_group_function(_signals(spark, data_dir), ["rec_day", "channel"], channel_summary, schema)


def signal_files(spark: SparkSession, path: str) -> DataFrame:
    """The five channels side by side, from files named ``<rec_day>_<channel>.csv`` with lines of t and value.

    Other channels' files are not read; non-finite values and missing samples are null.
    """
    names = "|".join(sg.SET_B_CHANNELS)
    lines = T.StructType([T.StructField("t", T.IntegerType()), T.StructField("value", T.DoubleType())])
    read = read_signal_files(spark, path, f"*_{{{names.replace('|', ',')}}}.csv", f"^(-?[0-9]+)_({names})[.]csv$", ["day", "channel"], lines)
    samples = read.filter("channel != ''").select(F.col("day").cast("long").alias("rec_day"), "t", "channel",
                                                  sg.finite_or_null("value").alias("value"))
    wide = samples.groupBy("rec_day", "t").pivot("channel", sg.SET_B_CHANNELS).agg(F.first("value"))
    return wide.select("rec_day", "t", *[F.col(c).alias(c.lower()) for c in sg.SET_B_CHANNELS])
