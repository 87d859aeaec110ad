"""Sensor time-series operators on long tables ``(keys..., t, value)``.

A *series* is one recording of one channel; work is distributed across series
and every per-sample lookup (lags, neighbourhoods) uses range frames on the
sample index, which stay exact when samples are missing. Windows are always
partitioned by a series or a day, groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import range_join

EPS = 2.0 ** -52
SET_A_CHANNELS = ["EMG", "BVP", "GSR", "RESP"]
SET_B_CHANNELS = ["BVP", "HR", "GSR", "RESP", "EMG"]
N_CLASSES = 8
LAGS = (1, 2)


def finite_or_null(x: Column | str) -> Column:
    """NaN and ±infinity become null."""
    c = F.col(x) if isinstance(x, str) else x
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(x: Column | str) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# --- set A: wide day matrices ---------------------------------------------------

def unpivot_wide(wide: DataFrame, n_labels: int = N_CLASSES) -> DataFrame:
    """(rec_day, label, channel, t, value): position c of v is channel c div 8, class c mod 8; non-finite -> null."""
    cells = wide.select("rec_day", "t", F.posexplode("v").alias("_c", "_x"))
    return cells.select(
        "rec_day", (F.col("_c") % n_labels).cast("int").alias("label"),
        F.floor(F.col("_c") / n_labels).cast("int").alias("channel"), "t", finite_or_null("_x").alias("value"))


def non_finite_cells(wide: DataFrame) -> DataFrame:
    """(rec_day, t, position, kind) for each NaN, +inf or -inf cell."""
    cells = wide.select("rec_day", "t", F.posexplode("v").alias("position", "_x"))
    kind = (F.when(F.isnan("_x"), F.lit("nan"))
            .when(F.col("_x") == F.lit(float("inf")), F.lit("inf"))
            .when(F.col("_x") == F.lit(float("-inf")), F.lit("-inf")))
    return cells.select("rec_day", "t", F.col("position").cast("int"), kind.alias("kind")).filter(F.col("kind").isNotNull())


def rectangle_sums(wide: DataFrame, rows: int = 20, cols: int = 8) -> DataFrame:
    """(rec_day, s, ch, total): sums of row bands of ``rows`` by column blocks of ``cols``; non-finite cells count 0."""
    cells = wide.select("rec_day", "t", F.posexplode("v").alias("_c", "_x"))
    val = F.coalesce(finite_or_null("_x"), F.lit(0.0))
    return cells.groupBy(F.col("rec_day"), F.floor(F.col("t") / rows).cast("int").alias("s"),
                         F.floor(F.col("_c") / cols).cast("int").alias("ch")).agg(F.sum(val).alias("total"))


def neighbourhood_sums(wide: DataFrame, k: int = 2) -> DataFrame:
    """(rec_day, t, c, total): sum of existing cells within ±k rows and ±k columns; non-finite cells count 0.

    Columns are summed inside each row's array, then rows by a range frame on
    t over one (day, column) series.
    """
    clean = F.transform("v", lambda x: F.coalesce(finite_or_null(x), F.lit(0.0)))
    rows = wide.select("rec_day", "t", clean.alias("_v"))
    width = F.size("_v")
    across = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda c: F.aggregate(
            F.slice("_v", F.greatest(c - k, F.lit(0)) + 1, F.least(c + k, width - 1) - F.greatest(c - k, F.lit(0)) + 1),
            F.lit(0.0), lambda acc, x: acc + x))
    per_row = rows.select("rec_day", "t", F.posexplode(across).alias("c", "_rowsum"))
    band = Window.partitionBy("rec_day", "c").orderBy("t").rangeBetween(-k, k)
    return per_row.select("rec_day", "t", F.col("c").cast("int"), F.sum("_rowsum").over(band).alias("total"))


# --- segmenting and statistics ------------------------------------------------------

def segment(signals: DataFrame, series: Sequence[str], length_s: float, overlap_s: float, rate: int = 20) -> DataFrame:
    """Adds (seg, pos) and the lagged values: each sample appears once per full window covering it.

    W = length·rate samples every S = (length − overlap)·rate. Window seg holds
    t in [seg·S, seg·S + W); only windows that fit in the series (N = max t + 1)
    exist. A sample belongs to windows max(0, ceil((t−W+1)/S)) through
    min(floor(t/S), floor((N−W)/S)), exploded only when that range is non-empty.
    """
    if not 0 <= overlap_s < length_s:
        raise ValueError("overlap must satisfy 0 <= overlap < length")
    w = int(round(length_s * rate))
    s = int(round((length_s - overlap_s) * rate))
    return _segment_expr(signals, series, F.lit(w), F.lit(s))


def _segment_expr(signals: DataFrame, series: Sequence[str], w: Column, s: Column,
                  overlap_col: str | None = None, overlaps: Sequence[int] = ()) -> DataFrame:
    # Earlier samples are looked up once per series, before its samples are copied for overlaps and into windows.
    earlier = with_lagged(signals, series, "t", LAGS)
    staged = earlier.withColumn("_n", F.max("t").over(Window.partitionBy(*series)) + 1)
    if overlap_col:
        staged = staged.withColumn(overlap_col, F.explode(F.array(*[F.lit(o) for o in overlaps])))
    first = F.greatest(F.lit(0), F.ceil((F.col("t") - w + 1) / s))
    last = F.least(F.floor(F.col("t") / s), F.floor((F.col("_n") - w) / s))
    staged = staged.withColumn("_first", first.cast("int")).withColumn("_last", last.cast("int"))
    staged = staged.filter(F.col("_first") <= F.col("_last"))
    out = staged.withColumn("seg", F.explode(F.sequence("_first", "_last")))
    out = out.withColumn("pos", (F.col("t") - F.col("seg") * s).cast("int"))
    return out.drop("_n", "_first", "_last")


def stat_columns(x: str = "value") -> list[Column]:
    """Mean, median, max, min, population std and variance, range, skewness, excess kurtosis (nulls skipped)."""
    v = F.col(x)
    return [F.avg(v).alias("mean"), F.median(v).alias("median"), F.max(v).alias("max"), F.min(v).alias("min"),
            F.stddev_pop(v).alias("std"), F.var_pop(v).alias("var"), (F.max(v) - F.min(v)).alias("range"),
            F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis")]


def with_lagged(df: DataFrame, part: Sequence[str], order: str, lags: Sequence[int], x: str = "value") -> DataFrame:
    """Adds ``_lag{k}`` = value at ``order - k`` in the same partition (null when that sample is missing)."""
    out = df
    for k in lags:
        frame = Window.partitionBy(*part).orderBy(order).rangeBetween(-k, -k)
        out = out.withColumn(f"_lag{k}", F.first(x).over(frame))
    return out


def mad(lag: int, x: str = "value") -> Column:
    """Mean |x[t] - x[t - lag]| over pairs where both samples are present."""
    return F.avg(F.abs(F.col(x) - F.col(f"_lag{lag}")))


def mean_abs_diff(signals: DataFrame, series: Sequence[str], order: str = "t", lags: Sequence[int] = (1, 2)) -> DataFrame:
    """Per series: unrounded mean absolute difference at each lag."""
    lagged = with_lagged(signals, series, order, lags)
    return lagged.groupBy(*series).agg(*[mad(k).alias(f"mad{k}") for k in lags])


def zscore(signals: DataFrame, series: Sequence[str], x: str = "value") -> DataFrame:
    """Adds z = (x - mean) / (population std + 2^-52) over each series' non-null values."""
    w = Window.partitionBy(*series)
    z = (F.col(x) - F.avg(x).over(w)) / (F.stddev_pop(x).over(w) + F.lit(EPS))
    return signals.withColumn("z", z)


FEATURES_PER_CHANNEL = 13
SEGMENT_STATISTICS = ["mean", "median", "max", "min", "std", "var", "range", "skewness", "kurtosis",
                      "mad1", "mad2", "zmad1", "zmad2"]


def segment_statistics(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., the 13 ``SEGMENT_STATISTICS``) of each segment made by :func:`segment`, unrounded.

    The last four are the mean absolute differences at lags 1 and 2, counted only where both
    samples lie in the segment, and those over (std + 2^-52).
    """
    inside = [F.avg(F.when(F.col("pos") >= k, F.abs(F.col("value") - F.col(f"_lag{k}")))).alias(f"mad{k}") for k in LAGS]
    stats = segments.groupBy(*keys).agg(*stat_columns(), *inside)
    return stats.withColumns({f"zmad{k}": F.col(f"mad{k}") / (F.col("std") + F.lit(EPS)) for k in LAGS})


def segment_feature_table(segments: DataFrame, recording: Sequence[str], channels: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """(recording..., seg, features): 13 statistics per channel, index 13·channel + f.

    The statistics are those of :func:`segment_statistics`, the last four rounded half-even to
    2 places. Segments must be present on every listed channel.
    """
    stats = segment_statistics(segments, [*recording, "channel", "seg"])
    feats = F.array(*SEGMENT_STATISTICS[:9], *[F.bround(c, 2) for c in SEGMENT_STATISTICS[9:]])
    per_channel = stats.select(*recording, "seg", "channel", feats.alias("_f"))
    wide = per_channel.groupBy(*recording, "seg").pivot("channel", list(channels)).agg(F.first("_f"))
    cols = [F.col(f"`{c}`") for c in channels]
    complete = wide
    for c in cols:
        complete = complete.filter(c.isNotNull())
    return complete.select(*recording, F.col("seg").cast("int").alias("seg"), F.concat(*cols).alias("features"))


def purged_split(segments: DataFrame, recording: Sequence[str], w: int, s: int) -> DataFrame:
    """Adds split: segment n div 2 of each recording is 'test', the (W-1) div S on either side are dropped."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*recording))
    gap = (w - 1) // s
    staged = segments.withColumn("_test", (n / 2).cast("int"))
    dist = F.abs(F.col("seg") - F.col("_test"))
    split = F.when(dist == 0, F.lit("test")).when(dist > gap, F.lit("train"))
    return staged.withColumn("split", split).filter(F.col("split").isNotNull()).drop("_test")


def standardize(rows: DataFrame, features: str = "features", split: str = "split") -> DataFrame:
    """Scale every row's feature array by the train rows' per-index mean and population std (0 -> 1).

    The statistics are one pair per feature index, so they are brought to the
    driver (as wide as the feature vector, never as long as the data) and
    applied as literal arrays inside one projection.
    """
    train = rows.filter(F.col(split) == "train").select(F.posexplode(features).alias("_i", "_x"))
    stats = train.groupBy("_i").agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_s")).orderBy("_i").collect()
    width = (max(r["_i"] for r in stats) + 1) if stats else 0
    means = [0.0] * width
    stds = [1.0] * width
    for r in stats:
        means[r["_i"]] = r["_m"] if r["_m"] is not None else 0.0
        stds[r["_i"]] = r["_s"] if r["_s"] not in (None, 0.0) else 1.0
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    std_arr = F.array(*[F.lit(float(v)) for v in stds])
    return rows.withColumn(features, F.transform(features, lambda x, i: (x - mean_arr[i]) / std_arr[i]))


def regroup(label: Column | str) -> Column:
    """Eight emotion classes to three groups: 0 neutral (0, 7), 2 positive (4, 5, 6), 1 negative (others)."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c.isin(0, 7), F.lit(0)).when(c.isin(4, 5, 6), F.lit(2)).otherwise(F.lit(1))).cast("int")


# --- set B: whole-day series cut by boundaries --------------------------------------

def day_intervals(marks: DataFrame) -> DataFrame:
    """(rec_day, k, lo, hi): piece k is [t_k, t_(k+1)) for consecutive marks of a day."""
    w = Window.partitionBy("rec_day").orderBy("k")
    return (marks.select("rec_day", "k", "t").withColumn("hi", F.lead("t").over(w))
            .filter(F.col("hi").isNotNull()).select("rec_day", F.col("k").cast("int"), F.col("t").alias("lo"), "hi"))


def cut_pieces(signals: DataFrame, marks: DataFrame) -> DataFrame:
    """(rec_day, channel, label, offset, t, value): samples inside a piece; others drop; NaN -> null."""
    iv = day_intervals(marks)
    joined = range_join(signals, iv, ["rec_day"], "t", "lo", "hi")
    return joined.select("rec_day", "channel", F.col("k").alias("label"), (F.col("t") - F.col("lo")).cast("int").alias("offset"),
                         "t", nan_to_null("value").alias("value"))


def tails_before(signals: DataFrame, marks: DataFrame, n: int = 2001) -> DataFrame:
    """(rec_day, channel, label, idx, pos, t, value): the n samples before each mark but the first."""
    iv = marks.filter(F.col("k") >= 1).select("rec_day", (F.col("k") - 1).cast("int").alias("label"),
                                              (F.col("t") - n).alias("lo"), F.col("t").alias("hi"))
    joined = range_join(signals, iv, ["rec_day"], "t", "lo", "hi")
    idx = (F.col("t") - F.col("lo")).cast("int")
    return joined.select("rec_day", "channel", "label", idx.alias("idx"), (F.col("label") * n + idx).cast("int").alias("pos"),
                         "t", nan_to_null("value").alias("value"))


def pad_and_shift(df: DataFrame, keys: list[str], idx: str, value: str, length: int, offset: int = 0,
                  fill: float | None = 0.0) -> DataFrame:
    """Place each series (per ``keys``) into a frame of ``length`` samples starting ``offset`` later.

    Every frame position 0..length-1 gets a row; positions without a sample get
    ``fill`` (0.0 or null), present nulls stay null, samples shifted past the
    frame are dropped. Frames exist for series with at least one sample.
    """
    shifted = (df.select(*keys, (F.col(idx) + offset).alias(idx), F.col(value), F.lit(True).alias("_here"))
               .filter((F.col(idx) >= 0) & (F.col(idx) < length)))
    frame = df.select(*keys).distinct().withColumn(idx, F.explode(F.sequence(F.lit(0), F.lit(length - 1))))
    placed = frame.join(shifted, [*keys, idx], "left")
    filled = F.when(F.col("_here"), F.col(value)).otherwise(F.lit(fill).cast("double"))
    return placed.select(*keys, idx, filled.alias(value))
