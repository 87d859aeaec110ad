"""Per-recording numeric kernels that built-in expressions cannot state: convolution, FFT spectra
and cross-correlation.

Each kernel runs in ``applyInPandas`` over one recording (a bounded group:
one piece or one day) or in ``cogroup`` cells of probes and the candidates they ask for, with
NumPy on Arrow batches. Spark forms the groups with a shuffle on their keys.
"""

from __future__ import annotations

from collections.abc import Callable
from math import fsum

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package


def _dense(idx: np.ndarray, values: np.ndarray, length: int | None = None) -> np.ndarray:
    """Values placed by 0-based index into a NaN-filled array (missing samples stay NaN)."""
    n = int(idx.max()) + 1 if length is None else length
    out = np.full(n, np.nan)
    out[idx.astype(np.int64)] = values.astype(np.float64)
    return out


def symmetric_hann(m: int) -> np.ndarray:
    """0.5 - 0.5 cos(2πj/(m-1)), j = 0..m-1, normalised to unit sum."""
    if m == 1:
        w = np.ones(1)
    else:
        w = 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(m) / (m - 1))
    return w / w.sum()


def hann_smooth(pieces: DataFrame, keys: list[str], idx: str = "idx", value: str = "value") -> DataFrame:
    """(keys..., i, value): convolution of each recording with a unit-sum Hann window of N div 4 samples.

    N = max idx + 1 per recording; outputs i = 0..N-m; an output is null when
    any sample in its window is null or missing.
    """
    ship_package(pieces.sparkSession)
    schema = ", ".join([f"{k} {t}" for k, t in pieces.select(*keys).dtypes]) + ", i int, value double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _dense(pdf[idx].to_numpy(), pdf[value].astype("float64").to_numpy())
        n = len(x)
        m = n // 4
        if m < 1:
            return pd.DataFrame(columns=[*keys, "i", "value"])
        y = np.correlate(x, symmetric_hann(m), mode="valid")
        out = pd.DataFrame({"i": np.arange(len(y), dtype=np.int32), "value": y})
        out["value"] = out["value"].where(~np.isnan(out["value"]), None)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "i", "value"]]

    return pieces.select(*keys, idx, value).groupBy(*keys).applyInPandas(run, schema)


def welch(x: np.ndarray, rate: float, seg_len: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """One-sided Welch density: periodic Hann segments of min(seg_len, N), half overlap, mean removed,
    zero-padded to nfft = 2^(floor(log2 N) + 1), scaled by 1 / (rate · Σw²)."""
    n = len(x)
    length = min(seg_len, n)
    step = length // 2
    nfft = 2 ** (int(np.floor(np.log2(n))) + 1)
    w = 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(length) / length)
    starts = range(0, n - length + 1, step)
    segs = np.stack([x[s:s + length] for s in starts])
    segs = (segs - segs.mean(axis=1, keepdims=True)) * w
    spec = np.abs(np.fft.rfft(segs, n=nfft, axis=1)) ** 2 / (rate * (w ** 2).sum())
    spec[:, 1:-1] *= 2.0
    psd = spec.mean(axis=0)
    freqs = np.arange(len(psd)) * rate / nfft
    return freqs, psd


def welch_psd(pieces: DataFrame, keys: list[str], length: int, rate: float = 20.0, idx: str = "idx",
              value: str = "value") -> DataFrame:
    """(keys..., bin, freq, psd) for every recording with all ``length`` samples present and non-null."""
    ship_package(pieces.sparkSession)
    schema = ", ".join([f"{k} {t}" for k, t in pieces.select(*keys).dtypes]) + ", bin int, freq double, psd double"
    complete = pieces.filter(F.col(value).isNotNull() & (F.col(idx) >= 0) & (F.col(idx) < length))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = [*keys, "bin", "freq", "psd"]
        if pdf[idx].nunique() != length:
            return pd.DataFrame(columns=cols)
        x = _dense(pdf[idx].to_numpy(), pdf[value].to_numpy(), length)
        if np.isnan(x).any():
            return pd.DataFrame(columns=cols)
        freqs, psd = welch(x, rate)
        out = pd.DataFrame({"bin": np.arange(len(psd), dtype=np.int32), "freq": freqs, "psd": psd})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[cols]

    return complete.select(*keys, idx, value).groupBy(*keys).applyInPandas(run, schema)


def _exact_peak(x: np.ndarray, y: np.ndarray, approximate: np.ndarray) -> tuple[float, int]:
    """Highest correlation and its smallest lag; lags that rounding may have swapped are summed exactly."""
    slack = 1e-9 * float(np.linalg.norm(x) * np.linalg.norm(y))
    best = (-np.inf, 0)
    for k in np.flatnonzero(approximate >= approximate.max() - slack):
        lag = int(k) - (len(x) - 1)
        start, stop = max(0, -lag), min(len(x), len(y) - lag)
        total = fsum(x[start:stop] * y[start + lag:stop + lag])
        if total > best[0]:
            best = (total, lag)
    return best


def window_norm(y: np.ndarray, length: int) -> float:
    """Largest Euclidean norm of ``length`` neighbouring samples."""
    sums = np.concatenate([[0.0], np.cumsum(y ** 2)])
    return float(np.sqrt((sums[length:] - sums[:-length]).max() if len(y) >= length else sums[-1]))


def blocks_in_reach(norm: np.ndarray, peak: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """How many leading blocks may hold a correlation of at least ``peak`` with probes of the given norms.

    No correlation exceeds the product of both norms; ``largest`` falls from block to block.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where(norm > 0, peak * (1 - np.sign(peak) * 1e-9) / norm, -np.inf)
    return np.searchsorted(-largest, -least, side="right")


def best_xcorr(probes: DataFrame, candidates: DataFrame, probe_rows: int = 64, candidate_rows: int = 16) -> DataFrame:
    """(probe_day, label, candidate_day, lag, peak): per probe, the candidate with the highest raw cross-correlation.

    Inputs hold one row per series with sample indexes and values as arrays
    (missing and null samples count 0): probes (probe_day, label, tx, x),
    candidates (candidate_day, ty, y). c(lag) =
    Σ_t x[t]·y[t + lag] over all overlapping lags, via FFT. Ties go to the
    smaller candidate day, then the smaller lag.

    Candidates are put in order of their :func:`window_norm`. Each probe is compared with the first
    block; the peak found there rules out the blocks whose norms are too small to reach it.
    """
    from pyspark.sql.functions import pandas_udf

    from tessera.operators.ordered import global_row_number
    from tessera.session import cut_lineage

    spark = probes.sparkSession
    ship_package(spark)
    longest = probes.agg(F.max(F.array_max("tx") + 1)).first()[0] or 1

    def series(t, v) -> np.ndarray:
        return np.nan_to_num(_dense(np.asarray(t), np.asarray(v, dtype=np.float64)))

    @pandas_udf("double")
    def norm_of(t: pd.Series, v: pd.Series) -> pd.Series:
        return pd.Series([window_norm(series(*row), longest) for row in zip(t, v)], dtype=float)

    sized = cut_lineage(candidates.withColumn("_norm", norm_of("ty", "y")))
    order = global_row_number(sized.select("candidate_day", "_norm"), [F.desc("_norm"), F.col("candidate_day")], "_n")
    per_block = max(candidate_rows, -(-sized.count() // 4096))  # so that the driver holds 4,096 norms at most
    first = order.agg(F.min("_n")).first()[0] or 0
    order = cut_lineage(order.withColumn("_rb", F.floor((F.col("_n") - first) / per_block).cast("int")).drop("_n"))
    largest = np.array([r[1] for r in order.groupBy("_rb").agg(F.max("_norm")).orderBy("_rb").collect()])
    held = sized.drop("_norm").join(order, "candidate_day")
    blocks = max(1, -(-probes.count() // probe_rows))
    asked = cut_lineage(probes.withColumn("_lb", F.pmod(F.xxhash64("probe_day", "label"), F.lit(blocks)).cast("int"))
                        .withColumn("_norm", norm_of("tx", "x")))

    @pandas_udf("int")
    def reach(norm: pd.Series, peak: pd.Series) -> pd.Series:
        return pd.Series(blocks_in_reach(norm.to_numpy(), peak.to_numpy(), largest))

    found = cut_lineage(_best_in_blocks(asked.withColumn("_rb", F.lit(0)), held, series))
    again = asked.join(found.select("probe_day", "label", "_b.peak"), ["probe_day", "label"]).withColumn("_last", reach("_norm", "peak") - 1)
    again = again.filter("_last > 0").withColumn("_rb", F.explode(F.sequence(F.lit(1), "_last"))).drop("peak", "_last")
    best = found.unionByName(_best_in_blocks(again, held, series)).groupBy("probe_day", "label").agg(F.max("_b").alias("_b"))
    return best.select("probe_day", "label", (-F.col("_b._d")).alias("candidate_day"),
                       (-F.col("_b._l")).cast("int").alias("lag"), F.col("_b.peak").alias("peak"))


def _best_in_blocks(asked: DataFrame, held: DataFrame, series: Callable) -> DataFrame:
    """(probe_day, label, _b): each probe's best candidate in the blocks ``_rb`` that it asks for."""
    schema = "probe_day long, label int, peak double, _d long, _l long"

    def run(pl: pd.DataFrame, cd: pd.DataFrame) -> pd.DataFrame:
        rows = []
        ys = [(int(r.candidate_day), r.norm, series(r.ty, r.y)) for r in cd.rename(columns={"_norm": "norm"}).itertuples()] if len(pl) else []
        for p in pl.rename(columns={"_norm": "norm"}).itertuples():
            x, best = series(p.tx, p.x), None
            for day, norm, y in ys:
                if best and p.norm * norm < best[0] * (1 - 1e-9):
                    continue
                nfft = 1 << int(np.ceil(np.log2(len(x) + len(y) - 1)))
                c = np.fft.irfft(np.fft.rfft(y, nfft) * np.conj(np.fft.rfft(x, nfft)), nfft)
                # lags -(len(x)-1) .. len(y)-1, negative lags wrap to the end
                full = np.concatenate([c[nfft - (len(x) - 1):], c[:len(y)]]) if len(x) > 1 else c[:len(y)]
                peak, lag = _exact_peak(x, y, full)
                best = max(best or (-np.inf, 0, 0), (peak, -day, -lag))
            if best:
                rows.append((int(p.probe_day), int(p.label), *best))
        return pd.DataFrame(rows, columns=["probe_day", "label", "peak", "_d", "_l"])

    cells = asked.select(F.col("_lb").alias("_probes"), F.col("_rb").alias("_block")).distinct()
    held = held.join(cells, F.col("_rb") == F.col("_block")).drop("_rb")
    found = asked.groupBy("_lb", "_rb").cogroup(held.groupBy("_probes", "_block")).applyInPandas(run, schema)
    return found.groupBy("probe_day", "label").agg(F.max(F.struct("peak", "_d", "_l")).alias("_b"))
