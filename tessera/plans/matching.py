"""Jobs that match set-A GSR recordings against set-B GSR day series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import signals as sg
from tessera.operators import spectra
from tessera.sources.tables import read_table

GSR_A = 2  # channel index of GSR in set A
PROBE_T = 8  # the ninth sample


def probe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(probe_day, label, t, value): set-A GSR samples, non-finite as null."""
    a = sg.unpivot_wide(read_table(spark, data_dir, "physio_a")).filter(F.col("channel") == GSR_A)
    return a.select(F.col("rec_day").alias("probe_day"), "label", "t", "value")


def candidate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(candidate_day, t, value): set-B GSR samples, NaN as null."""
    b = read_table(spark, data_dir, "physio_b").filter(F.col("channel") == "GSR")
    return b.select(F.col("rec_day").alias("candidate_day"), "t", sg.nan_to_null("value").alias("value"))


def match_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe and candidate day: how many candidate samples equal the probe's ninth sample exactly."""
    probes = probe_series(spark, data_dir).filter((F.col("t") == PROBE_T) & F.col("value").isNotNull())
    probes = probes.select("probe_day", "label", F.col("value").alias("_v"))
    cands = candidate_series(spark, data_dir).filter(F.col("value").isNotNull())
    cands = cands.groupBy("candidate_day", "value").agg(F.count(F.lit(1)).alias("_n"))  # a frequent value meets the probes once a day
    hits = cands.join(probes, cands["value"] == probes["_v"])
    return hits.groupBy("probe_day", "label", "candidate_day").agg(F.sum("_n").alias("hits"))


MATCH_BY_VALUE_SQL = """
WITH a AS (SELECT rec_day AS probe_day, CAST((c - 1) % 8 AS INTEGER) AS label, x
           FROM (SELECT rec_day, t, unnest(v) AS x, unnest(range(1, len(v) + 1)) AS c FROM physio_a)
           WHERE t = 8 AND c - 1 >= 16 AND c - 1 < 24 AND NOT isnan(x) AND NOT isinf(x)),
b AS (SELECT rec_day AS candidate_day, value FROM physio_b WHERE channel = 'GSR' AND CAST(value AS VARCHAR) NOT ILIKE '%nan%')
SELECT a.probe_day, a.label, b.candidate_day, COUNT(*) AS hits FROM a JOIN b ON a.x = b.value GROUP BY ALL
"""


def best_xcorr_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set-A GSR recording, the set-B GSR day with the highest raw cross-correlation peak."""
    probes = probe_series(spark, data_dir).groupBy("probe_day", "label").agg(
        F.array_sort(F.collect_list(F.struct("t", "value"))).alias("_s"))
    probes = probes.select("probe_day", "label", F.col("_s.t").alias("tx"), F.col("_s.value").alias("x"))
    cands = candidate_series(spark, data_dir).groupBy("candidate_day").agg(
        F.array_sort(F.collect_list(F.struct("t", "value"))).alias("_s"))
    cands = cands.select("candidate_day", F.col("_s.t").alias("ty"), F.col("_s.value").alias("y"))
    return spectra.best_xcorr(probes, cands)
