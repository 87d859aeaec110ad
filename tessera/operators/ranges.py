"""Sums over ranges of long series, without a task for each whole series and without pairs.

A series is cut into blocks of positions. Each block is summed up in its own task, and the small
table of block totals carries the sums on from block to block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ship_package

BLOCK = 1 << 16  # positions of a series that one task handles at a time


def _names(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def prefix_sums(df: DataFrame, key: str | Sequence[str], pos: str, value: str, out: str = "_p", block: int = BLOCK) -> DataFrame:
    """``df`` with ``out``, the sum of ``value`` up to and with each row of its series, and the row's ``_block``."""
    keys = _names(key)
    cut = df.withColumn("_block", F.floor(F.col(pos) / block))
    totals = cut.groupBy(*keys, "_block").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn("_within", F.sum(value).over(within)).join(before, [*keys, "_block"])
            .withColumn(out, F.col("_within") + F.col("_before")).drop("_within", "_before"))


def count_bands(starts: np.ndarray, ends: np.ndarray, lo: int, hi: int) -> int:
    """Pairs i <= j with ``lo <= ends[j] - starts[i] <= hi``, counted by merging halves instead of forming pairs.

    At each level, all left halves are sorted at once and the ends in the right halves look up
    how many starts of their left neighbour lie in their band.
    """
    n, kinds = len(starts), np.unique(starts)
    rank = np.searchsorted(kinds, starts)
    first, last = np.searchsorted(kinds, ends - hi, "left"), np.searchsorted(kinds, ends - lo, "right")
    total, width, place = int(((first <= rank) & (rank < last)).sum()), 1, np.arange(n)
    while width < n:
        merged, right = place // (2 * width) * (n + 1), place // width % 2 == 1
        left = np.sort((merged + rank)[~right])
        total += int((np.searchsorted(left, (merged + last)[right]) - np.searchsorted(left, (merged + first)[right])).sum())
        width *= 2
    return total


def count_range_sums(df: DataFrame, key: str, order: str, value: str, lo: int, hi: int, block: int = BLOCK) -> DataFrame:
    """(key, n): number of index pairs i <= j whose run sum Σ x[i..j] lies in [lo, hi].

    A run's sum is the prefix sum at its end less the one before its start. Runs inside a block
    are counted by :func:`count_bands`, runs over several blocks by :func:`_runs_across`; neither
    forms pairs, so a flat series costs no more than any other.
    """
    if hi < lo:
        raise ValueError("hi must be >= lo")
    ship_package(df.sparkSession)
    rows = df.select(key, order, F.col(value).cast("long").alias("_x"))
    sums = prefix_sums(rows, key, order, "_x", "_end", block).withColumn("_start", F.col("_end") - F.col("_x"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        n = count_bands(pdf["_start"].to_numpy(np.int64), pdf["_end"].to_numpy(np.int64), lo, hi)
        return pd.DataFrame({key: pdf[key].iloc[:1], "n": [n]})

    kind = dict(df.dtypes)[key]
    inside = sums.select(key, "_block", order, "_start", "_end").groupBy(key, "_block").applyInPandas(run, f"{key} {kind}, n long")
    return inside.unionByName(_runs_across(sums, key, lo, hi)).groupBy(key).agg(F.sum("n").cast("long").alias("n"))


def _runs_across(sums: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """(key, n): runs that end in a later block than they start.

    The starts that fit an end lie in [end - hi, end - lo]. That band is covered by at most two
    aligned intervals of each power of two, so starts are counted for each interval and block, and
    an end reads the running counts of its few intervals.
    """
    levels = F.sequence(F.lit(0), F.lit(int(hi - lo + 1).bit_length()))
    spans = sums.groupBy(key).agg(F.min("_block").alias("_from"), F.max("_block").alias("_to")).filter("_from < _to")
    long = sums.join(spans, key)
    starts = (long.filter("_block < _to").groupBy(key, "_block", "_start").agg(F.count("*").alias("_n"))
              .select(key, "_block", F.explode(levels).alias("_level"), "_start", "_n")
              .groupBy(key, "_block", "_level", F.expr("shiftright(_start, _level)").alias("_node")).agg(F.sum("_n").alias("starts")))

    def nodes(level: Column) -> Column:
        low = -F.call_function("shiftright", hi - F.col("_end"), level)  # first interval inside the band
        high = F.call_function("shiftright", F.col("_end") - (lo - 1), level)  # first one beyond it
        return F.array(F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), F.struct(level.alias("level"), low.alias("node"))),
                       F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), F.struct(level.alias("level"), (high - 1).alias("node"))))

    asked = F.explode(F.array_compact(F.flatten(F.transform(levels, nodes))))
    ends = (long.filter("_block > _from").groupBy(key, "_block", "_end").agg(F.count("*").alias("_n"))
            .select(key, "_block", "_n", asked.alias("_a"))
            .groupBy(key, "_block", F.col("_a.level").alias("_level"), F.col("_a.node").alias("_node")).agg(F.sum("_n").alias("ends")))
    met = starts.join(ends, [key, "_block", "_level", "_node"], "full")
    earlier = Window.partitionBy(key, "_level", "_node").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return met.select(key, (F.col("ends") * F.sum("starts").over(earlier)).alias("n")).filter("n > 0")


def range_sums(values: DataFrame, updates: DataFrame, ranges: DataFrame, key: str | Sequence[str], pos: str, value: str,
               lo: str = "lo", hi: str = "hi", block: int = BLOCK) -> DataFrame:
    """(key, lo, hi, total): inclusive range sums after additive point updates.

    Updates are added to the values at their positions. The ends of all ranges join the series as
    zeros, so each total is the difference of two prefix sums found by equality. A range that ends
    before it starts is empty.
    """
    keys = _names(key)
    wanted = ranges.select(*keys, lo, hi).distinct()
    ends = wanted.select(*keys, F.explode(F.array(F.col(lo) - 1, F.col(hi))).alias(pos), F.lit(0.0).alias("_v"), F.lit(1).alias("_end"))
    points = (values.unionByName(updates).select(*keys, pos, F.col(value).cast("double").alias("_v"), F.lit(0).alias("_end"))
              .unionByName(ends).groupBy(*keys, pos).agg(F.sum("_v").alias("_v"), F.max("_end").alias("_end")))
    found = prefix_sums(points, keys, pos, "_v", block=block).filter("_end = 1")
    upper = found.select(*keys, F.col(pos).alias(hi), F.col("_p").alias("_upper"))
    lower = found.select(*keys, (F.col(pos) + 1).alias(lo), F.col("_p").alias("_lower"))
    total = F.when(F.col(lo) <= F.col(hi), F.col("_upper") - F.col("_lower")).otherwise(0.0)
    return wanted.join(upper, [*keys, hi]).join(lower, [*keys, lo]).select(*keys, lo, hi, total.alias("total"))


def rectangle_sums(cells: DataFrame, rects: DataFrame, key: str | Sequence[str], r: str = "r", c: str = "c", v: str = "v",
                   block: int = BLOCK) -> DataFrame:
    """(key, rect_id, total) of a grid's cells (key, r, c, v) inside rectangles (key, rect_id, r0, r1, c0, c1).

    Bounds are inclusive; missing cells count as 0. A summed-area table answers a rectangle from
    its four corners. It is built in two passes of :func:`prefix_sums`, down the columns and then
    along the rows that rectangles touch, so a large grid spreads over tasks in tiles.
    """
    keys = _names(key)
    rows = rects.select(*keys, F.explode(F.array(F.col("r0") - 1, F.col("r1"))).alias(r)).distinct()
    edges = rects.select(*keys, F.explode(F.array(F.col("c0") - 1, F.col("c1"))).alias(c)).distinct()
    columns = cells.select(*keys, c).distinct()
    zero = F.lit(0.0).alias("_v")
    grid = (cells.select(*keys, r, c, F.col(v).cast("double").alias("_v"), F.lit(0).alias("_asked"))
            .unionByName(rows.join(columns, keys).select(*keys, r, c, zero, F.lit(1).alias("_asked")))
            .groupBy(*keys, r, c).agg(F.sum("_v").alias("_v"), F.max("_asked").alias("_asked")))
    down = prefix_sums(grid, [*keys, c], r, "_v", "_down", block).filter("_asked = 1").select(*keys, r, c, F.col("_down").alias("_v"))
    down = down.unionByName(rows.join(edges, keys).select(*keys, r, c, zero)).groupBy(*keys, r, c).agg(F.sum("_v").alias("_v"))
    table = prefix_sums(down, [*keys, r], c, "_v", "_s", block).select(*keys, r, c, "_s")
    corners = rects.select(*keys, "rect_id", F.inline(F.array(*[
        F.struct(row.alias(r), column.alias(c), F.lit(sign).alias("_sign"))
        for row, column, sign in [(F.col("r1"), F.col("c1"), 1), (F.col("r0") - 1, F.col("c1"), -1),
                                  (F.col("r1"), F.col("c0") - 1, -1), (F.col("r0") - 1, F.col("c0") - 1, 1)]])))
    # Rectangles made from few rows look small to the planner, so their corners would be broadcast whole.
    return corners.hint("merge").join(table, [*keys, r, c]).groupBy(*keys, "rect_id").agg(F.sum(F.col("_s") * F.col("_sign")).alias("total"))
