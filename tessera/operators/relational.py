"""Grouped aggregates and small-dictionary lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def average_by_key(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per key: exact mean, mean rounded half-up to 2 places, floor mean in integer arithmetic, count.

    Rows with a null ``col`` do not count; a key with no values gets nulls.
    """
    agg = df.groupBy(key).agg(F.sum(F.col(col).cast("long")).alias("_s"), F.count(col).alias("n"))
    avg = F.try_divide(F.col("_s").cast("double"), F.col("n").cast("double"))
    # Floor division that stays exact for negative sums too.
    q = F.floor(F.try_divide(F.col("_s"), F.col("n")))
    return agg.select(key, avg.alias("avg"), F.round(avg, 2).alias("avg_2dp"),
                      q.cast("long").alias("avg_int"), "n")


def to_fahrenheit(tenths_c: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, rounded half-up to 2 places."""
    return F.round(tenths_c * F.lit(0.1) * F.lit(9) / F.lit(5) + F.lit(32), 2)


def map_lookup(col: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Replace a code by its name from a small literal dictionary, with a fallback."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(found, F.lit(default)) if default is not None else found


def position_in(col: Column | str, vocabulary: list[str]) -> Column:
    """0-based position of the value in a fixed list (exact match); null when absent."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First k rows of an ordering with a 1-based rank.

    ``orderBy().limit()`` is planned as a distributed take-ordered (each task
    keeps its k best); the rank is numbered over those k rows only.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
