"""Order-dependent operators without single-partition windows.

Global numbering range-partitions the rows, numbers them inside each sorted
partition and adds the row counts of the partitions before it. Per-group
top-n salts every group into buckets so a hot group is ranked by many tasks.
Rank and pair sums over small value domains are solved with aggregates, so a
user holding a third of all rows is never sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ColumnLike = Column | str

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(df: DataFrame, order: Sequence[ColumnLike], name: str = "pos",
                      num_partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a unique key. Rows are range-partitioned on it (Spark
    samples the split points), sorted within partitions and checkpointed so the
    in-partition index is stable; offsets come from one count per partition,
    a table as small as the partition count.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    ranged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_off") + local + F.lit(1)).drop("_rid", "_part", "_off")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], n: int,
                    rank: str = "rank", salt_by: Sequence[str] | None = None,
                    salt_buckets: int = 16) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based ``rank``.

    Two stages: rank within (group, salt bucket) and keep n, then rank the at
    most n * salt_buckets survivors per group. The top n of a group is always
    among the survivors, so the result is exact while no task holds a whole hot
    group. ``order`` should be unique within a group for a deterministic cut.
    """
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in keys]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*_cols(order))
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= n)
    second = Window.partitionBy(*keys).orderBy(*_cols(order))
    ranked = survivors.withColumn(rank, F.row_number().over(second)).filter(F.col(rank) <= n)
    return ranked.drop("_salt", "_r")


def rank_decayed_sum(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Per key, sum of max(value - rank, 0) with rank the 0-based position by value descending.

    Equal values are interchangeable, so the sum depends only on how many rows
    carry each value: aggregate (key, value) counts first, then each value
    occupies ranks [a, a + count) and contributes an arithmetic series.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    a = F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("long")
    staged = counts.withColumn("_a", a)
    # Ranks r in [a, b) have value - r > 0, with b = min(a + count, value).
    b = F.least(F.col("_a") + F.col("_c"), F.col(value).cast("long"))
    m = F.greatest(b - F.col("_a"), F.lit(0))
    series = m * F.col(value) - ((m * (F.col("_a") + b - F.lit(1))) / F.lit(2)).cast("long")
    return staged.groupBy(key).agg(F.sum(series).cast("long").alias(name))


BUCKET_ROWS = 1_000_000


def _bucket_width(df: DataFrame, key: str, x: str, target_rows: int, min_width: int) -> int:
    """Time-bucket width so that the busiest key's buckets hold about ``target_rows`` rows each."""
    stats = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"))
             .agg(F.max("_n"), F.min("_lo"), F.max("_hi")).first())
    n_max, lo, hi = stats
    if not n_max:
        return min_width
    span = int(hi) - int(lo) + 1
    return max(min_width, -(-span * target_rows // int(n_max)))


def concordant_gap_sum(df: DataFrame, key: str, x: str, v: str, levels: Sequence[int] = (1, 2, 3, 4, 5),
                       bucket: int | None = None, name: str = "total", shift: int = 1_600_000_000,
                       target_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per key, sum of (x_j - x_i) over pairs with x_i < x_j and v_i <= v_j.

    ``x`` is an integer (whole seconds), ``v`` takes values in ``levels``. Pairs
    in different time buckets are counted from per-bucket, per-level count and
    sum aggregates with a running total over buckets; pairs inside one bucket by
    a window over that bucket only. Without an explicit ``bucket`` width, one
    small aggregate sizes it so the busiest key's buckets hold about
    ``target_rows`` rows: small keys stay in one bucket, a hot key is cut by
    time. ``shift`` is subtracted from x to keep the products small; pair gaps
    do not change.
    """
    levels = list(levels)
    # Sizing, the in-bucket half and the cross-bucket half all read the input:
    # materialise the three needed columns once.
    df = cut_lineage(df.select(key, x, v))
    if bucket is None:
        bucket = _bucket_width(df, key, x, target_rows, 3600)
    # One shuffle on (key, time bucket): the pre-aggregate, the in-bucket window and the
    # per-bucket level totals below all reuse this partitioning, and a hot key is split by time.
    rows = (df.select(F.col(key), (F.col(x) - F.lit(shift)).alias("_x"), F.col(v).alias("_v"))
            .withColumn("_b", F.floor(F.col("_x") / F.lit(bucket))).repartition(key, "_b"))
    base = cut_lineage(rows.groupBy(key, "_b", "_x", "_v").agg(F.count(F.lit(1)).alias("_c")))

    # Pairs inside a bucket: earlier rows of the same bucket, by level.
    inside = Window.partitionBy(key, "_b").orderBy("_x").rangeBetween(Window.unboundedPreceding, -1)
    within_terms = []
    for lv in levels:
        cnt = F.coalesce(F.sum(F.when(F.col("_v") == lv, F.col("_c"))).over(inside), F.lit(0))
        sx = F.coalesce(F.sum(F.when(F.col("_v") == lv, F.col("_c") * F.col("_x"))).over(inside), F.lit(0))
        within_terms.append(F.when(F.col("_v") >= lv, F.col("_x") * cnt - sx).otherwise(F.lit(0)))
    within = (base.withColumn("_w", F.col("_c") * sum(within_terms[1:], within_terms[0]))
              .groupBy(key).agg(F.sum("_w").alias("_part")))

    # Pairs across buckets: per-bucket level totals, summed over earlier buckets.
    per_level = base.groupBy(key, "_b", "_v").agg(F.sum("_c").alias("_cg"), F.sum(F.col("_c") * F.col("_x")).alias("_sg"))
    bucket_tot = per_level.groupBy(key, "_b").agg(
        *[F.sum(F.when(F.col("_v") == lv, F.col("_cg")).otherwise(0)).alias(f"_c{i}") for i, lv in enumerate(levels)],
        *[F.sum(F.when(F.col("_v") == lv, F.col("_sg")).otherwise(0)).alias(f"_s{i}") for i, lv in enumerate(levels)],
    )
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = bucket_tot.select(
        key, "_b",
        *[F.coalesce(F.sum(f"_c{i}").over(earlier), F.lit(0)).alias(f"_cc{i}") for i in range(len(levels))],
        *[F.coalesce(F.sum(f"_s{i}").over(earlier), F.lit(0)).alias(f"_cs{i}") for i in range(len(levels))],
    )
    cross_terms = [F.when(F.col("_v") >= lv, F.col("_sg") * F.col(f"_cc{i}") - F.col("_cg") * F.col(f"_cs{i}"))
                   .otherwise(F.lit(0)) for i, lv in enumerate(levels)]
    cross = (per_level.join(cum, [key, "_b"])
             .withColumn("_w", sum(cross_terms[1:], cross_terms[0]))
             .groupBy(key).agg(F.sum("_w").alias("_part")))

    return within.unionByName(cross).groupBy(key).agg(F.sum("_part").cast("long").alias(name))


def equal_folds(df: DataFrame, order: Sequence[ColumnLike], k: int = 5, name: str = "fold") -> DataFrame:
    """Consecutive folds in the total order: the first N mod k folds get one extra row."""
    total = df.count()
    q, r = divmod(total, k)
    numbered = global_row_number(df, order, "_pos")
    big = r * (q + 1)
    idx = F.col("_pos") - F.lit(1)
    if q == 0:
        fold = idx
    else:
        fold = F.when(F.col("_pos") <= big, F.floor(idx / F.lit(q + 1))).otherwise(
            F.lit(r) + F.floor((idx - F.lit(big)) / F.lit(q)))
    return numbered.withColumn(name, fold.cast("int")).drop("_pos")


def dense_ids(df: DataFrame, col: str, name: str = "dense_id", start: int = 1) -> DataFrame:
    """Consecutive ids for the distinct values of ``col`` in ascending order."""
    distinct = df.select(col).distinct()
    numbered = global_row_number(distinct, [F.col(col).asc()], "_pos")
    return numbered.select(col, (F.col("_pos") + F.lit(start - 1)).cast("long").alias(name))


def visits(df: DataFrame, key: str, ts: str, totals: dict[str, Column], gap_s: int = 1800,
           chunk_s: int = 86_400) -> DataFrame:
    """(key, start_ts, end_ts, totals...): rows of a key up to ``gap_s`` seconds apart are one visit.

    ``totals`` maps names to what each row adds to its visit. Rows are summed per time first and
    joined to visits within chunks of ``chunk_s`` seconds, so a busy key is cut by time; only the
    few visits of each chunk are then joined across chunk borders.
    """
    sums = [F.sum(c).alias(c) for c in totals]
    moments = (df.select(key, F.col(ts).alias("start_ts"), F.col(ts).alias("end_ts"), *[c.alias(n) for n, c in totals.items()])
               .groupBy(key, "start_ts", "end_ts").agg(*sums)
               .withColumn("_chunk", F.floor(F.unix_seconds("start_ts") / F.lit(chunk_s))))

    def joined(parts: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("start_ts")
        silence = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(order))
        begun = parts.withColumn("_new", F.when(silence <= gap_s * 1_000_000, 0).otherwise(1))
        numbered = begun.withColumn("_visit", F.sum("_new").over(order))
        return numbered.groupBy(*within, "_visit").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *sums)

    return joined(joined(moments, [key, "_chunk"]), [key]).select(key, "start_ts", "end_ts", *totals)
