"""Product codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks come from k-means in exact integer arithmetic. Most distances are never computed:
for each group of entries a vector keeps a lower bound on its distance to the group and the round
in which that bound was measured. All earlier codebooks are kept, so a bound is lowered by the
true displacement of the entries since its round, the norm of the summed moves, which is smaller
than the sum of their norms (Newling and Fleuret, 2016). Only groups that may still hold a
nearest entry are scanned again.

Every round writes codes and bounds to a table, so a lost executor repeats a part of one round.
Only codebooks and their sums pass through the driver.

Vectors that are null, hold null or non-finite components, or have another length than the one
with the smallest id are dropped. Ties go to the lower entry. Repeated rows are coded alike. With
fewer vectors than entries the codebooks are smaller. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

STEPS = 1024  # a component x counts as floor(STEPS * x)
LARGEST = 1 << 22  # of such an integer; squared distances then stay exact in double precision
GROUPS = 8  # bounds for each part
FAR = 1 << 30


def integer_vectors(df: DataFrame, vector: Column) -> DataFrame:
    """``df`` with the column ``_x``: whole-number components of the rows that can be coded."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.when(F.abs(x) * STEPS < LARGEST, F.floor(x.cast("double") * STEPS).cast("int"))
                        .otherwise(F.raise_error(F.lit(f"components of {LARGEST // STEPS} and more cannot be coded exactly"))))
    return df.filter(vector.isNotNull() & finite).withColumn("_x", whole)


def reassign(x: np.ndarray, history: np.ndarray, code: np.ndarray, low: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """Move each row of ``x`` to its nearest entry of the newest codebook; gives the squared distances.

    ``low[i, g]`` is at most the distance of row i to any entry of group g, its own one left
    out, in the codebook ``history[stamp[i, g]]``. ``code``, ``low`` and ``stamp`` are updated.
    """
    now, newest = history[-1], len(history) - 1
    groups = np.array_split(np.arange(len(now)), low.shape[1])
    group_of = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    shift = np.sqrt(((history - now) ** 2).sum(axis=2))
    moved = np.ceil(np.stack([shift[:, g].max(axis=1, initial=0) for g in groups], axis=1)).astype(np.int64)
    bound = low - moved[stamp, np.arange(len(groups))]
    own = ((x - now[code]) ** 2).sum(axis=1)
    scan = (bound <= 0) | (bound ** 2 <= own[:, None])

    best, entry = own.copy(), code.copy()
    seconds = np.full(low.shape, float(FAR) ** 2)
    for g, members in enumerate(groups):
        rows = np.flatnonzero(scan[:, g])
        if not len(rows) or not len(members):
            continue
        near = x[rows]
        d = (near ** 2).sum(axis=1)[:, None] - 2 * near @ now[members].T + (now[members] ** 2).sum(axis=1)
        pick = d.argmin(axis=1)
        first = d[np.arange(len(rows)), pick]
        if len(members) > 1:
            seconds[rows, g] = np.partition(d, 1, axis=1)[:, 1]
        low[rows, g], stamp[rows, g] = np.sqrt(first), newest
        pick = members[pick]
        better = (first < best[rows]) | ((first == best[rows]) & (pick < entry[rows]))
        best[rows[better]], entry[rows[better]] = first[better], pick[better]

    # The own group's bound leaves out the new entry; that of a group left behind takes the old entry in.
    every, old, new = np.arange(len(x)), group_of[code], group_of[entry]
    left = np.flatnonzero((entry != code) & ~scan[every, old])
    low[left, old[left]], stamp[left, old[left]] = np.minimum(bound[left, old[left]], np.sqrt(own[left])), newest
    fresh = np.flatnonzero(scan[every, new])
    low[fresh, new[fresh]] = np.sqrt(seconds[fresh, new[fresh]])
    code[:] = entry
    return best


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten(), np.int64).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1).astype(np.int32)))


def assign_codes(state: DataFrame, history: np.ndarray) -> DataFrame:
    """One pass of :func:`reassign` over all parts. ``history`` is (rounds, parts, entries, width)."""
    parts, width = history.shape[1], history.shape[3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("_x"), parts * width).astype(np.float64)
            code, low, stamp = (_rows(batch.column(n), k) for n, k in (("_code", parts), ("_low", parts * GROUPS), ("_stamp", parts * GROUPS)))
            error = np.zeros(len(x))
            for k in range(parts):
                own = slice(k * GROUPS, (k + 1) * GROUPS)
                error += reassign(x[:, k * width:(k + 1) * width], history[:, k], code[:, k], low[:, own], stamp[:, own])
            new = {"_code": _lists(code), "_low": _lists(low), "_stamp": _lists(stamp), "_error": pa.array(error.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], names=batch.schema.names)

    return state.mapInArrow(run, state.schema)


def sum_parts(state: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """Sums (parts, entries, width + 1) of the vector parts at each entry; the last column counts them."""
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x, code = _rows(batch.column("_x"), parts * width), _rows(batch.column("_code"), parts)
            for k in range(parts):
                np.add.at(total[k], code[:, k], np.pad(x[:, k * width:(k + 1) * width], ((0, 0), (0, 1)), constant_values=1))
        k, e = np.nonzero(total[:, :, -1])
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[k, e].reshape(-1)), width + 1).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(e), sums], names=["part", "entry", "sums"])

    found = state.select("_x", "_code").mapInArrow(run, "part long, entry long, sums array<long>")
    rows = found.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", i)) for i in range(width + 1)]).alias("sums")).collect()
    total = np.zeros((parts, entries, width + 1), np.int64)
    for r in rows:
        total[r.part, r.entry] = r.sums
    return total


def code_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", parts: int = 4,
                 entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``df`` that can be coded with ``_code`` and ``_error``, and the codebooks (parts, entries, width).

    ``_code`` lists the entry of each part and ``_error`` is the squared distance to them, in
    steps of 1/1024. The first codebooks are the parts of the vectors with the smallest ids.
    """
    spark = df.sparkSession
    ship_package(spark)
    valid = integer_vectors(df, F.col(vector)).drop(vector)
    seeds = [r[0] for r in valid.orderBy(F.col(id_col).asc_nulls_last(), "_x").limit(entries).select("_x").collect()]
    length = len(seeds[0]) if seeds else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    history = np.array([s for s in seeds if len(s) == length], np.int64).reshape(1, -1, parts, length // parts).swapaxes(1, 2)
    blank = {"_code": parts, "_low": parts * GROUPS, "_stamp": parts * GROUPS}
    state = valid.filter(F.size("_x") == length).withColumns(
        {n: F.array_repeat(F.lit(0), k) for n, k in blank.items()} | {"_error": F.lit(0).cast("long")})
    if not seeds:
        return state.drop("_x", "_low", "_stamp"), history[0]
    for _ in range(rounds):
        state = write_table(assign_codes(state, history), scratch_path(spark, "vector-codes"))
        sums = sum_parts(state, history.shape[1:])
        counts = sums[:, :, -1:]
        moved = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), history[-1])
        history = np.concatenate([history, moved[None]])
    return assign_codes(state, history).drop("_x", "_low", "_stamp"), history[-1]


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with their errors by row and by label and a digest of the codebooks."""
    found, books = code_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = write_table(found, scratch_path(spark, "coded-embeddings"))
    labels = found.groupBy(F.col("label").alias("_label")).agg(F.sum("_error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("_code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return (found.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), F.col("_error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256")))
