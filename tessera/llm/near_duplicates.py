"""Near-duplicate documents by SuperMinHash signatures, banding, full-set checks and union-find.

Each element of a document's shingle set takes part in one random permutation of the
signature's slots; its k-th slot gets a value in [k, k + 1). Values therefore compete by
rank first, the estimate varies less than with independent hashes, and an element stops as
soon as its rank cannot lower any slot (Ertl, 2017). Documents that agree on all slots of a
band meet in a bucket. Within a bucket, pairs that are not connected yet are compared on
their full sets, and only links that connect two groups are kept.

Documents with equal sets are one node throughout, so copies never multiply. Buckets are
dealt into bins of bounded size. A bucket larger than one bin is first linked in blocks;
then only documents outside its largest group meet the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import GOLDEN, mix, shingle_sets
from tessera.operators.graph import connected_components
from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

BANDS, ROWS = 30, 5  # a pair of similarity 0.8 shares no band once in 150,000 times
SLOTS = BANDS * ROWS
ELEMENTS_AT_ONCE = 50_000
BIN_ELEMENTS = 2_000_000


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (``sets`` x ``slots``) of the hashed ``elements``, each belonging to set ``owner``."""
    best = np.full((sets, slots), np.inf)
    flat = best.reshape(-1)
    for a in range(0, len(elements), ELEMENTS_AT_ONCE):
        x, o = elements[a:a + ELEMENTS_AT_ONCE], owner[a:a + ELEMENTS_AT_ONCE]
        order = None
        for rank in range(slots):
            live = best.max(axis=1)[o] > rank  # else no slot of the set can still fall
            x, o = x[live], o[live]
            if not len(x):
                break
            if rank == 1:  # most elements stop before they need a permutation of their own
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(x), 1))
                order[np.arange(len(x)), pick[live]] = 0
            elif rank:
                order = order[live]
            bits = mix(x + GOLDEN * np.uint64(rank + 1))
            part = (bits >> np.uint64(32)).astype(np.float64) * 2.0 ** -32
            pick = rank + (((bits & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank)) >> np.uint64(32)).astype(np.int64)
            slot = pick
            if order is not None:
                row = np.arange(len(x))
                slot = order[row, pick].astype(np.int64)
                order[row, pick] = order[:, rank]
            np.minimum.at(flat, o * slots + slot, rank + part)
    return best


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands never meet."""
    values = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), values.shape[:2]).copy()
    for k in range(values.shape[2]):
        keys = mix(keys * GOLDEN + values[:, :, k])
    return keys.view(np.int64)


def sketch(df: DataFrame, id_col: str, text: str, words: int) -> DataFrame:
    """(id, set_key, n_shingles, bands, digest) of every row; a row without words has no key and no bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                elements, ends = shingle_sets(batch.column(1), words)
                sizes = np.diff(ends)
                signatures = superminhash(elements, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
                keys = [hashlib.blake2b(elements[a:b].tobytes(), digest_size=16).digest() if b > a else None
                        for a, b in zip(ends[:-1], ends[1:], strict=True)]
                bands = [row if n else None for row, n in zip(band_keys(signatures), sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(bands, pa.list_(pa.int64())), batch.column(2)], names=["id", "set_key", "n_shingles", "bands", "digest"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest")).mapInArrow(
        run, "id long, set_key binary, n_shingles long, bands array<long>, digest long")


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of at least ``percent`` similarity that join the sets into their connected groups.

    One pass over a shared index gives a set's overlap with all others. Two groups always
    differ in a set outside the largest group, so those inside it need no pass.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    by_value = np.argsort(elements, kind="stable")
    elements, owner = elements[by_value], owner[by_value]
    group, done, links = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(~done & (group != largest))
        if not len(left):
            return links
        i = int(left[0])
        done[i] = True
        low, high = np.searchsorted(elements, sets[i], "left"), np.searchsorted(elements, sets[i], "right")
        counts = high - low
        found = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[found], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        for g in np.unique(group[near]):
            if g != group[i]:
                j = int(np.flatnonzero(near & (group == g))[0])
                links.append((i, j))
                group[group == g] = group[i]


def _linked_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) found among the members of each cell; ``cells`` is (cell, id, n_shingles)."""
    total = cells.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, -(-total // BIN_ELEMENTS))

    def run(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, members in rows.groupby("cell"):
            ids, held = members["id"].to_numpy(), [s.view(np.uint64) for s in members["elements"]]
            out += [(ids[i], ids[j]) for i, j in link_sets(held, percent)]
        return pd.DataFrame(out, columns=["src", "dst"], dtype="int64")

    dealt = cells.withColumn("bin", F.pmod(F.xxhash64("cell"), F.lit(bins)))
    return dealt.join(sets, "id").select("bin", "cell", "id", "elements").groupBy("bin").applyInPandas(
        run, "src long, dst long")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id, kept, digest) for every row of ``df``.

    Rows are linked when their sets of ``words``-word shingles overlap by ``percent`` or
    more of their union; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the row that bears it. A text of fewer words is one shingle. Null texts
    and texts without words link with nothing. Rows that repeat an id are one document.
    Rows without an id link with nothing, have a null component and are kept. ``digest`` is
    the ``xxhash64`` of the text and tells rows apart that share an id.
    """
    spark = df.sparkSession
    ship_package(spark)
    sketches = write_table(sketch(df, id_col, text, words), scratch_path(spark, "sketches"))
    nodes = (sketches.filter("set_key is not null and id is not null").groupBy("set_key")
             .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("n_shingles")))
    nodes = write_table(nodes, scratch_path(spark, "nodes"))

    # Buckets with the same members are needed once; a fingerprint of the members tells them apart.
    members = nodes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("elements"),
                    F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("print"))
               .filter("n > 1").groupBy("n", "elements", "print").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("elements") / BIN_ELEMENTS)
    cells = write_table(
        members.join(buckets, "bucket")
        .select("bucket", "id", "n_shingles", blocks.alias("blocks"), F.pmod(F.xxhash64("id", "bucket"), blocks).alias("block")),
        scratch_path(spark, "cells"))
    wanted = nodes.join(cells.select("id").distinct(), "id", "left_semi").select("id", "set_key")
    sets = write_table(_full_sets(df, wanted, id_col, text, words), scratch_path(spark, "sets"))

    first = cells.select(F.concat_ws("/", "bucket", "block").alias("cell"), "id", "n_shingles")
    links = write_table(_linked_cells(first, sets, percent), scratch_path(spark, "links"))
    linked = cells.select("id").distinct()
    groups = write_table(connected_components(linked, links), scratch_path(spark, "groups"))
    split = cells.filter("blocks > 1")
    if not split.isEmpty():
        more = _linked_cells(_across_blocks(split, groups), sets, percent)
        links = links.unionByName(write_table(more, scratch_path(spark, "links")))
        groups = write_table(connected_components(linked, links), scratch_path(spark, "groups"))

    labels = nodes.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    out = sketches.select("id", "n_shingles", "set_key", "digest").join(labels, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"), "digest")


def _full_sets(df: DataFrame, wanted: DataFrame, id_col: str, text: str, words: int) -> DataFrame:
    """(id, elements): the whole shingle set of each wanted node, computed anew from one of its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                elements, ends = shingle_sets(batch.column(2), words)
                same = [hashlib.blake2b(elements[a:b].tobytes(), digest_size=16).digest() == key
                        for a, b, key in zip(ends[:-1], ends[1:], batch.column(1).to_pylist(), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(elements.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "elements"]).filter(pa.array(same))

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    found = rows.join(broadcast_if_small(wanted), "id").select("id", "set_key", "text")
    return found.mapInArrow(run, "id long, elements array<long>").dropDuplicates(["id"])


def _across_blocks(split: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells in which the members outside a bucket's largest group meet every block of the bucket."""
    placed = split.join(groups, "id")
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    rest = placed.join(largest, "bucket").filter("component != largest").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = rest.select(F.concat_ws("/", "bucket", "block", "other").alias("cell"), "id", "n_shingles")
    needed = rest.select("bucket", F.col("block").alias("from"), F.col("other").alias("block")).distinct()
    met = split.join(needed, ["bucket", "block"]).select(
        F.concat_ws("/", "bucket", F.col("from").alias("block"), F.col("block").alias("other")).alias("cell"), "id", "n_shingles")
    return asked.unionByName(met).distinct()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 80 % or more, and the one of each that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
