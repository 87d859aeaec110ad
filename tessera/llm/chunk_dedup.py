"""Passages that repeat across documents, found by content-defined chunks of a gear rolling hash.

A gear hash runs over the bytes of a text. Where it is smaller than at every near place, the
next word starts a new chunk. Cuts thus depend on the nearby text only, so a passage falls
into the same chunks wherever it stands, and an insertion moves no cut but the nearest.
Chunks are deduplicated by digest: the document with the smallest id keeps a repeated chunk.
Only runs of repeated chunks of at least ``min_words`` words count as a passage; stray
phrases and licence lines stay.

Null texts stay null. Rows that repeat an id are one document, whose passages don't repeat
each other's. A row without an id never keeps a passage that another document has. Columns
of the input named like a result column are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shingles import GOLDEN, mix, text_buffer, word_hashes, word_spans
from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

GEAR = np.random.default_rng(21).integers(0, 1 << 32, 256, dtype=np.uint32)
WINDOW = 32  # bytes that a gear hash of 32 bits depends on
REACH = 20  # bytes on either side that a cut's hash must be smallest among
LONGEST = 64  # words after which a chunk of monotonous text is cut anyway
MIN_WORDS = 25
ROWS_AT_ONCE = 500


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte what ``h = (h << 1) + GEAR[byte]`` gives, computed for all places together."""
    h, width = GEAR[data], 1
    while width < WINDOW:
        wider = h.copy()
        wider[width:] += h[:-width] << np.uint32(width)
        h, width = wider, width * 2
    return h


def smallest_nearby(h: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Places whose hash is below all of the ``reach`` before and none of the ``reach`` after."""
    ahead = np.concatenate([h, np.full(reach, np.iinfo(h.dtype).max, h.dtype)])
    width = 1
    while width < reach:  # the least of ``reach`` values, by doubling and one overlap
        step = min(width, reach - width)
        ahead = np.minimum(ahead[:len(ahead) - step], ahead[step:])
        width += step
    after = np.concatenate([ahead[1:], np.full(1, np.iinfo(h.dtype).max, h.dtype)])[:len(h)]
    before = np.full(len(h), np.iinfo(h.dtype).max, h.dtype)
    before[reach:] = ahead[:max(0, len(h) - reach)]
    return (h < before) & (h <= after) & (np.arange(len(h)) >= reach)


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts: digests, sizes in words, first bytes and ends, and the offsets of the texts in them."""
    data, offsets = text_buffer(texts)
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(smallest_nearby(gear_hashes(data)))
    row = np.searchsorted(offsets, at, "right") - 1
    # Nearer to either end of a text, bytes of its neighbours in the batch would decide.
    at = at[(at - offsets[row] >= WINDOW + REACH) & (offsets[row + 1] - at > REACH)]
    first_words = np.searchsorted(starts, offsets)
    cuts = np.unique(np.concatenate([np.searchsorted(starts, at), first_words]))
    cuts = cuts[cuts < len(starts)]
    sizes = np.diff(np.append(cuts, len(starts)))
    extra = (sizes - 1) // LONGEST
    more = np.repeat(cuts, extra) + LONGEST * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    cuts = np.sort(np.concatenate([cuts, more]))
    sizes = np.diff(np.append(cuts, len(starts)))
    place = np.arange(len(starts)) - np.repeat(cuts, sizes)
    words = mix(word_hashes(data, starts, ends) + GOLDEN * place.astype(np.uint64))
    digests = mix(np.add.reduceat(words, cuts)).view(np.int64)
    return digests, sizes, starts[cuts], ends[cuts + sizes - 1], np.searchsorted(cuts, first_words)


def _chunk_table(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """(id, digest, chunks) with the digest and word count of each chunk of a row in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                digests, sizes, _, _, first = chunk_texts(batch.column(2))
                pairs = pa.StructArray.from_arrays([pa.array(digests, pa.int64()), pa.array(sizes, pa.int32())], names=["chunk", "words"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pairs)], names=["id", "digest", "chunks"])

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, digest long, chunks array<struct<chunk: long, words: int>>")


def _longest_run(wanted: str) -> Column:
    """Words in the longest run of neighbouring chunks among ``marks`` for which ``wanted`` holds."""
    def step(s: Column, m: Column) -> Column:
        run = m["words"] + F.when(m["at"] == s["at"] + 1, s["run"]).otherwise(0)
        return F.struct(m["at"].alias("at"), run.alias("run"), F.greatest(s["best"], run).alias("best"))

    zero = F.struct(F.lit(-9).alias("at"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(F.filter("marks", lambda m: m[wanted]), zero, step, lambda s: s["best"])


def cut_repeated_passages(df: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` without the passages that a document with a smaller id has, and two columns.

    ``repeats`` marks documents that share a passage with another, the one that keeps it
    included; ``n_removed`` counts the words taken out.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.drop(*[c for c in df.columns if c.lower() in ("repeats", "n_removed")])
    chunks = _chunk_table(df, id_col, text)
    shared = (chunks.select("id", F.explode("chunks.chunk").alias("chunk")).groupBy("chunk")
              .agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.count_if(F.col("id").isNull()).alias("nameless"))
              .filter("keeper < last or keeper is not null and nameless > 0").select("chunk", "keeper"))
    shared = write_table(shared, scratch_path(spark, "shared-chunks"))
    places = chunks.select("id", "digest", F.posexplode("chunks").alias("at", "c")).select("id", "digest", "at", "c.*")
    marks = (places.join(shared, "chunk")
             .groupBy("id", "digest").agg(F.sort_array(F.collect_set(F.struct(
                 "at", "words", F.lit(True).alias("shared"), (~F.col("id").eqNullSafe(F.col("keeper"))).alias("spare")))).alias("marks"))
             .filter(_longest_run("shared") >= min_words)
             .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"),
                     F.transform(F.filter("marks", lambda m: m["spare"]), lambda m: m["at"]).alias("_spare")))
    marks = write_table(marks, scratch_path(spark, "passages"))

    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest"))
    keys = broadcast_if_small(marks.select(F.col("_id").alias("_key"), F.col("_digest").alias("_key_digest")))
    named = F.col(id_col).cast("long").eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_key_digest"))
    touched = df.join(keys, named, "left_semi").join(marks, same).select(*df.columns, "_spare")
    rest = df.join(keys, named, "left_anti")
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts, removed = _without(batch.column(at), batch.column(batch.num_columns - 1).to_pylist(), min_words)
                columns = [texts if i == at else c for i, c in enumerate(batch.columns[:-1])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([True] * len(texts)), removed],
                                                 names=[*batch.schema.names[:-1], "repeats", "n_removed"])

    schema = T.StructType([*df.schema.fields, T.StructField("repeats", T.BooleanType()), T.StructField("n_removed", T.LongType())])
    return touched.mapInArrow(run, schema).unionByName(
        rest.withColumns({"repeats": F.lit(False), "n_removed": F.lit(0).cast("long")}))


def _without(texts: pa.Array, spare: list[list[int]], min_words: int) -> tuple[pa.Array, pa.Array]:
    """The texts without long enough runs of their ``spare`` chunks, and the words removed."""
    data, offsets = text_buffer(texts)
    _, sizes, begin, end, first = chunk_texts(texts)
    out, removed = [], []
    for row, chunks in enumerate(spare):
        parts, gone, done = [], 0, int(offsets[row])
        numbers = np.array(chunks, np.int64) + first[row]
        for run in np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1):
            if len(run) and sizes[run].sum() >= min_words:
                parts.append(data[done:begin[run[0]]].tobytes())
                done = int(begin[run[-1] + 1] if run[-1] + 1 < first[row + 1] else end[run[-1]])
                gone += int(sizes[run].sum())
        parts.append(data[done:offsets[row + 1]].tobytes())
        out.append(b"".join(parts).decode())
        removed.append(gone)
    return pa.array(out, pa.string()), pa.array(removed, pa.int64())


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that documents with smaller ids have."""
    return cut_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
