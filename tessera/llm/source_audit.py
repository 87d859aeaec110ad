"""How far the sources of a language differ in their words, counted on digests instead of strings.

Words are counted by 64-bit digests, so no string takes part in the large shuffle. The smallest
and largest string behind each digest that is kept tell whether two words share it; such a
digest is split by a further hash and the count repeated. Strings come back only for the words
that are reported.

A word is a run of letters (A-Z count as a-z) and characters beyond ASCII. A language keeps the
words that enough of its documents use. Each source gives a kept word the smoothed share
``1 + floor(SCALE * (count + 2) / (N + 2 V))``, with N its uses of the V kept words; shares p and
q differ by ``floor((p - q)^2 / (p + q))``. All numbers are exact integers.

Null texts, languages and sources count as empty ones. Repeated rows are documents of their own.
A source without words takes part with its smoothed shares. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import text_buffer, word_hashes, word_spans
from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

SCALE = 1_000_000_000
TEXT_AT_ONCE = 1 << 24  # bytes; a longer text is a batch of its own
CELLS_AT_ONCE = 1 << 22

LETTER = np.ones(256, bool)
LETTER[:128] = [chr(c).isalpha() for c in range(128)]


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, split: list[np.ndarray], bits: int = 64) -> np.ndarray:
    """A digest for each word; words with a digest in ``split[k]`` get another by their k-th further hash."""
    out = word_hashes(data, starts, ends) >> np.uint64(64 - bits)
    for level, shared in enumerate(split):
        hit = np.flatnonzero(np.isin(out, shared))
        if len(hit):
            out[hit] = word_hashes(_other_letters(level)[data], starts[hit], ends[hit])
    return out


def _other_letters(seed: int) -> np.ndarray:
    """A table that exchanges bytes, alike for A-Z and a-z, so that equal hashes come apart."""
    plain = np.r_[0:65, 91:256]
    table = np.empty(256, np.uint8)
    table[plain] = np.random.default_rng(seed).permutation(plain)
    table[65:91] = table[97:123]
    return table


def _word_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple]:
    """(rows, bytes, first byte of each word, its end, its row) of batches of bounded text size."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_AT_ONCE, "right")))
            rows = batch.slice(start, stop - start)
            data, offsets = text_buffer(rows.column(column))
            starts, ends = word_spans(np.where(LETTER[data], data, np.uint8(32)), offsets)
            yield rows, data, starts, ends, np.searchsorted(offsets, starts, "right") - 1
            start = stop


def count_words(docs: DataFrame, split: list[np.ndarray], bits: int) -> DataFrame:
    """(lang, source, digest, n, docs): uses of each word in each source and the documents that use it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts, ends, row in _word_batches(batches, "text"):
            if not len(starts):
                continue
            group, groups = pd.factorize(pd.MultiIndex.from_arrays([rows.column("lang").to_pandas(), rows.column("source").to_pandas()]))
            by_group = np.argsort(group, kind="stable")
            place = np.empty_like(by_group)
            place[by_group] = np.arange(len(by_group))
            words, doc = digests(data, starts, ends, split, bits), place[row]
            order = np.lexsort((doc, words))
            words, doc = words[order], doc[order]
            # A word's uses now follow each other, in order of source and document.
            of = group[by_group][doc]
            new_source = np.ones(len(words), bool)
            new_source[1:] = (words[1:] != words[:-1]) | (of[1:] != of[:-1])
            new_doc = new_source.copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            first = np.flatnonzero(new_source)
            langs, sources = (pa.DictionaryArray.from_arrays(of[first], pa.array(groups.get_level_values(k), pa.string())).cast(pa.string())
                              for k in range(2))
            yield pa.RecordBatch.from_arrays(
                [langs, sources, pa.array(words[first].view(np.int64)), pa.array(np.diff(np.append(first, len(words)))),
                 pa.array(np.add.reduceat(new_doc.astype(np.int64), first))],
                names=["lang", "source", "digest", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, digest long, n long, docs long")
    return found.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def spell_words(docs: DataFrame, kept: DataFrame, split: list[np.ndarray], bits: int) -> DataFrame:
    """(digest, term, other): the smallest and the largest string behind each digest in ``kept``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts, ends, _ in _word_batches(batches, "text"):
            words = digests(data, starts, ends, split, bits)
            unique, first, of = np.unique(words, return_index=True, return_inverse=True)
            lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            # Words that differ from the first one with their digest are spelled too.
            odd = np.flatnonzero(_differ(lower, starts, ends, first[of]))
            at = np.concatenate([first, odd])
            spelled = pa.array([lower[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(words[at].view(np.int64)), spelled.cast(pa.string())], names=["digest", "term"])

    found = docs.select("text").mapInArrow(run, "digest long, term string")
    return (found.join(broadcast_if_small(kept.select("digest").distinct()), "digest", "left_semi")
            .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other")))


def _differ(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, twin: np.ndarray) -> np.ndarray:
    """Whether each word is spelled differently from the word at index ``twin``."""
    lengths = ends - starts
    out = lengths != lengths[twin]
    check = np.flatnonzero(~out & (twin != np.arange(len(twin))))
    for a in range(0, len(check), 200_000):
        part = check[a:a + 200_000]
        n = lengths[part]
        firsts = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(firsts, n)
        unequal = data[place + np.repeat(starts[part], n)] != data[place + np.repeat(starts[twin[part]], n)]
        out[part] = np.logical_or.reduceat(unequal, firsts)
    return out


def kept_words(docs: DataFrame, min_docs: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """(lang, digest, uses) of the kept words, ``uses`` mapping sources to counts, and (digest, term)."""
    spark, split = docs.sparkSession, []
    while True:
        counts = count_words(docs, split, bits)
        uses = F.map_from_entries(F.collect_list(F.struct("source", "n")))  # one entry for each source
        kept = write_table(counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs"), uses.alias("uses"))
                           .filter(F.col("docs") >= min_docs).select("lang", "digest", "uses"), scratch_path(spark, "kept-words"))
        names = write_table(spell_words(docs, kept, split, bits), scratch_path(spark, "spelled-words"))
        shared = [r.digest for r in names.filter("term != other").select("digest").collect()]  # almost always none
        if not shared:
            return kept, names.select("digest", "term")
        split.append(np.array(shared, np.int64).view(np.uint64))


def _share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share as an exact integer; the product is a decimal, since it can exceed 64 bits."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, (total + 2 * kept).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_distances(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value) for places a < b in the arrays ``shares`` (one row per word): differences summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            code = np.asarray(langs.indices)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                lists = batch.column("shares").filter(pa.array(code == k))
                p = np.asarray(lists.flatten(), np.int64).reshape(len(lists), -1)
                step = max(1, CELLS_AT_ONCE // p.shape[1])
                for a in range(p.shape[1] - 1):
                    total = np.zeros(p.shape[1] - a - 1, np.int64)
                    for r in range(0, len(p), step):
                        own, others = p[r:r + step, a, None], p[r:r + step, a + 1:]
                        total += ((others - own) ** 2 // (others + own)).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(total), pa.string()), pa.array(np.full(len(total), a, np.int32)),
                         pa.array(np.arange(a + 1, p.shape[1], dtype=np.int32)), pa.array(total)], names=["lang", "a", "b", "value"])

    found = shares.select("lang", "shares").mapInArrow(run, "lang string, a int, b int, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has a row for every other source of the language: the difference of their
    shares summed over all kept words. Part ``term`` has the ``top`` words that the source
    uses more than the language does. Ranks go by value, ties by item in UTF-8 order.
    ``bits`` is the width of a digest; a smaller one only means more words to split.
    """
    spark = docs.sparkSession
    ship_package(spark)
    empty = F.lit("")
    docs = docs.select(F.coalesce(F.col(text), empty).alias("text"), F.coalesce(F.col(lang), empty).alias("lang"),
                       F.coalesce(F.col(source), empty).alias("source"))
    kept, names = kept_words(docs, min_docs, bits)

    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"))
    totals = (kept.select("lang", F.explode("uses").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total")))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
               .select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("s"), F.coalesce("v", F.lit(0)).alias("v")))
    # All sources of a language in one sorted array, so that the shares of all words line up.
    langs = write_table(sources.groupBy("lang").agg(F.sort_array(F.collect_list("s")).alias("sources"), F.max("v").alias("v"),
                                                    F.sum("s.total").alias("lang_total")), scratch_path(spark, "languages"))
    words = kept.join(broadcast_if_small(langs), "lang")
    rows = _pairs(words, langs).unionByName(_terms(words, names, top))
    return rows.select("lang", "source", "part", "item", "value", "rank")


def _pairs(words: DataFrame, langs: DataFrame) -> DataFrame:
    """Part ``pair``: every other source of the language, the most different first."""
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.element_at("uses", s["source"]), F.lit(0)), s["total"], F.col("v")))
    wordless = langs.filter("v = 0").select("lang", F.posexplode("sources").alias("b", "s")).filter("b > 0")
    wordless = wordless.select("lang", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("a"), "b", F.lit(0).alias("value"))
    found = source_distances(words.select("lang", shares.alias("shares"))).unionByName(wordless)
    both = found.unionByName(found.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = both.join(broadcast_if_small(langs.select("lang", "sources")), "lang").select(
        "lang", F.get("sources", "a")["source"].alias("source"), F.lit("pair").alias("part"),
        F.get("sources", "b")["source"].alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.withColumn("rank", F.row_number().over(order))


def _terms(words: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """Part ``term``: the words most typical of each source; only these get their strings back."""
    uses = F.aggregate(F.map_values("uses"), F.lit(0).cast("long"), lambda total, n: total + n)
    totals = F.map_from_entries("sources")
    used = words.select("lang", "digest", "v", totals.alias("totals"), _share(uses, F.col("lang_total"), F.col("v")).alias("q"),
                        F.explode("uses").alias("source", "n"))
    rated = used.withColumn("p", _share(F.col("n"), F.element_at("totals", F.col("source")), F.col("v"))).filter("p > q")
    rated = rated.select("lang", "source", "digest", _difference(F.col("p"), F.col("q")).alias("value"))
    by_source = Window.partitionBy("lang", "source")
    # Words tied with the last one stay until their strings decide.
    best = rated.withColumn("place", F.rank().over(by_source.orderBy(F.desc("value")))).filter(F.col("place") <= top)
    ranked = best.join(names, "digest").withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "term")))
    return ranked.filter(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of each language in the ``documents`` table apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
