"""A corpus made ready for language-model training, in five stages.

Low-quality documents go first, since that is cheapest for each document; then near
duplicates, benchmark passages and personal data; what is left is encoded. Each stage takes
the documents that the one before has kept and is written to a table of its own, so a lost
executor repeats a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_quality, near_duplicates, phrase_index, pieces, surrogates
from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents that aren't in ``found`` with both their id and the digest of their text, as an id may repeat."""
    found = found.select(F.col("doc_id").alias("_id"), "digest").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("digest"))
    return docs.join(broadcast_if_small(found), same, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line-quality chain accepts; it learns from the labelled ones among them."""
    model = line_quality.train_line_model(line_quality.labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scored = line_quality.score_quality(docs, model, score="_score")
    return scored.filter(F.col("_score") >= line_quality.ACCEPTED).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).filter("NOT kept")
    return _without(docs, copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any phrase of the benchmark."""
    found = phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark")).filter("contaminated")
    return _without(docs, found)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with surrogates for personal data, and their new lengths."""
    new = surrogates.replace_entities(docs, surrogates.surrogate_key(spark))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, with their number and whether they decode to the text again."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    coded = pieces.encode_pieces(docs.select("doc_id", "lang", "source", "text"), model, decoded="decoded")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; gives the encoded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
