"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's own shape and that of its neighbours speak for either
label, and the chain weighs how labels follow each other. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is the score of the
document. Training lines bear the label of their document.

Null texts count as empty; an empty text is one empty line and gets a score like any other.
Repeated rows are scored alike, empty tables give empty results, and an input column named
like the score is overwritten. Without labels of both
kinds there is nothing to learn from, and every score is the share of good labels (1 if none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import small_batches
from tessera.llm.shingles import text_buffer, word_hashes, word_spans
from tessera.session import ship_package
from tessera.sources.tables import read_table

TRAINING_DOCUMENTS = 6_000
HELD_OUT = "pmod(crc32(cast(cast(doc_id AS string) AS binary)), 5) = 0"
ACCEPTED = 0.3

# Byte classes that are counted in each line.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r", "stop": b".,;:'\"()-", "shout": b"!?", "symbol": b"#*$%&|<>{}[]=+_~^\\/@`",
}
FEATURES = 2 * len(CLASSES) + 7


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and the offsets of the texts in them."""
    data, offsets = text_buffer(texts)
    rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    row_of_break = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(rows), row_of_break])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    first = np.searchsorted(row, np.arange(rows + 1))
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[first[1:] - 1] = offsets[1:]
    length = ends - starts

    counts = []
    for members in CLASSES.values():
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        counts.append(total[ends] - total[starts])
    by_class = dict(zip(CLASSES, counts, strict=True))
    size = np.maximum(length, 1)
    shares = [c / size for c in counts]
    letters = np.maximum(by_class["upper"] + by_class["lower"], 1)
    words = by_class["space"] + 1
    last = np.where(length > 0, data[np.maximum(ends - 1, 0)] if len(data) else 0, 0)
    from_byte, to_byte = word_spans(data, offsets)
    hashes = word_hashes(data, from_byte, to_byte)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])]) if len(hashes) else np.zeros(1, int)
    one, end = np.searchsorted(from_byte, starts), np.searchsorted(from_byte, ends)
    stutter = again[end] - again[np.minimum(one + 1, end)]  # a line's first word has none before it
    own = [*shares, *(np.minimum(s * 8, 1) for s in shares), np.log1p(length), length / words / 10,
           by_class["upper"] / letters, np.isin(last, list(b".!?")), length == 0, np.minimum(length / words / 40, 2), stutter / words]
    return np.stack(own, axis=1).astype(np.float32), length, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line beside those of the lines before and after it in the same text."""
    edge = np.zeros((1, own.shape[1]), own.dtype)
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1)


@dataclass
class LineModel:
    """Weights of a two-label chain; ``prior`` replaces the score if nothing was learned."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray  # score of label j following label i
    prior: float | None = None

    def lean(self, features: np.ndarray) -> np.ndarray:
        """How much each line itself speaks for good rather than bad."""
        return (features - self.mean) / self.scale @ self.weights + self.bias


def marginals(lean: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability of good for each line, expected moves between labels, and the log partition sum.

    All texts advance together, one line a step; the longest come first, so that those still
    going are always the leading ones.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    going = [int(np.searchsorted(-counts, -t, "left")) for t in range(steps)]  # texts of more than t lines
    top = np.maximum(lean, 0)
    own = np.exp(np.stack([-top, lean - top], axis=1))
    step = np.exp(moves - moves.max())
    ahead, norm = np.empty_like(own), np.empty(len(lean))
    for t, n in enumerate(going):
        at = begin[:n] + t
        a = own[at] if t == 0 else (ahead[at - 1] @ step) * own[at]
        norm[at] = a.sum(axis=1)
        ahead[at] = a / norm[at][:, None]
    behind, expected = np.ones_like(own), np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = begin[:going[t]] + t
        onward = own[at] * behind[at] / norm[at][:, None]
        expected += step * (ahead[at - 1].T @ onward)
        behind[at - 1] = onward @ step.T
    both = ahead * behind
    inner = len(lean) - len(counts)
    return both[:, 1] / both.sum(axis=1), expected, float(np.log(norm).sum() + top.sum() + inner * moves.max())


def fit_chain(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 400,
              penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights by Adam over all lines at once; ``good`` holds a label for each text."""
    model = LineModel(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    if len(set(good.tolist())) < 2:
        model.prior = float(good.mean()) if len(good) else 1.0
        return model
    x = ((features - model.mean) / model.scale).astype(np.float64)
    counts = np.diff(first)
    label = np.repeat(good, counts).astype(np.float64)
    seen = np.diag([((counts - 1) * (1 - good)).sum(), ((counts - 1) * good).sum()]).astype(np.float64)
    theta = np.zeros(x.shape[1] + 5)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        p, moved, _ = marginals(x @ theta[:-5] + theta[-5], first, theta[-4:].reshape(2, 2))
        miss = p - label
        slope = np.concatenate([miss @ x, [miss.sum()], (moved - seen).ravel()]) / len(label) + penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    model.weights, model.bias, model.moves = theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2)
    return model


def train_line_model(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                     documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the chain on at most ``documents`` labelled texts, those whose hashed ``key`` is smallest.

    Only line features reach the driver. Rows without a label are left out.
    """
    ship_package(labelled.sparkSession)
    sample = (labelled.filter(F.col(label).isNotNull()).select(text, F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("deal"))
              .orderBy("deal", "label", F.xxhash64(text)).limit(documents).select(text, "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            own, _, first = line_features(batch.column(0))
            lines = [own[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), batch.column(1)], names=["lines", "label"])

    rows = sample.mapInArrow(run, "lines binary, label int").collect()
    own = np.frombuffer(b"".join(r.lines for r in rows), np.float32).reshape(-1, FEATURES)
    sizes = [len(r.lines) // (4 * FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    if not rows:
        own, first = np.zeros((1, FEATURES), np.float32), np.array([0, 1])
    return fit_chain(with_neighbours(own, first), first, np.array([r.label > 0 for r in rows], int))


def score_quality(df: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the score of each whole text, from 0 (bad) to 1 (good)."""
    ship_package(df.sparkSession)
    df = df.drop(*[c for c in df.columns if c.lower() == score.lower()])
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            own, length, first = line_features(batch.column(at))
            if model.prior is None:
                good, _, _ = marginals(model.lean(with_neighbours(own, first)), first, model.moves)
            else:
                good = np.full(len(own), model.prior)
            weight = length + 1.0
            scores = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.clip(0, 1))], names=[*batch.schema.names, score])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(score, T.DoubleType(), False)]))


def labelled_documents(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts of at most ``documents`` labelled rows, none of them held out for testing.

    The rows are chosen from the labels alone, so no other text moves.
    """
    chosen = (labels.filter(f"quality IS NOT NULL AND NOT {HELD_OUT}").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_line_model(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
