"""Emotion classes of segments by forests that never saw the segments' recording day."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import argmax_class
from tessera.operators import ml
from tessera.operators.ordered import dense_ids
from tessera.operators.signals import N_CLASSES
from tessera.plans import set_a
from tessera.session import cut_lineage, output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

KEYS = ["rec_day", "label", "seg"]


def class_scores(train: DataFrame, rows: DataFrame, trees: int, depth: int, seed: int) -> DataFrame:
    """(rec_day, label, seg, scores) of ``rows`` by a forest fitted to ``train``; without any training row, even scores."""
    def padded(scores: Column) -> Column:  # classes that no training row has get zero
        return F.slice(F.concat(scores, F.array_repeat(F.lit(0.0), N_CLASSES)), 1, N_CLASSES)

    if train.isEmpty():
        return rows.select(*KEYS, F.array_repeat(F.lit(1.0 / N_CLASSES), N_CLASSES).alias("scores"))
    forest = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    scored = forest.fit(ml.with_vector(train)).transform(ml.with_vector(rows))
    return scored.select(*KEYS, padded(vector_to_array("probability")).alias("scores"))


def emotion_unseen_days(spark: SparkSession, data_dir: str, folds: int = 6, trees: int = 100, depth: int = 10,
                        seed: int = 0) -> DataFrame:
    """Class probabilities and prediction of every segment, from forests fitted to other days.

    Days are dealt to ``folds`` in turn. The confusion matrix and each day's accuracy are written
    beside the predictions.
    """
    features = ml.complete_rows(set_a.feature_rows(read_table(spark, data_dir, "physio_days")))
    placed = features.join(dense_ids(features, "rec_day", "_nth"), "rec_day")
    placed = placed.select(*KEYS, "features", F.pmod("_nth", F.lit(folds)).alias("fold"))
    # Forests draw rows by their place in a partition, so a fixed order makes runs repeatable.
    placed = cut_lineage(placed.repartition("rec_day").sortWithinPartitions(*KEYS))
    scored = reduce(DataFrame.unionByName, [
        class_scores(placed.filter(F.col("fold") != i), placed.filter(F.col("fold") == i), trees, depth, seed) for i in range(folds)])
    out = output_dir(spark, "emotion_unseen_days")
    predicted = write_table(scored.withColumn("prediction", argmax_class("scores")), f"{out}/predictions")
    write_table(ml.confusion_matrix(predicted), f"{out}/confusion")
    hit = (F.col("label") == F.col("prediction")).cast("double")
    write_table(predicted.groupBy("rec_day").agg(F.avg(hit).alias("accuracy")), f"{out}/days")
    return predicted


def earlier_and_later_days(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day matrices of the first half of all recording days (rounded down), and of the others."""
    days = wide.select("rec_day").distinct()
    last = days.orderBy("rec_day").limit(days.count() // 2).agg(F.max("rec_day")).first()[0]
    early = F.col("rec_day") <= F.lit(last) if last is not None else F.lit(False)
    return wide.filter(early), wide.filter(~early)


def save_emotion_model(wide: DataFrame, path: str, trees: int = 200, depth: int = 10, seed: int = 0) -> None:
    """Fit a forest to the segment features of the day matrices and save it."""
    features = ml.complete_rows(set_a.feature_rows(wide)).repartition("rec_day").sortWithinPartitions(*KEYS)
    forest = RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    forest.fit(ml.with_vector(cut_lineage(features))).write().overwrite().save(path)


def predict_emotions(model: RandomForestClassificationModel, wide: DataFrame) -> DataFrame:
    """(rec_day, label, seg, prediction) of every segment whose features are complete."""
    features = ml.complete_rows(set_a.feature_rows(wide))
    return ml.predictions_table(model.transform(ml.with_vector(features)), KEYS)
