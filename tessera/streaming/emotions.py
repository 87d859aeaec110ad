"""Emotion classes of sensor recordings while their samples arrive, by a model saved before."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.unseen_days import predict_emotions
from tessera.sources.tables import SCHEMAS


def run_live_emotions(spark: SparkSession, source_dir: str, model_path: str, checkpoint: str, samples_path: str,
                      sink_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the named query that keeps (rec_day, label, seg, prediction) of all recordings so far in ``sink_path``.

    Samples may come in any order and over many files. Each batch adds its own to ``samples_path``
    and labels the days it touches anew, each day's rows replacing the earlier ones. A repeated batch
    overwrites what it wrote, so nothing is lost or doubled after a restart.
    """
    model = RandomForestClassificationModel.load(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("rec_day").parquet(f"{samples_path}/batch_id={batch_id}")
        days = batch.select("rec_day").distinct()
        samples = batch.sparkSession.read.parquet(samples_path).select(*batch.columns)
        touched = samples.join(days, "rec_day", "left_semi").dropDuplicates(["rec_day", "t"])
        found = predict_emotions(model, touched)
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("rec_day").parquet(sink_path)

    samples = spark.readStream.schema(SCHEMAS["physio_days"]).option("maxFilesPerTrigger", 4).parquet(source_dir)
    writer = samples.writeStream.queryName("live_emotions").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_emotions(spark: SparkSession, sink_path: str) -> DataFrame:
    """The labelled segments of all days that have arrived."""
    return spark.read.parquet(sink_path).select(F.col("rec_day").cast("long").alias("rec_day"), "label", "seg", "prediction")
