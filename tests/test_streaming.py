"""Streams equal their batch counterparts, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import os
import time

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F
from tessera.plans import unseen_days
from tessera.sources.tables import read_table
from tessera.streaming import emotions

# Made-up access-log lines for the test, including lines that do not parse.
LOG_FILES = {
    "a_000.log": [
        '10.0.0.1 - - [02/Mar/2026:10:00:01 +0000] "GET /x HTTP/1.1" 200 10',
        '10.0.0.2 - - [02/Mar/2026:10:00:12 +0000] "GET /y HTTP/1.1" 404 -',
        "garbage line",
    ],
    "a_001.log": [
        'h.example - - [02/Mar/2026:03:00:25 -0700] "POST /x" 200 5',
        '10.0.0.3 - - [02/Mar/2026:10:00:02 +0000] "GET /x HTTP/2.0" 500 1',
    ],
    "a_002.log": [
        '10.0.0.4 - - [02/Mar/2026:09:59:55 +0000] "GET /x HTTP/1.1" 200 7',
        "",
    ],
}


def _release(src: str, names: list[str]) -> None:
    base = time.time() - 1000
    for i, name in enumerate(names):
        hidden = os.path.join(src, "." + name)
        with open(hidden, "w") as f:
            f.write("\n".join(LOG_FILES[name]) + "\n")
        os.utime(hidden, (base + i, base + i))
        os.replace(hidden, os.path.join(src, name))


def _batch_lines(spark):
    rows = [(name, line) for name, lines in LOG_FILES.items() for line in lines]
    return spark.createDataFrame(rows, "file_name string, line string")


def _state_rows(query) -> int:
    query.awaitTermination()
    return sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])


def test_live_emotions_equal_those_of_whole_days(spark, sf001, tmp_path):
    """Samples of two days arrive mixed, over three files and a restart."""
    days = read_table(spark, sf001, "physio_days")
    early, late = unseen_days.earlier_and_later_days(days.join(days.select("rec_day").distinct().orderBy("rec_day").limit(4), "rec_day"))
    assert early.agg(F.max("rec_day")).first()[0] < late.agg(F.min("rec_day")).first()[0]
    unseen_days.save_emotion_model(early, str(tmp_path / "model"), trees=20)
    src = tmp_path / "src"
    os.makedirs(src)
    paths = [str(tmp_path / name) for name in ("model", "ck", "samples", "sink")]
    for i in range(3):
        late.filter(F.pmod(F.xxhash64("t"), F.lit(3)) == i).coalesce(1).write.parquet(str(tmp_path / f"w{i}"))
        part = next(f for f in os.listdir(tmp_path / f"w{i}") if f.endswith(".parquet"))
        os.replace(tmp_path / f"w{i}" / part, src / f"p{i}.parquet")
        emotions.run_live_emotions(spark, str(src), *paths).awaitTermination()
    got = sorted(tuple(r) for r in emotions.read_emotions(spark, paths[-1]).collect())
    model = RandomForestClassificationModel.load(paths[0])
    assert got == sorted(tuple(r) for r in unseen_days.predict_emotions(model, late).collect()) and len(got) == len(set(got)) > 200
