"""Session construction and the shared folders jobs write to.

Jobs that cut lineage or persist results write below the folder named by the
session setting ``spark.checkpoint.dir``: on a cluster that is a shared,
fault-tolerant file system. A local session without that setting gets a fresh
folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "tessera.output.dir"


def build_session(master: str = "local[8]", app_name: str = "tessera",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at runtime, and
    splits skewed join partitions; the session time zone is UTC so dates and
    formatted times never depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or an already set context checkpoint
    folder). Only a local session may fall back to a fresh folder of its own; a
    cluster session without the setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's persisted tables: ``tessera.output.dir`` or below the checkpoint folder."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tessera-output"
    return root.rstrip("/") + "/" + name


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint folder (for per-run state)."""
    return checkpoint_dir(spark).rstrip("/") + f"/tessera-scratch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared checkpoint folder.

    Used by iterative jobs (graph searches, label propagation) so a lost
    executor never replays the whole loop and plans stay small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Functions run by ``mapInPandas`` / ``applyInPandas`` are pickled by
    reference to their module, so executors need the package; it is zipped and
    distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = shutil.make_archive(os.path.join(target, "tessera"), "zip", os.path.dirname(pkg_dir), "tessera")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
