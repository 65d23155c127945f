"""Session helpers: a sensible local session and the shared work folder.

Jobs that must materialize data (stored tables, checkpoints that cut lineage)
write under the folder that the cluster names in ``spark.checkpoint.dir``. The
setting is read from the session; only a session that names none (a local run
or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROWS_PER_TASK = 500_000


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "omnisales", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the session's ``spark.checkpoint.dir``. Only a session that names
    none gets a fresh folder of its own, and only in a local run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            try:
                configured = spark.conf.get("spark.checkpoint.dir", None)
            except Exception:
                configured = None
        if not configured:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="omnisales-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder path under the shared root."""
    return f"{shared_root(spark)}/omnisales/{name}-{uuid.uuid4().hex[:12]}"


def task_count(table: DataFrame) -> int:
    """How many tasks should share the rows of ``table``, so that one needs no more memory when the table grows.

    Counting a stored table only reads the footers of its files.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into the shared folder; cuts the lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
