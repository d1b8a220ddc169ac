"""Session helpers: a tuned local session and a shared scratch location.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; only a local session may fall back to a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyframe") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is pinned to UTC so timestamps
    print the same everywhere (the jobs themselves never depend on it).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs.

    The cluster's ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``) wins. When neither exists and the
    master is local, a fresh temporary folder is created and registered.
    On a cluster without the setting this raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_value = sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return (sc.getCheckpointDir() or conf_value).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that checkpoint or write intermediate tables")
    folder = tempfile.mkdtemp(prefix="tallyframe-checkpoint-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
