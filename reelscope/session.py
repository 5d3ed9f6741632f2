"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against.  Adaptive execution
# coalesces small shuffle partitions and splits skewed join partitions at run
# time; UTC keeps any session-time-zone dependent formatting stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keeps the state of streaming aggregates on disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "reelscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    The master and the number of shuffle partitions are set only if given, so
    those of ``spark-submit`` and of the cluster's defaults hold otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master is not None:
        conf["spark.master"] = master
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  On a cluster that setting
    must name shared storage, so a missing value is an error there.  In local
    mode, where every task sees the same disk, a fresh folder is created and
    registered as the checkpoint folder so that single-machine runs work.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        # The configured folder itself (Spark checkpoints go to a per-context
        # subfolder of it), so a restarted application finds earlier output.
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelscope-"))
    # setCheckpointDir adds a per-context subfolder; its parent is the folder given.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's durable output under the shared folder.

    ``key`` identifies the input (for example the source folder), so a rerun
    over the same input finds its own earlier progress and a run over other
    input never mixes with it.  Without a key, a new folder is used.
    """
    suffix = key if key is not None else uuid.uuid4().hex
    safe = "".join(c if c.isalnum() or c in "-_." else "_" for c in suffix)
    return os.path.join(shared_dir(spark), "reelscope", job, safe)
