"""Session settings and the shared work folder.

The trip timestamps are wall-clock values without a zone.  Every expression in
this package is written to be independent of ``spark.sql.session.timeZone``,
but a UTC session is still the recommended setting for ad-hoc SQL over the
analytical table, where users may call functions that consult the session zone.

Tables a job writes for itself (the analytical table, rejected rows, stream
checkpoints) live under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster.  :func:`local_session` takes that
folder as an argument; only a local session without one gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    app_name: str = "farebox", cores: int | str = "*", shuffle_partitions: int = 8, work_folder: str | None = None
) -> SparkSession:
    """A local session for development and tests, with the web UI off; jobs store their tables in ``work_folder``."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if work_folder:
        builder = builder.config("spark.checkpoint.dir", work_folder)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this package writes.

    Read from the session's ``spark.checkpoint.dir``.  When it is unset, a local
    session gets a fresh temporary folder for as long as it lives; a
    cluster session must name a shared folder instead.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder so that written "
            "tables and stream progress survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="farebox-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
