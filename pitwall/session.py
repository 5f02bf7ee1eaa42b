"""Session defaults and the shared storage root.

Jobs write their tables under a shared folder.  On a cluster that folder is the
one named by ``spark.checkpoint.dir`` (it must be visible to every executor);
a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on.

    Race start times are wall-clock times without a zone and are read as UTC,
    so the session zone is pinned to UTC.  ANSI mode stays as configured; the
    expressions use the tolerant ``try_`` forms where input can be dirty.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by all executors."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="pitwall-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/pitwall/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "pitwall", cores: int = 8) -> SparkSession:
    """A local session with the settings used by the tests and the examples."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # A local disk lists a few hundred partition folders faster than a
        # Spark job can be scheduled to list them in parallel.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
