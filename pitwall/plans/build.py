"""Build the stored layers from a landing folder once per session.

Reports read the presentation tables that the weekly job maintains.  Running
that job is the expensive part, so a session builds a warehouse for a landing
folder once and reuses it while the landing files stay the same (same names,
sizes and modification times).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from pitwall import session
from pitwall.operators import fs
from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest, presentation, refresh
from pitwall.sources.landing import Landing, open_landing

_BUILT: dict[tuple, Warehouse] = {}


def _fingerprint(spark: SparkSession, root: str) -> tuple:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    hfs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not hfs.exists(path):
        return (root,)
    items = []
    it = hfs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        items.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return (root, tuple(sorted(items)))


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the shared root."""
    session.configure(spark)
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, session.new_run_folder(spark, purpose), db_prefix=f"pw_{tag}_")
    ingest.declare_processed(wh)
    presentation.declare_presentation(wh)
    return wh


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    session.configure(spark)
    return open_landing(spark, landing_dir)


def built_warehouse(spark: SparkSession, landing_dir: str, data_source: str = ingest.DEFAULT_SOURCE) -> Warehouse:
    """Warehouse holding every table after all drops of ``landing_dir``."""
    key = (spark.sparkContext.applicationId, data_source, _fingerprint(spark, landing_dir))
    wh = _BUILT.get(key)
    if wh is not None and fs.exists(spark, f"{wh.root}/_runs/refresh"):
        return wh
    wh = new_warehouse(spark)
    refresh.incremental_refresh(wh, landing(spark, landing_dir), None, data_source)
    _BUILT[key] = wh
    return wh


def drop_midnight(file_date: str) -> dt.datetime:
    """The time of a drop: its date at 00:00:00 UTC."""
    return dt.datetime.strptime(file_date, "%Y-%m-%d")
