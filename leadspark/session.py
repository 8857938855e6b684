"""Session settings every job relies on.

All times are UTC, so the session time zone is pinned.  Adaptive query
execution stays on so Spark can coalesce small shuffle partitions and split
skewed ones at run time.  Jobs that cut lineage or keep streaming state use
the cluster's shared checkpoint folder (``spark.checkpoint.dir``); a folder
is only chosen here when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Arrow-batched helpers (pandas UDFs, keyed folds) are pickled by
    reference, so executors need the package: a zip of it is added once per
    application with ``addPyFile`` (harmless when it is also installed on
    the executors).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="leadspark-pkg-"), "leadspark.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC, enable AQE (with skew-join splitting) and make the package
    available to Python workers."""
    ship_package(spark)
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When unset (a local session) a fresh
    folder is created once and recorded in the session so later calls agree.
    On a cluster a local folder would be another one on each machine, so an
    unset value is an error there.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        value = tempfile.mkdtemp(prefix="leadspark-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder for one job run."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("leadspark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
