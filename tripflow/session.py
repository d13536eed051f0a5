"""Session set-up and the shared work folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "tripflow",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
    display_zone: str = "UTC",
    **conf: str,
) -> SparkSession:
    """A session with the settings the jobs assume: AQE with skew handling, UI off.

    ``shuffle_partitions`` should follow the data size (about 128-256 MB of shuffle data per
    partition); AQE coalesces small ones at run time. Streaming aggregates keep that number of
    state partitions for the life of their checkpoint, so set it before their first start.
    ``rocksdb_state`` keeps streaming state in RocksDB on local disk instead of the JVM heap,
    for large running aggregates. ``display_zone`` is the session time zone, which only changes
    how timestamps are shown: durations and windows do not depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": display_zone,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the driver can
    reach. Only a local session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared work folder."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if ":/" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the executors' Python workers.

    Arrow UDFs refer to the package's modules, so executors must be able to import it. When it
    is not installed there, this zips the package once per Spark application into the shared
    work folder and adds it with ``addPyFile``.
    """
    import hashlib
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    files = []
    for folder, _, names in os.walk(package_dir):
        for name in sorted(names):
            if name.endswith(".py") or name.endswith(".sql"):
                files.append(os.path.join(folder, name))
    digest = hashlib.sha1()
    for path in sorted(files):
        with open(path, "rb") as fh:
            digest.update(path.encode() + fh.read())
    root = re.sub("^file:/+", "/", work_root(spark))
    if "://" in root:
        # A cluster file system: the package is expected to be installed on the executors or
        # passed with --py-files.
        return
    target = os.path.join(root, "_lib", f"tripflow-{digest.hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        os.makedirs(os.path.dirname(target), exist_ok=True)
        partial = f"{target}.{uuid.uuid4().hex}.part"
        with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as zf:
            base = os.path.dirname(package_dir)
            for path in files:
                zf.write(path, os.path.relpath(path, base))
        os.replace(partial, target)
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
