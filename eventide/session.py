"""Spark session settings shared by every job.

Event times are UTC instants, so the session zone is pinned to UTC. Adaptive
query execution stays on so skewed shuffles are split at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    STATE_STORE: ROCKSDB,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session (for example one a cluster made)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, off the heap.

    Keyed state with timers needs it, and a session that others made may use Spark's in-memory store.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The cluster names it in ``spark.checkpoint.dir``. Only when it is unset, as in
    a local test session, is a fresh folder of this process's own taken; on a
    cluster, where other machines would not see it, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isEmpty():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs that run Python on executors (Arrow batches, per-partition writers,
    Python UDFs) need the package there; it is zipped once per process and
    distributed with ``addPyFile``. Where the package is installed on the
    cluster already, this only adds a copy that shadows nothing new.
    """
    sc = spark.sparkContext
    if id(sc) in _shipped:
        return
    import os
    import zipfile

    import eventide
    root = os.path.dirname(os.path.abspath(eventide.__file__))
    parent = os.path.dirname(root)
    path = os.path.join(tempfile.mkdtemp(prefix="eventide-pkg-"), "eventide.zip")
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _shipped.add(id(sc))
