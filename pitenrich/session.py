"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or stage output need a
folder that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only
a local-mode session without one (tests, a laptop) gets a fresh folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Keyed streaming state in RocksDB (spills to local disk instead of the JVM
# heap), with changelog checkpointing so each commit uploads only the changes.
STREAMING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When it
    is unset and the master is local, creates a private folder and registers it
    so that ``DataFrame.checkpoint()`` works too. On a cluster without the
    setting this raises, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pitenrich-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_streaming_state(spark: SparkSession) -> None:
    """Use RocksDB for streaming state unless the session already chose a store.

    Takes effect for queries started afterwards; a checkpoint keeps the store
    it was created with.
    """
    for key, value in STREAMING_STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
