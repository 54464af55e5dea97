"""Session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or published
folders without an explicit path place them under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Run with UTC as the session time zone: device times and published seconds are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks, unless the session chose a provider.

    De-duplication state grows with the number of distinct messages; RocksDB
    keeps it on local disk with incremental checkpoints instead of executor
    memory. Applies to queries started afterwards with a new checkpoint (a
    checkpoint keeps the provider it was created with).
    """
    current = spark.conf.get(_STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the SparkContext's checkpoint directory or the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets
    a new temporary folder; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="pulsegrid-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    return _join(base, "pulsegrid-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
