"""Where jobs keep the tables they write.

Jobs that materialise tables (checkpoints of lineage, streaming sinks, saved models)
write under the shared folder that the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, so a
cluster job never lands on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for the session's written tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in local
    mode, one fresh temporary folder per session is used instead and registered as
    the checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; cluster jobs need a shared folder for their tables"
            )
        root = _local_roots.setdefault(id(sc), tempfile.mkdtemp(prefix="cardlens-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/cardlens/{name}-{uuid.uuid4().hex[:12]}"
