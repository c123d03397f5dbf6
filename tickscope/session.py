"""Where a job may write: the shared checkpoint folder of the session.

Jobs that write tables or cut lineage use the folder named by the
``spark.checkpoint.dir`` setting, which on a cluster is shared storage every
executor can reach. Only a local-mode session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered as the context's checkpoint dir."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tickscope-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables and stream state."""
    return os.path.join(checkpoint_root(spark), "tickscope", f"{purpose}-{uuid.uuid4().hex[:12]}")
