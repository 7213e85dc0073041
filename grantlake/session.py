"""Session settings the jobs rely on.

Jobs that cut lineage or write intermediate tables use one shared folder:
the one the cluster names in ``spark.checkpoint.dir``.  It is read from the
session.  Only a local session without that setting (a laptop or a test run)
gets a fresh private folder, because a machine-local folder is not visible
to executors of a real cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="grantlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "grantlake", f"{job}-{uuid.uuid4().hex[:12]}")
