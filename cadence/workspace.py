"""Where jobs put the tables they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary folder,
so a laptop run works while a cluster run never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local-mode session without one gets a temporary folder."""
    sc = spark.sparkContext
    own = sc.getCheckpointDir()  # a new subfolder in each session, so its parent is what stays
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or (own and own.rstrip("/").rpartition("/")[0])
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="cadence-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/cadence/{job}/{uuid.uuid4().hex}"
