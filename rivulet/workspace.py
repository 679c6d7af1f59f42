"""Where jobs keep intermediate and output data.

Jobs that materialise data (to fix an ordering, to write per-batch tables or
to keep streaming ledgers) write under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session and never
invented here: on a cluster it must name storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/rivulet/{name}/{uuid.uuid4().hex}"
