"""Where jobs write their tables: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from mixspark.session import ensure_checkpoint_dir


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run, under ``spark.checkpoint.dir``.

    The checkpoint folder is shared storage on a cluster, so tables written here
    survive the loss of any executor.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/mixspark-{name}-{uuid.uuid4().hex[:12]}"
