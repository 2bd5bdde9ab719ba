"""Session settings and the shared working folder.

Jobs that cut lineage or keep state (checkpoints, streaming state, published
tables written as part of a query) use the folder the cluster names in
``spark.checkpoint.dir``.  The library never picks a machine-local folder on
its own: callers that run without that setting (tests, notebooks) set it first.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended SQL settings on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


# Rows that one task of a micro-batch gets from a shuffle, about: whole listings of this number fit in memory.
TASK_ROWS = 50_000


@contextmanager
def adaptive_execution(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Adaptive execution for the work on one micro-batch, in tasks of bounded size.

    A stream's session has it switched off, so that its state keeps its
    partitions; the tables written from a batch need no such care, and small
    ones would otherwise take as many tasks and files as large ones.  Tasks
    that sort whole rows hold many times the compressed bytes they read, so
    these are kept few enough to sort in memory however large the tables are.
    Spark merges small shuffle partitions but doesn't split large ones, so a
    batch that works on many ``rows`` starts with more of them.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        # Lets tables that are kept in memory take part.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Spark sets the context's checkpoint folder from ``spark.checkpoint.dir``
    at start-up.  On a cluster that setting is required; only a local-mode
    session without it gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = context.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def published_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name``, made from the tables in ``data_dir``, is published: the same path in every run."""
    checkpoint_root(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    origin = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/published/{origin}/{name}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
