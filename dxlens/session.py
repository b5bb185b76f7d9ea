"""Session-level helpers: where results and checkpoints go."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session setting that overrides where the result tables are written.
RESULTS_ROOT_CONF = "dxlens.results.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    On a local master with neither set, a fresh scratch folder is created
    and registered as the checkpoint directory; on a cluster this is an
    error, because a machine-local folder would not survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    path = tempfile.mkdtemp(prefix="dxlens-checkpoint-")
    sc.setCheckpointDir(path)
    return path


def results_root(spark: SparkSession) -> str:
    """Folder that holds the result tables of the jobs.

    ``dxlens.results.root`` wins when set; otherwise a ``dxlens-results``
    folder under the checkpoint directory.
    """
    root = spark.conf.get(RESULTS_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/dxlens-results"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint directory for one run."""
    return f"{checkpoint_dir(spark)}/dxlens-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint directory and read back,
    so that later steps neither compute it again nor depend on its lineage."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins keep a side that is partitioned by some of the join's keys where it
    is, and bring only the other side to it."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
