"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write results use the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a local session where it is unset, a fresh
temporary folder is created and registered as the checkpoint folder, so that
unit tests and single-machine runs work without configuration.  On a cluster
the setting is required: a machine-local folder would not survive the loss of
an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingkit-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ratingkit-out/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: fixes row placement and cuts lineage.

    Used where later steps depend on the exact partition layout of a
    DataFrame (for example dense numbering), which a recomputation with
    freshly sampled range bounds could change.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
