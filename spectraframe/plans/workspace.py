"""Shared scratch space for materialized intermediate tables and job outputs.

Intermediate tables are cut from their lineage with a reliable checkpoint, which
Spark writes to the folder named by ``spark.checkpoint.dir``.  That folder is
shared by the whole cluster, so a lost executor never loses a materialized
table.  The library reads this setting from the session and never invents a
machine-local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, as set by ``spark.checkpoint.dir``.

    In local mode, where every executor runs on this machine, an unset folder
    is replaced by a fresh temporary one; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="spectraframe-"))
        root = sc.getCheckpointDir()
    if not root:
        raise WorkspaceError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(for example on the cluster's shared file system)"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/spectraframe/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later uses read the stored rows instead of recomputing the lineage, so values
    that depend on physical placement (partition ids, row positions) stay fixed
    and survive the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint folder and read it back.

    Like :func:`materialize`, but columnar: later passes that need only a few
    columns read only those.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
