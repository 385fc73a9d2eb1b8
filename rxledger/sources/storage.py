"""Where jobs keep their working files.

Jobs that write tables, checkpoints or stream state put them under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory). Each run takes a fresh sub-folder, so runs never clash
and nothing has to be cleared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured. In local mode, where driver and
    executors share one machine, an unset folder is replaced by a fresh
    temporary one, registered as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxledger-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def prepare_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage of iterative jobs like ``DataFrame.checkpoint`` does,
    but computes the input once (a checkpoint recomputes it after its first
    pass unless it is cached), and the result keeps its statistics for the
    next round's planning. Rows may hold very long texts, so the writer looks at
    its memory from the first row on, not only after a hundred.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.options(**{"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}).parquet(path)
    return spark.read.parquet(path)
