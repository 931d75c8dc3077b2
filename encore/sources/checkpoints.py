"""Where jobs keep intermediate and output files.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; it
must be reachable from every executor, so a machine-local temporary folder is
never used there.  Only a local-mode session with no such setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="encore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def kept_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The path under the shared folder where a job keeps its output for ``source``, the same in every run and session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the table in ``folder`` in place of an earlier one, and read it back.

    The rows form one partition that Spark swaps when the job commits.  Until then, and if the job fails, readers
    find the earlier table.
    """
    (df.withColumn("snapshot", F.lit("current")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(folder))
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/snapshot=current")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
