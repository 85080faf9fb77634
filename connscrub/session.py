"""Where jobs keep their intermediate and output tables.

Jobs write to the shared folder the cluster names in `spark.checkpoint.dir`, so
that a lost executor never loses a materialised stage. Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary folder only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="connscrub-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/connscrub/{job}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at `path` and read it back.

    Used where a derived frame feeds several scans of a later plan: the write
    runs the derivation once, cuts the lineage (a lost executor re-reads files
    instead of recomputing), and keeps the optimizer from inlining an
    expensive expression such as a CSV parse into every consumer.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
