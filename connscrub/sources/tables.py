"""Tables kept as one Parquet file or folder each, under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONN_RECORDS = "conn_records"
CONN_PARTIAL = "conn_partial"
CSV_LINES = "csv_lines"
LOG_FILES = "log_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder/name.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group (or one unsplittable file) is read by
    a single task; row-wise rules on it would use one core. Large inputs already
    have enough splits and pass through unchanged. The hash on (file, line) is
    deterministic, so a retried task sees the same rows.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    cols = [k for k in keys if k in df.columns]
    return df.repartition(target, *cols) if cols else df.repartition(target)
