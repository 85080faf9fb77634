"""A real landing folder as the (lines, listing) tables of `connscrub.sources.landing`.

The listing walks the folder through Hadoop's FileSystem on the driver (file
names, sizes and times only, as Spark's own file index does), so hidden,
nested, empty and non-CSV files are still reported. Lines come from a parallel
read of the top-level *.csv files, large ones in several splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from connscrub.streaming.sources import number_lines, text_lines


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name relative to the folder, size_bytes, modified_at) of every file below it."""
    root, fs = _fs(spark, folder)
    base = fs.makeQualified(root).toString().rstrip("/") + "/"
    it = fs.listFiles(root, True)
    rows = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()[len(base):]
        when = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.timezone.utc)
        rows.append((name, int(st.getLen()), when))
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint, modified_at timestamp")


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of the top-level, visible *.csv files of a folder."""
    return number_lines(text_lines(spark.read, folder)).select("file_name", "line_no", "line")


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The lines and listing tables of a landing folder."""
    return read_folder_lines(spark, folder), list_folder(spark, folder)
