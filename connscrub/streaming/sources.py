"""Streaming sources: Parquet tables and landing folders of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(p)


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream of arriving files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file stream source lists a folder or a glob; a one-file glob keeps
        # the single file a valid source.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of the top-level, visible *.csv files of a folder, with the split of the file each comes from.

    Returns (file_name, file_size, split_start, line). Paths come percent-encoded;
    a plus sign in one stands for itself, not for a space.
    """
    lines = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.csv").load(folder)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return lines.select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, file_size) from the lines of whole files with their splits.

    Lines are numbered within their split, then shifted by the lines of the
    splits before it, so a file of any size is read by many tasks.
    """
    split = ["file_name", "split_start"]
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = lines.groupBy(*split).agg(F.count("*").alias("_n")).select(
        *split, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy(*split).orderBy("_place"))
    return placed.withColumn("_within", within).join(shifts, split).select(
        "file_name", (F.col("_shift") + F.col("_within")).alias("line_no"), "line", "file_size")


def stream_folder_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new top-level *.csv files of a folder, for `number_lines` to number in each micro-batch.

    A file is never divided between micro-batches, so its header and its data
    lines always come together. Spark's file source skips names starting with
    '_' or '.', and does not recurse.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader, folder)
