"""Alerts on sources that try unusually many targets in a day without getting a connection.

Two tables are kept, both by day: every target a source has tried, and how many new
ones each micro-batch added. Late rows never count, so a micro-batch reads only the days
from its own earliest one on, however long the stream has run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscrub.functions.text import strip_ws
from connscrub.operators.coerce import null_tokens, parse_datetime
from connscrub.session import materialise, new_run_dir
from connscrub.sources.tables import CONN_RECORDS
from connscrub.streaming.jobs import StreamPaths, failed_rule, table_path, typed_stream
from connscrub.streaming.lateness import route_late
from connscrub.streaming.sources import stream_parquet

# Connection states of attempts that got no connection.
UNANSWERED_STATES = ("S0", "REJ", "RSTOS0", "SH")
TRIED = "src_ip string, dest_ip string, first_at timestamp, day date, batch_id int"
ADDED = "src_ip string, n_new long, alerted_at timestamp, day date, batch_id int"


def attempts(rows: DataFrame) -> DataFrame:
    """(src_ip, dest_ip, day, received_at) of valid rows with a time `dt` that got no connection."""
    typed = typed_stream(rows)
    return typed.filter(
        failed_rule(typed).isNull() & F.col("dt").isNotNull() & F.upper(strip_ws("conn_state")).isin(*UNANSWERED_STATES)
    ).select(
        strip_ws("src_ip_zeek").alias("src_ip"), strip_ws("dest_ip_zeek").alias("dest_ip"),
        F.date_from_unix_date(F.floor(F.unix_micros("dt") / 86_400_000_000).cast("int")).alias("day"), "received_at")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch by day; a repeated one replaces what it wrote before."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day", "batch_id").parquet(path)


def count_batch(tries: DataFrame, batch_id: int, paths: StreamPaths, threshold: int) -> None:
    """Add a micro-batch of `attempts` to both tables, raising the alerts whose threshold it reaches."""
    spark, group = tries.sparkSession, ["src_ip", "day"]
    tries = materialise(tries.groupBy(*group, "dest_ip").agg(F.min("received_at").alias("first_at")), paths.table(f"tries/{batch_id}"))
    since = tries.agg(F.min("day")).first()[0]
    if since is None:
        return

    def earlier(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(paths.table(name)).filter((F.col("day") >= F.lit(since)) & (F.col("batch_id") < batch_id))

    new = materialise(tries.join(earlier("tried", TRIED), [*group, "dest_ip"], "left_anti"), paths.table(f"new/{batch_id}"))
    before = earlier("added", ADDED).groupBy(*group).agg(F.sum("n_new").alias("n_before"))
    counts = new.groupBy(*group).agg(F.count("*").alias("n_new")).join(before, group, "left").na.fill(0, ["n_before"])
    # No alert needs more than the first `threshold` new targets of a source.
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("first_at"))
    first = new.select(*group, "first_at", nth.alias("nth")).filter(F.col("nth") <= threshold)
    reached = first.join(counts, group).filter(F.col("nth") + F.col("n_before") == threshold).select(*group, F.col("first_at").alias("alerted_at"))
    _write(counts.join(reached, group, "left").select("src_ip", "n_new", "alerted_at", "day"), paths.table("added"), batch_id)
    _write(new.select("src_ip", "dest_ip", "first_at", "day"), paths.table("tried"), batch_id)


def scan_alerts(spark: SparkSession, source: DataFrame, paths: StreamPaths, threshold: int = 20, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """Run the alert stream over `source`; returns src_ip, day, alerted_at and n_targets of every alert raised so far.

    `source` is as for `route_late`: micro-batches in order of received_at, with the
    event time dt. Invalid and late rows don't count. `alerted_at` is when the source's
    `threshold`-th target of the day was received; n_targets counts all of the day.
    """
    # The tables exist from the start, so a stream without attempts has none to miss.
    for name, schema in (("tried", TRIED), ("added", ADDED)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("day", "batch_id").parquet(paths.table(name))
    route_late(spark, source, paths, delay, lambda rows, n: count_batch(attempts(rows), n, paths, threshold))
    return spark.read.schema(ADDED).parquet(paths.table("added")).groupBy("src_ip", "day").agg(
        F.min("alerted_at").alias("alerted_at"), F.sum("n_new").alias("n_targets")).filter("alerted_at IS NOT NULL")


def stream_scan_alerts(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """Sources that tried at least `threshold` targets in a day without getting a connection."""
    source = parse_datetime(null_tokens(stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))), out="dt")
    return scan_alerts(spark, source, StreamPaths(new_run_dir(spark, "stream_scan_alerts")), threshold)
