"""Route stream records that arrive behind the stream's watermark to a table of their own.

Spark's watermark moves once per micro-batch, so which rows count as late depends on
how the stream was cut. Here every row has its own watermark: the latest event time
among all rows received before it, less a delay. It is found per micro-batch from the
instants of arrival laid out in order over many partitions; one small row per batch
carries it on to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscrub.operators.coerce import null_tokens, parse_datetime
from connscrub.session import materialise, new_run_dir
from connscrub.sources.tables import CONN_RECORDS
from connscrub.streaming.jobs import StreamPaths, run_available, table_path, write_batch, written
from connscrub.streaming.sources import stream_parquet

PROGRESS = "last long, before long, through long"


def latest_before(arrivals: DataFrame, carried: tuple | None, path: str) -> DataFrame:
    """For every instant of arrival (`at`), the latest event time among rows received earlier (`seen`).

    `arrivals` has (at, latest), one row per instant, in microseconds. `carried` is
    the last instant of the batches before, and the latest event time before and
    through it.
    """
    held = materialise(arrivals.repartitionByRange("at").withColumn("part", F.spark_partition_id()), path)
    earlier_parts = Window.partitionBy("all").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy("part", F.lit(0).alias("all")).agg(F.max("latest").alias("most")).select(
        "part", F.max("most").over(earlier_parts).alias("earlier"))
    earlier_here = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last, before, through = carried or (None, None, None)
    batches_before = F.when(F.col("at") > F.lit(last), F.lit(through).cast("long")).otherwise(F.lit(before).cast("long"))
    return held.join(parts, "part").select(
        "at", "latest", F.greatest(F.max("latest").over(earlier_here), "earlier", batches_before).alias("seen"))


def route_late(spark: SparkSession, source: DataFrame, paths: StreamPaths, delay: timedelta = timedelta(hours=1),
               on_time: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Write late rows of `source` to the late table and all others to the on-time table; returns the late ones.

    `source` has received_at and the event time dt. Micro-batches must come in order
    of received_at; within one, rows may have any order. A row is late when its dt is
    earlier than its watermark. However the stream is cut or restarted, the same rows are late.
    `on_time` is called with the on-time rows of every micro-batch and its number.
    """
    micros = delay // timedelta(microseconds=1)
    at, dt = F.unix_micros("received_at"), F.unix_micros("dt")

    def batch(df: DataFrame, batch_id: int) -> None:
        def progress(n: int) -> str:
            return f"{paths.table('progress')}/{n}"

        df.persist()
        carried = spark.read.schema(PROGRESS).parquet(progress(batch_id - 1)).first() if batch_id else None
        arrivals = df.groupBy(at.alias("at")).agg(F.max(dt).alias("latest"))
        seen = latest_before(arrivals, carried, f"{paths.table('arrivals')}/{batch_id}")
        watermark = F.timestamp_micros(F.col("seen") - micros)
        routed = df.join(seen.drop("latest"), at == F.col("at")).withColumn("watermark", watermark).drop("at", "seen")
        late = F.coalesce(F.col("dt") < F.col("watermark"), F.lit(False))
        write_batch(routed.filter(late), paths.table("late"), batch_id)
        write_batch(routed.filter(~late).drop("watermark"), paths.table("on_time"), batch_id)
        if on_time:
            rows = written(spark, paths.table("on_time"), source.schema)
            on_time(rows.filter(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)
        newest = seen.agg(F.max(F.struct("at", "seen", "latest"))).first()[0]
        if newest:
            carried = (newest["at"], newest["seen"], max((v for v in newest[1:] if v is not None), default=None))
        spark.createDataFrame([carried] if carried else [], PROGRESS).write.mode("overwrite").parquet(progress(batch_id))
        df.unpersist()

    run_available(source.writeStream.foreachBatch(batch), paths)
    return written(spark, paths.table("late"), source.withColumn("watermark", F.col("dt")).schema).drop("batch_id")


def stream_late_rows(spark: SparkSession, tables_dir: str, delay: timedelta = timedelta(hours=1)) -> DataFrame:
    """Connection records whose event time is behind the stream's watermark when they arrive."""
    paths = StreamPaths(new_run_dir(spark, "stream_late_rows"))
    source = stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))
    timed = parse_datetime(null_tokens(source), out="dt")
    return route_late(spark, timed, paths, delay).select("file_name", "line_no", "dt", "received_at", "watermark")
