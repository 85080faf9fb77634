"""Structured Streaming jobs over arriving connection records and CSV files.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch into its own `batch_id=N` partition with dynamic overwrite, so a
batch replayed after a failure replaces its own earlier output instead of
adding to it: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from connscrub.config import DEFAULT_RULES, LOGGED_COLUMNS, CleaningRules
from connscrub.functions.network import is_valid_ip
from connscrub.operators import coerce, missing, standardize, validate
from connscrub.session import materialise, new_run_dir
from connscrub.sources import landing
from connscrub.sources.tables import CONN_RECORDS
from connscrub.streaming.sources import number_lines, stream_folder_lines, stream_parquet

ROW_ID = ["file_name", "line_no"]
RAW_ROWS = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                       *(StructField(c, StringType()) for c in LOGGED_COLUMNS)])
# How Spark reports a table that has no folder or no rows yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into partition batch_id=N, replacing only that partition."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before `batch_id`, or None before the first write."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return None
    return df.filter(F.col("batch_id") < batch_id)


def written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows a stream wrote to `path`; none, of the given schema, before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))


def run_available(query_builder, paths: StreamPaths) -> None:
    """Run a stream over everything available now, then stop (restartable)."""
    q = query_builder.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def table_path(tables_dir: str, name: str) -> str:
    """Where table `name` of a tables folder is stored."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# --- first record per uid --------------------------------------------------------

def dedup_uid_stream(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> DataFrame:
    """Run the first-record-per-uid stream over `source`; returns the emitted rows.

    The uids met so far live in the stream's state store with the time of the
    micro-batch that first held them; only that batch emits them. A hot uid is
    reduced to one row per task before it moves.
    """
    out = paths.table("first_records")
    order = F.struct("received_at", *ROW_ID)
    firsts = (
        source.withColumn("batch_time", F.current_timestamp())
        .groupBy("uid").agg(F.min(order).alias("first"), F.min("batch_time").alias("met"))
        .filter(F.col("met") == F.current_timestamp()).select("uid", "first.*")
    )
    run_available(firsts.writeStream.outputMode("update").foreachBatch(lambda df, n: write_batch(df, out, n)), paths)
    return written(spark, out, firsts.schema).drop("batch_id")


def stream_dedup_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uid's first-received record, emitted once across the stream."""
    paths = StreamPaths(new_run_dir(spark, "stream_dedup_uid"))
    source = stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))
    return dedup_uid_stream(spark, source, paths).select("uid", *ROW_ID, "received_at")


# --- hourly counts ---------------------------------------------------------------

def hourly_counts(typed: DataFrame) -> DataFrame:
    """Streaming aggregate: rows and attacks per UTC hour of the parsed event time."""
    return (
        typed.filter(F.col("datetime").isNotNull())
        .groupBy(F.window("datetime", "1 hour").start.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_flows"), F.count_if("label_binary").alias("n_attacks"))
    )


def stream_hourly_attack_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, connections and attacks; late rows update their hour.

    The per-hour counts live in the stream's state store (one row per hour, so
    no watermark is needed to bound it); each trigger rewrites the small result
    table in complete mode, which is idempotent on replay.
    """
    paths = StreamPaths(new_run_dir(spark, "stream_hourly_attack_counts"))
    out = paths.table("hourly")
    source = stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))
    typed = standardize.normalize_label(coerce.parse_datetime(coerce.null_tokens(source)))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)

    run_available(hourly_counts(typed).writeStream.outputMode("complete").foreachBatch(batch), paths)
    return spark.read.parquet(out)


# --- routing to clean and quarantine sinks ---------------------------------------

def failed_rule(df: DataFrame, rules: CleaningRules = DEFAULT_RULES):
    """The first validation rule a row fails (no dedup): critical, source_ip, dest_ip, port, counter."""
    src, dest = rules.ip_columns
    return (
        F.when(missing.missing_critical(df, rules), F.lit("critical"))
        .when(~is_valid_ip(src), F.lit("source_ip"))
        .when(~is_valid_ip(dest), F.lit("dest_ip"))
        .when(~validate.ports_in_range(df, rules), F.lit("port"))
        .when(~validate.counters_non_negative(df, rules), F.lit("counter"))
    )


def typed_stream(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Null tokens, typing (ports of the second collector as numbers) and fills."""
    df = coerce.type_columns(coerce.null_tokens(df, rules), rules,
                             {c: "double" for c in rules.retyped_columns})
    return missing.fill_categorical(missing.fill_numeric(df, rules), rules)


def route_stream(spark: SparkSession, source: DataFrame, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Run the validation stream over `source`; returns the clean and quarantine tables."""
    clean_path, quarantine_path = paths.table("clean"), paths.table("quarantine")
    typed = typed_stream(source)
    routed = typed.withColumn("reason", failed_rule(typed))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_batch(df.filter(F.col("reason").isNull()).drop("reason").transform(standardize.standardize),
                    clean_path, batch_id)
        write_batch(df.filter(F.col("reason").isNotNull()), quarantine_path, batch_id)
        df.unpersist()

    run_available(routed.writeStream.foreachBatch(batch), paths)
    clean = standardize.standardize(typed)
    return written(spark, clean_path, clean.schema), written(spark, quarantine_path, routed.schema)


def stream_quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rows that fail validation, with the first rule failed; passing rows go to a clean sink."""
    paths = StreamPaths(new_run_dir(spark, "stream_quarantine_invalid"))
    source = stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))
    _, quarantine = route_stream(spark, source, paths)
    return quarantine.select(*ROW_ID, "reason")


# --- continuous cleaning -----------------------------------------------------------

def stream_key(rules: CleaningRules = DEFAULT_RULES):
    """Stream dedup key: uid, or the flow hash for a record without one; records without either share one key.

    A stream cannot look at the whole table before choosing one key for all
    rows, so each record uses the best key it has.
    """
    primary, fallback = rules.key_preference[0], rules.key_preference[1]
    return F.coalesce(F.concat(F.lit("uid:"), F.col(primary)), F.concat(F.lit("flow:"), F.col(fallback)), F.lit("none"))


def stream_types(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed and filled records with their dedup_key, and the reason `critical` where a critical field is missing."""
    typed = typed_stream(raw, rules).withColumn("dedup_key", stream_key(rules))
    return typed.withColumn("reason", F.when(missing.missing_critical(typed, rules), F.lit("critical")))


def clean_batch(df: DataFrame, batch_id: int, paths: StreamPaths, rules: CleaningRules = DEFAULT_RULES) -> None:
    """Deduplicate, validate and fold one micro-batch of `stream_types` rows into the clean and quarantine tables.

    The first record of each key (in file and line order) wins unless an earlier
    batch already saw that key, even if its record failed a later rule. The keys
    seen are kept in a small table of their own.
    """
    keys_path, order = paths.table("keys"), list(rules.order_columns)
    df.persist()
    ok = df.filter(F.col("reason").isNull())
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_f")
    new = ok.groupBy("dedup_key").agg(first).select("dedup_key", *[F.col(f"_f.{c}") for c in order])
    seen = earlier_batches(df.sparkSession, keys_path, batch_id)
    if seen is not None:
        new = new.join(seen.select("dedup_key"), "dedup_key", "left_anti")
    flagged = ok.join(new.select(*order).withColumn("_first", F.lit(True)), order, "left")
    flagged = flagged.withColumn("_copy", F.row_number().over(Window.partitionBy(*order).orderBy(order[-1])))
    reason = F.when(F.col("_first").isNull() | (F.col("_copy") > 1), F.lit("duplicate")).otherwise(failed_rule(flagged, rules))
    labelled = flagged.withColumn("reason", reason).drop("_first", "_copy")
    clean = labelled.filter(F.col("reason").isNull()).drop("reason")
    write_batch(standardize.standardize(clean), paths.table("clean"), batch_id)
    rejected = labelled.filter(F.col("reason").isNotNull()).unionByName(df.filter(F.col("reason").isNotNull()))
    write_batch(rejected, paths.table("quarantine"), batch_id)
    write_batch(new.select("dedup_key"), keys_path, batch_id)
    df.unpersist()


def clean_stream(spark: SparkSession, source: DataFrame, paths: StreamPaths,
                 rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean arriving records: type, fill, drop duplicates across batches, validate, fold.

    Failing rows go to the quarantine table with their rule.
    """
    typed = stream_types(source, rules)
    run_available(typed.writeStream.foreachBatch(lambda df, n: clean_batch(df, n, paths, rules)), paths)
    return written(spark, paths.table("clean"), standardize.standardize(typed.drop("reason")).schema)


def stream_clean_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously cleaned connection records (one run over the available input)."""
    paths = StreamPaths(new_run_dir(spark, "stream_clean_flows"))
    source = stream_parquet(spark, table_path(tables_dir, CONN_RECORDS))
    return clean_stream(spark, source, paths).drop("batch_id", "dedup_key")


# --- landing folder ----------------------------------------------------------------

def arrived_rows(df: DataFrame, path: str) -> DataFrame:
    """The data rows of a micro-batch of files, as text; bad files are left out whole. Its numbered lines go to `path`."""
    lines = materialise(number_lines(df), path)
    listing = lines.groupBy("file_name").agg(F.max("file_size").alias("size_bytes"))
    return landing.scan(landing.open_folder(lines.drop("file_size"), listing))


def ingest_folder(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Ingest CSV files as they land, each file once, into the raw text table.

    The file source's checkpoint records processed files; bad files are skipped
    whole by the same checks as the batch scan.
    """
    raw = paths.table("raw")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(arrived_rows(df, paths.table(f"lines/{batch_id}")), raw, batch_id)

    run_available(stream_folder_lines(spark, folder).writeStream.foreachBatch(batch), paths)
    return written(spark, raw, RAW_ROWS).drop("batch_id")


def clean_new_files(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Clean only files not processed before and append their rows to the cleaned output.

    The file source's checkpoint remembers processed files across restarts. Types
    and dedup keys don't depend on a batch's rows, and keys are remembered, so
    files that land one by one in order of name give the same rows as together.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        raw = materialise(arrived_rows(df, paths.table(f"lines/{batch_id}")), paths.table(f"rows/{batch_id}"))
        clean_batch(stream_types(raw), batch_id, paths)

    run_available(stream_folder_lines(spark, folder).writeStream.foreachBatch(batch), paths)
    typed = stream_types(spark.createDataFrame([], RAW_ROWS)).drop("reason")
    return written(spark, paths.table("clean"), standardize.standardize(typed).schema).drop("batch_id", "dedup_key")
