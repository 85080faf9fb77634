"""The CSV sink, its size audit, the full cleaning report and cleaning to a fixpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, NUMERIC_COLUMNS
from connscrub.operators import coerce, profile
from connscrub.plans.cleaning import CleaningRun, clean_again, run_cleaning
from connscrub.session import materialise, new_run_dir
from connscrub.sources.csv_sink import output_size_mib, read_csv_text, write_csv
from connscrub.sources.tables import CONN_RECORDS, read_table


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write conn_records as a CSV folder (header in every part) and read it back as text."""
    df = read_table(spark, tables_dir, CONN_RECORDS)
    path = f"{new_run_dir(spark, 'csv_sink')}/out"
    write_csv(df, path)
    return read_csv_text(spark, path, df.columns)


def sink_size_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean conn_records, write the cleaned table as CSV, and report its size in MiB."""
    run = run_cleaning(read_table(spark, tables_dir, CONN_RECORDS))
    path = f"{run.path}/cleaned"
    write_csv(run.storable, path)
    return output_size_mib(spark, path).withColumn("path", F.lit(path))


def _melt(df: DataFrame, report: str, item: str, metrics: list[str]) -> DataFrame:
    """One row per row and metric, from a single pass over `df`."""
    values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
                     F.explode(F.array(*values)).alias("m")).select("report", "item", "m.*")


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of one cleaning run as (report, item, metric, value) rows.

    Shapes and retention, null profiles before and after, stage drops, the dedup
    key, dropped constant columns, column types before and after, label, protocol
    and connection state counts, unknown labels, the commonest invalid addresses,
    twin agreement, numeric summaries and time coverage of the cleaned table.
    """
    raw = read_table(spark, tables_dir, CONN_RECORDS)
    run = run_cleaning(raw)
    return build_report(raw, run)


def build_report(raw: DataFrame, run: CleaningRun) -> DataFrame:
    """All reports of a finished cleaning run of `raw`, as (report, item, metric, value)."""
    tok = coerce.null_tokens(raw)
    kept = run.kept
    parts = [
        _melt(run.retention_summary().withColumn("item", F.lit("table")), "retention", "item",
              ["initial_rows", "initial_columns", "final_rows", "final_columns", "rows_removed", "retention_pct"]),
        _melt(run.stage_drop_counts(), "stage_drops", "stage", ["rows_removed"]),
        _melt(profile.null_profile(tok), "nulls_raw", "column_name", ["null_count"]),
        _melt(profile.null_profile(run.clean), "nulls_clean", "column_name", ["null_count"]),
        _melt(profile.value_counts(tok, "label_binary", dropna=False), "labels_raw", "value", ["n"]),
        _melt(profile.value_counts(kept.withColumn("label_binary", F.col("label_binary").cast("string")),
                                   "label_binary"), "labels_clean", "value", ["n"]),
        _melt(profile.attack_ratio(kept).withColumn("item", F.lit("label_binary")), "attack_ratio", "item",
              ["attack_pct"]),
        _melt(profile.unknown_labels(tok), "unknown_labels", "value", ["n"]),
        _melt(profile.value_counts(kept, "proto"), "protocols", "value", ["n"]),
        _melt(profile.value_counts(kept, "conn_state"), "connection_states", "value", ["n"]),
        *(_melt(profile.top_counts(run.rows.filter(F.col("outcome") == outcome), c, 10), f"invalid_{outcome}", c, ["n", "rank"])
          for outcome, c in zip(("source_ip", "dest_ip"), DEFAULT_RULES.ip_columns, strict=True)),
        _melt(profile.top_counts(kept, "label_tactic", 10), "top_tactics", "label_tactic", ["n", "rank"]),
        _melt(profile.column_match_rate(run.clean), "twin_match", "column_name", ["match_rate"]),
        _melt(profile.numeric_summary(kept, ["ts", *NUMERIC_COLUMNS]), "numeric_summary", "column_name",
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
    ]
    cov = profile.time_coverage(kept).withColumn("item", F.lit("datetime"))
    parts.append(_melt(cov.select("item", F.unix_micros("first_dt").alias("first_dt_micros"),
                                  F.unix_micros("last_dt").alias("last_dt_micros"), "days_covered"),
                       "time_coverage", "item", ["first_dt_micros", "last_dt_micros", "days_covered"]))
    spark = raw.sparkSession
    facts = [("dedup_key", run.dedup_key, "chosen", 1.0)] + [
        ("constant_columns", c, "dropped", 1.0) for c in run.dropped_columns
    ] + [
        (report, c, kind, 1.0) for report, df in (("types_raw", raw), ("types_clean", run.clean)) for c, kind in df.dtypes
    ]
    parts.append(spark.createDataFrame(facts, "report string, item string, metric string, value double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_until_stable(raw: DataFrame) -> tuple[DataFrame, int]:
    """Re-clean the surviving rows until a pass changes no cell, then drop constant columns.

    Each pass reads the previous one's written rows with all their columns, since
    later passes may need a column that is constant. A pass that changes nothing
    is not written. Returns the cleaned table and the number of passes.
    """
    def content(rows: DataFrame) -> Row:
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()

    kept, passes = run_cleaning(raw).kept, 1
    before = content(kept)
    while True:
        again = clean_again(kept)
        passes += 1
        now = content(again)
        if now == before:
            return kept.drop(*profile.constant_column_names(kept)), passes
        kept, before = materialise(again, new_run_dir(raw.sparkSession, "clean-again")), now


def clean_to_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """conn_records cleaned repeatedly until stable."""
    cleaned, _ = clean_until_stable(read_table(spark, tables_dir, CONN_RECORDS))
    return cleaned
