"""Jobs over a folder of connection tables, each `(spark, tables_dir) -> DataFrame`.

`tables_dir` holds `conn_records.parquet` (raw connection rows, every logged
field as text, plus file_name, line_no and received_at) and, for the jobs that
merge exports, `conn_partial.parquet`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, LOGGED_COLUMNS, NUMERIC_COLUMNS
from connscrub.functions.labels import is_attack_label
from connscrub.functions.text import strip_ws
from connscrub.operators import coerce, dedup, missing, profile, standardize, validate
from connscrub.plans.cleaning import CleaningRun, file_quality as _file_quality, label_outcomes, retention, run_cleaning
from connscrub.plans.cleaning import stage_drop_counts as _stage_drop_counts
from connscrub.sources.tables import CONN_RECORDS, read_table, spread

ROW_ID = ["file_name", "line_no"]


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw connection table, as stored."""
    return read_table(spark, tables_dir, CONN_RECORDS)


def tokenised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """conn_records, spread over the cluster's cores, with null-like text turned into nulls."""
    return coerce.null_tokens(spread(records(spark, tables_dir)))


def cleaning_run(spark: SparkSession, tables_dir: str) -> CleaningRun:
    """Clean conn_records into a fresh run folder."""
    return run_cleaning(records(spark, tables_dir))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its outcome, not written: a report reads and moves only the columns it needs."""
    return label_outcomes(records(spark, tables_dir))[0]


def kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that survive cleaning, not written."""
    return outcomes(spark, tables_dir).filter(F.col("outcome") == "kept").drop("outcome", "key_value")


# --- the pipeline and its reports -------------------------------------------------

def clean_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned connection table (constant columns removed)."""
    return cleaning_run(spark, tables_dir).clean


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the first cleaning rule it fails, or 'kept'."""
    return outcomes(spark, tables_dir).select("file_name", "line_no", "outcome")


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleaning rejected, typed, with the rule each failed (outcome), for audit."""
    return outcomes(spark, tables_dir).filter(F.col("outcome") != "kept")


def stage_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each of the four stages: critical, duplicate, ip, outlier."""
    return _stage_drop_counts(outcomes(spark, tables_dir))


def retention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and cleaned shape, rows removed and percent of rows kept."""
    raw = records(spark, tables_dir)
    return retention(label_outcomes(raw)[0], raw.columns)


def top_tactics_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest tactics among cleaned rows."""
    kept = kept_rows(spark, tables_dir)
    return profile.top_counts(kept, "label_tactic", 10).select("label_tactic", "n", "rank")


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows in, rows kept, rows rejected for an address, percent kept."""
    return _file_quality(outcomes(spark, tables_dir))


def daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows and attacks per UTC calendar day (null day for unparsed times)."""
    kept = kept_rows(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("datetime") / F.lit(86_400_000_000)).cast("int"))
    return kept.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_flows"), F.count_if("label_binary").alias("n_attacks")
    )


def protocol_service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per folded (protocol, service) pair."""
    kept = kept_rows(spark, tables_dir)
    return kept.groupBy("proto", "service").agg(F.count(F.lit(1)).alias("n"))


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest (stripped) source addresses of the cleaned table."""
    kept = kept_rows(spark, tables_dir).withColumn("src_ip", strip_ws("src_ip_zeek"))
    stats = kept.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.sum(F.col("orig_bytes") + F.col("resp_bytes")).alias("total_bytes"),
        F.count_distinct("dest_port_zeek").alias("n_dest_ports"),
    )
    w = Window.orderBy(F.desc("n_flows"), F.asc("src_ip"))
    return stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 20)


def label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows by attack flag and whether a tactic is given."""
    kept = kept_rows(spark, tables_dir)
    has_tactic = ~F.lower(strip_ws("label_tactic")).isin("none", "")
    return kept.groupBy(F.col("label_binary").alias("is_attack"), has_tactic.alias("has_tactic")).agg(
        F.count(F.lit(1)).alias("n")
    )


# --- single rules, each on conn_records ------------------------------------------

def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with whole-cell null-like text turned into null."""
    return tokenised(spark, tables_dir)


def parse_datetime_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datetime text of each row and its UTC instant (dt)."""
    df = coerce.parse_datetime(tokenised(spark, tables_dir), out="dt")
    return df.select("file_name", "line_no", "datetime", "dt")


def coerce_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ts text of each row and its numeric value (ts_num)."""
    df = coerce.coerce_epoch(tokenised(spark, tables_dir), out="ts_num")
    return df.select("file_name", "line_no", "ts", "ts_num")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven counter, duration, port and vlan columns as doubles."""
    df = coerce.coerce_numeric(tokenised(spark, tables_dir))
    return df.select(*ROW_ID, *NUMERIC_COLUMNS)


def coerce_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """local_orig and local_resp as booleans (true/false in any case, else null)."""
    df = coerce.coerce_boolean(tokenised(spark, tables_dir))
    return df.select(*ROW_ID, "local_orig", "local_resp")


def fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine traffic measures as doubles with missing values as 0."""
    df = missing.fill_numeric(coerce.coerce_numeric(tokenised(spark, tables_dir)))
    return df.select(*ROW_ID, *DEFAULT_RULES.zero_fill_columns)


def fill_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven categorical and label columns with missing text filled."""
    df = missing.fill_categorical(tokenised(spark, tables_dir))
    return df.select(*ROW_ID, "service", "conn_state", "label_tactic", "label_technique",
                     "label_cve", "mitre_attack_tactics", "history")


def standardize_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protocol and service lower-cased and stripped."""
    df = standardize.standardize_lower(missing.fill_categorical(tokenised(spark, tables_dir)))
    return df.select(*ROW_ID, "proto", "service")


def standardize_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection state upper-cased and stripped (missing ones as UNKNOWN)."""
    df = standardize.standardize_upper(missing.fill_categorical(tokenised(spark, tables_dir)))
    return df.select(*ROW_ID, "conn_state")


def normalize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw label text of each row and its attack flag."""
    df = standardize.normalize_label(tokenised(spark, tables_dir), out="is_attack")
    return df.select(*ROW_ID, "label_binary", "is_attack")


def ip_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both address texts of each row with their shape-test flags."""
    df = validate.with_ip_flags(tokenised(spark, tables_dir))
    return df.select(*ROW_ID, "src_ip_zeek", "dest_ip_zeek", "src_valid", "dest_valid")


def drop_missing_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that have a source address, a destination address and a protocol."""
    # Raw nulls can only stay null after tokens, so this pre-filter is exact and
    # reaches the Parquet scan.
    raw = records(spark, tables_dir).na.drop(subset=list(DEFAULT_RULES.critical_columns))
    df = missing.drop_missing_critical(coerce.null_tokens(spread(raw)))
    return df.select(*ROW_ID, "src_ip_zeek", "dest_ip_zeek", "proto")


def filter_valid_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose source and destination both look like addresses."""
    raw = records(spark, tables_dir).na.drop(subset=list(DEFAULT_RULES.ip_columns))
    df = validate.filter_valid_ips(coerce.null_tokens(spread(raw)))
    return df.select(*ROW_ID, "src_ip_zeek", "dest_ip_zeek")


def invalid_ip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected for an address, with the failing side (source first) and its text."""
    df = validate.invalid_ip_rows(tokenised(spark, tables_dir))
    return df.select(*ROW_ID, "side", "value")


def top_invalid_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest invalid values per side (nulls not listed)."""
    bad = validate.invalid_ip_rows(tokenised(spark, tables_dir)).filter(F.col("value").isNotNull())
    return profile.top_counts(bad, "value", 10, by=["side"]).select("side", "value", "n", "rank")


def filter_port_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose two ports are present and within 0..65535."""
    df = validate.filter_port_range(coerce.coerce_numeric(tokenised(spark, tables_dir)))
    return df.select(*ROW_ID, "src_port_zeek", "dest_port_zeek")


def filter_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose five byte and packet counters are all non-negative (after filling)."""
    df = missing.fill_numeric(coerce.coerce_numeric(tokenised(spark, tables_dir)))
    return validate.filter_non_negative(df).select(*ROW_ID)


def dedup_by_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row (by file, then line) of every uid."""
    return dedup.dedup_by_uid(records(spark, tables_dir)).select("uid", *ROW_ID)


def dedup_by_community_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of every flow hash; rows without one form a single group."""
    return dedup.dedup_by_community_id(tokenised(spark, tables_dir)).select("community_id", *ROW_ID)


def dedup_full_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of every set of rows equal in all 32 logged fields."""
    df = tokenised(spark, tables_dir)
    return dedup.keep_first(df, list(LOGGED_COLUMNS), ROW_ID).select(*ROW_ID)


# --- profiles of the raw or typed table -------------------------------------------

def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """conn_records after null tokens and all typing rules, label as a flag."""
    df = coerce.type_columns(tokenised(spark, tables_dir))
    return standardize.normalize_label(df)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw table."""
    return profile.table_shape(records(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's name, position and type once the typing rules are applied."""
    df = tokenised(spark, tables_dir)
    retypes = coerce.inferred_types(df, DEFAULT_RULES.retyped_columns)
    typed = standardize.normalize_label(coerce.type_columns(df, retypes=retypes))
    return profile.schema_profile(typed)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per column, for the columns that have nulls."""
    return profile.null_profile(tokenised(spark, tables_dir))


def null_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells over all rows and columns."""
    return profile.null_total(tokenised(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct folded protocol and state values in first-seen order."""
    df = missing.drop_missing_critical(tokenised(spark, tables_dir))
    df = standardize.standardize_upper(standardize.standardize_lower(missing.fill_categorical(df)))
    return profile.first_seen_values(df, ["proto", "conn_state"], ROW_ID)


def value_counts_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the raw label text, null included."""
    return profile.value_counts(tokenised(spark, tables_dir), "label_binary", dropna=False)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the attack flag ('true'/'false') and the folded protocol."""
    df = standardize.standardize_lower(standardize.normalize_label(tokenised(spark, tables_dir)))
    labels = profile.value_counts(df.withColumn("label_binary", F.col("label_binary").cast("string")),
                                  "label_binary").withColumn("column_name", F.lit("label_binary"))
    protos = profile.value_counts(df, "proto").withColumn("column_name", F.lit("proto"))
    return labels.unionByName(protos).select("column_name", "value", "n")


def unknown_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label texts in neither vocabulary, with their row counts."""
    return profile.unknown_labels(tokenised(spark, tables_dir))


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the typed and filled table with at most one distinct value."""
    df = coerce.type_columns(tokenised(spark, tables_dir))
    df = standardize.normalize_label(missing.fill_categorical(missing.fill_numeric(df)))
    return profile.constant_columns(df)


def column_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows where each second-collector column equals its primary twin."""
    return profile.column_match_rate(tokenised(spark, tables_dir))


def twin_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and endpoint pairs where the second-collector value differs from its twin."""
    return profile.twin_mismatch_rows(tokenised(spark, tables_dir))


def attack_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of rows labelled as attacks (a missing label is benign)."""
    return profile.attack_ratio(standardize.normalize_label(tokenised(spark, tables_dir)))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of ts and the numeric columns."""
    df = missing.fill_numeric(coerce.coerce_numeric(coerce.coerce_epoch(tokenised(spark, tables_dir))))
    return profile.numeric_summary(df, ["ts", *NUMERIC_COLUMNS])


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts and approximate quartiles, for inputs too large for exact ones."""
    df = missing.fill_numeric(coerce.coerce_numeric(coerce.coerce_epoch(tokenised(spark, tables_dir))))
    return profile.approx_quartiles(df, ["ts", *NUMERIC_COLUMNS])


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest parsed instant and the whole days between them."""
    return profile.time_coverage(coerce.parse_datetime(tokenised(spark, tables_dir)))


def top_tactics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten commonest tactic texts (missing ones as none), ties to the lower text."""
    df = missing.fill_categorical(tokenised(spark, tables_dir))
    return profile.top_counts(df, "label_tactic", 10).select("label_tactic", "n", "rank")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows in (file, line) order, as loaded."""
    df = records(spark, tables_dir)
    return df.orderBy(*ROW_ID).limit(5)


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type inferred for each text column no rule types."""
    return coerce.infer_types(tokenised(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rows received more than `lateness` after their connection started."""
    df = coerce.parse_datetime(tokenised(spark, tables_dir), out="dt")
    micros = int(lateness.total_seconds() * 1_000_000)
    delay = F.unix_micros("received_at") - F.unix_micros("dt")
    return df.filter(F.col("dt").isNotNull() & (delay > micros)).select(
        *ROW_ID, "dt", "received_at", (delay / F.lit(1_000_000.0)).alias("delay_seconds")
    )


def duplicate_uid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uids whose distinct records disagree on the attack label.

    Two partial aggregations: records (uid, file, line) collapse exact copies,
    then each uid counts its records and attacks.
    """
    df = tokenised(spark, tables_dir).select("uid", *ROW_ID, is_attack_label("label_binary").alias("a"))
    per_record = df.groupBy("uid", *ROW_ID).agg(F.max(F.col("a").cast("int")).alias("a"))
    per_uid = per_record.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("a").cast("bigint").alias("n_attack")
    )
    return per_uid.filter((F.col("n_attack") > 0) & (F.col("n_attack") < F.col("n_records")))


def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct stripped source and destination addresses."""
    df = validate.filter_valid_ips(tokenised(spark, tables_dir))
    return df.agg(
        F.approx_count_distinct(strip_ws("src_ip_zeek"), 0.01).alias("n_src"),
        F.approx_count_distinct(strip_ws("dest_ip_zeek"), 0.01).alias("n_dest"),
    )


def approx_top_sources(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Source addresses holding at least `share` of all rows, with their counts.

    Counts are exact partial aggregates (well within the allowed error); the
    threshold is applied against the total row count from one small aggregate.
    """
    df = tokenised(spark, tables_dir)
    total = df.count()
    counts = (df.select(strip_ws("src_ip_zeek").alias("src_ip")).filter(F.col("src_ip").isNotNull())
              .groupBy("src_ip").agg(F.count(F.lit(1)).alias("n")))
    return counts.filter(F.col("n") >= F.lit(share * total))

