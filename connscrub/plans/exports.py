"""Jobs that combine the two connection exports, and merges into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.operators import coerce, dedup, missing
from connscrub.plans.cleaning import CleaningRun, run_cleaning
from connscrub.sources.tables import CONN_PARTIAL, CONN_RECORDS, read_table

ROW_ID = ["file_name", "line_no"]


def union_exports(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two exports aligned by column name; absent columns are null.

    The result keeps the first export's columns in its order, then any columns
    only the second one has.
    """
    return first.unionByName(second, allowMissingColumns=True)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """conn_records and conn_partial stacked, aligned by column name."""
    return union_exports(read_table(spark, tables_dir, CONN_RECORDS), read_table(spark, tables_dir, CONN_PARTIAL))


def adaptive_dedup(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep the first row per key, the key chosen once for the table; with the key used."""
    kept, key = dedup.dedup_adaptive(df, rules)
    value = F.lit(None).cast("string") if key == dedup.FULL_ROW else F.col(key).cast("string")
    return kept.select(F.lit(key).alias("dedup_key"), value.alias("key_value"), *ROW_ID)


def dedup_adaptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports, tokenised, critical rows dropped, deduplicated on the best key."""
    df = missing.drop_missing_critical(coerce.null_tokens(union_by_name(spark, tables_dir)))
    return adaptive_dedup(df)


def clean_exports_run(spark: SparkSession, tables_dir: str) -> CleaningRun:
    """Clean both exports together into a fresh run folder."""
    return run_cleaning(union_by_name(spark, tables_dir), keep_key_value=True)


def clean_union_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both exports together; the dedup key is chosen once over the union."""
    return clean_exports_run(spark, tables_dir).clean


def clean_partial_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the second export alone: every rule whose column it lacks is skipped."""
    return run_cleaning(read_table(spark, tables_dir, CONN_PARTIAL)).clean


def first_per_uid(df: DataFrame, order=ROW_ID) -> DataFrame:
    """One row per non-null uid (its first in row order); null-uid rows once per line.

    Rows without a uid never match each other: they are grouped by their own
    (file, line), which only merges exact copies.
    """
    no_uid = F.col("uid").isNull()
    keyed = df.withColumns({f"_k_{c}": F.when(no_uid, F.col(c)) for c in order})
    keys = ["uid"] + [f"_k_{c}" for c in order]
    return dedup.keep_first(keyed, keys, list(order)).drop(*keys[1:])


def versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The numbers of a table's versions, and whether each was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return {int(n.removeprefix("version-")): fs.exists(path(f"{table}/{n}/_SUCCESS")) for n in names if n.startswith("version-")}


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the table in folder `table`."""
    return spark.read.parquet(f"{table}/version-{max(n for n, complete in versions(spark, table).items() if complete)}")


def write_version(rows: DataFrame, table: str) -> DataFrame:
    """Write `rows` as the next version of a table; until that is complete, readers see the one before."""
    rows.write.parquet(f"{table}/version-{max(versions(rows.sparkSession, table), default=0) + 1}")
    return read_current(rows.sparkSession, table)


def merge_by_uid(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the versioned table in folder `table`, keeping earliest records.

    The merged rows become the table's next version, so a write that breaks off
    leaves the table as it was. Merging the same updates again changes nothing.
    Older versions stay until their owner removes them.
    """
    target = read_current(spark, table)
    merged = first_per_uid(coerce.null_tokens(union_exports(target, updates))).select(*target.columns)
    return write_version(merged, table)
