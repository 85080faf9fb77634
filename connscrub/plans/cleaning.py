"""The cleaning pipeline: type, fill, deduplicate, validate, standardise, prune.

Every input row receives an `outcome`: the first rule it fails, in pipeline
order, or `kept`. The clean table, the rejection report and the stage counts
are all views of that one labelled table, so they always agree.

Physical plan, per run:

1. one small aggregate over six columns picks the data-dependent choices:
   the inferred port types and the dedup key;
2. the dedup winners: a partial `min((file, line))` per key over a light
   projection (key, critical columns, position), so only small pairs are
   shuffled and a hot key is cut down per map task;
3. the labelled table: full rows are shuffled once, as scanned, hashed on the
   near-unique (file, line) pair; the join with the winners and the numbering
   of exact copies reuse that partitioning, and typing, fills, validation and
   folding run after it, in partitions Spark sizes;
4. one write of every row with its outcome into the run folder. That write
   cuts the lineage (an executor lost later never recomputes the shuffle);
   reports read only the columns they need from it, and the constant-column
   check is one code-generated aggregate over the kept rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.operators.coerce import inference_aggs, inference_result, null_tokens, text_columns, type_columns
from connscrub.operators.dedup import FULL_ROW, first_positions, key_columns
from connscrub.operators.missing import fill_categorical, fill_numeric, missing_critical
from connscrub.operators.profile import constant_aggs, constant_column_names, constant_from_metrics
from connscrub.operators.standardize import standardize
from connscrub.operators.validate import counters_non_negative, ports_in_range
from connscrub.functions.network import is_valid_ip
from connscrub.functions.text import null_if_token
from connscrub.session import new_run_dir

# Outcomes in pipeline order, and the four reporting stages they roll up to.
OUTCOMES = ("critical", "duplicate", "source_ip", "dest_ip", "port", "counter", "kept")
STAGES = (
    ("critical", ("critical",)),
    ("duplicate", ("duplicate",)),
    ("ip", ("source_ip", "dest_ip")),
    ("outlier", ("port", "counter")),
)


def plan_choices(tok: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                 key: str | None = None) -> tuple[dict[str, str], str]:
    """The data-dependent choices of a run, from one aggregate over a few columns.

    Returns the inferred types of the retyped columns and the dedup key (uid
    when no row with its critical fields has a null uid, else the fallback).
    """
    critical = missing_critical(tok, rules)
    retyped = text_columns(tok, rules.retyped_columns)
    aggs = inference_aggs(retyped)
    primary = rules.key_preference[0]
    count_keys = key is None and primary in tok.columns
    if count_keys:
        aggs.append(F.count_if(F.col(primary).isNull() & ~critical).alias("_null_keys"))
    row = tok.agg(*aggs).first() if aggs else None
    retypes = inference_result(row, retyped) if retyped else {}
    if key is None:
        key = pick_key(tok.columns, row["_null_keys"] if count_keys else None, rules)
    return retypes, key


def typed_and_filled(tok: DataFrame, retypes: dict[str, str], rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typing and fills of a tokenised frame, with `_critical` flagged before the fills."""
    df = type_columns(tok, rules, retypes).withColumn("_critical", missing_critical(tok, rules))
    return fill_categorical(fill_numeric(df, rules), rules)


def prepare(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES,
            key: str | None = None) -> tuple[DataFrame, str]:
    """Null tokens, typing (with inferred types for the retyped columns) and fills.

    Adds `_critical`, true where a critical field is missing; such rows stay in
    the frame so they can be reported, but never compete in deduplication.
    """
    tok = null_tokens(raw, rules)
    retypes, key = plan_choices(tok, rules, key)
    return typed_and_filled(tok, retypes, rules), key


def pick_key(columns, null_primary: int | None, rules: CleaningRules = DEFAULT_RULES) -> str:
    """The first preferred key without nulls (counted over non-critical rows), else a fallback."""
    primary, *fallbacks = rules.key_preference
    if primary in columns and null_primary == 0:
        return primary
    for k in fallbacks:
        if k in columns:
            return k
    return FULL_ROW


def dedup_winners(tok: DataFrame, key: str, retypes: dict[str, str],
                  rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """(file, line) of the first row of every key value among rows with their critical fields.

    A uid or flow-hash key needs only the key, the critical columns and the
    position, so only those few columns are read and shuffled here. The
    whole-row key compares typed and filled values, so it types first.
    """
    order = list(rules.order_columns)
    if key == FULL_ROW:
        typed = typed_and_filled(tok, retypes, rules).filter(~F.col("_critical")).drop("_critical")
        return first_positions(typed, key_columns(typed, key, rules), order)
    light = tok.select(*order, key, *rules.critical_columns).filter(~missing_critical(tok, rules))
    return first_positions(light, [key], order)


def label_outcomes(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    key: str | None = None,
) -> tuple[DataFrame, str]:
    """Every input row, typed and standardised, with its `outcome` and `key_value`.

    Returns the labelled frame and the dedup key used ('uid', 'community_id'
    or 'full_row'). The key is chosen once, over the rows that keep their
    critical fields, unless the caller pins it.

    The full rows cross the one shuffle as scanned text, joined on (file, line)
    to the winners; typing, validation and folding then run in the shuffle's
    partitions, whose number and size Spark sets, not the input's file layout.
    """
    order = list(rules.order_columns)
    tok = null_tokens(raw, rules)
    retypes, key = plan_choices(tok, rules, key)
    winners = dedup_winners(tok, key, retypes, rules).withColumn("_first", F.lit(True))
    # Hash the full rows on (file, line) once: the join (broadcast or not) and the
    # copy-numbering window both keep that partitioning, so no other full-row
    # exchange follows, and the typing runs in the shuffle's partitions. The copies
    # are numbered before null tokens are replaced, as new columns lose the partitioning.
    placed = raw.repartition(*order).join(winners, on=order, how="left")
    # Exact copies share (file, line); only one of them may be the first row.
    tie = "received_at" if "received_at" in raw.columns else order[-1]
    by = null_if_token(tie, rules.null_tokens) if text_columns(raw, [tie]) else F.col(tie)
    copy_no = F.row_number().over(Window.partitionBy(*order).orderBy(by))
    placed = placed.withColumn("_copy", copy_no).withColumn("_first", F.col("_first").isNotNull() & (F.col("_copy") == 1))
    # Restore the input's column order (the join moved the order columns first).
    return judge_rows(placed.select(*raw.columns, "_first"), key, retypes, rules), key


def judge_rows(placed: DataFrame, key: str, retypes: dict[str, str], rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows typed, filled and standardised, with `key_value` and `outcome`, each judged by itself.

    `_first` tells whether a row is the first of its key value.
    """
    typed = typed_and_filled(null_tokens(placed, rules), retypes, rules)
    src, dest = rules.ip_columns
    outcome = (
        F.when(F.col("_critical"), F.lit("critical"))
        .when(~F.col("_first"), F.lit("duplicate"))
        .when(~is_valid_ip(src), F.lit("source_ip"))
        .when(~is_valid_ip(dest), F.lit("dest_ip"))
        .when(~ports_in_range(typed, rules), F.lit("port"))
        .when(~counters_non_negative(typed, rules), F.lit("counter"))
        .otherwise(F.lit("kept"))
    )
    key_value = F.lit(None).cast("string") if key == FULL_ROW else F.col(key).cast("string")
    labelled = typed.withColumn("key_value", key_value).withColumn("outcome", outcome).drop("_critical", "_first")
    return standardize(labelled, rules)


def may_repeat(tok: DataFrame, key: str, retypes: dict[str, str], rules: CleaningRules = DEFAULT_RULES) -> bool:
    """False if no two rows with their critical fields share a key value; only hashes of the values are shuffled."""
    if key == FULL_ROW:
        tok = typed_and_filled(tok, retypes, rules).filter(~F.col("_critical")).drop("_critical")
    else:
        tok = tok.filter(~missing_critical(tok, rules))
    hashes = tok.select(F.xxhash64(*key_columns(tok, key, rules)).alias("_hash"))
    return not hashes.groupBy("_hash").count().filter("count > 1").isEmpty()


def clean_again(kept: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """What another cleaning run keeps of the rows that one has kept.

    Such rows have no copies, and seldom share a key value. If none do, each row
    is judged where it lies: full rows are neither shuffled nor written.
    """
    tok = null_tokens(kept, rules)
    retypes, key = plan_choices(tok, rules)
    if may_repeat(tok, key, retypes, rules):
        return run_cleaning(kept, rules=rules, key=key).kept
    rows = judge_rows(kept.withColumn("_first", F.lit(True)), key, retypes, rules)
    return rows.filter(F.col("outcome") == "kept").select(*kept.columns)


@dataclass
class CleaningRun:
    """The materialised result of one cleaning run and its reports' inputs."""

    rows: DataFrame          # every input row with its outcome (read from the run folder)
    kept: DataFrame          # surviving rows with all columns
    clean: DataFrame         # surviving rows without the constant columns
    dedup_key: str
    dropped_columns: list[str]
    initial_columns: int
    path: str

    @property
    def storable(self) -> DataFrame:
        """The cleaned table for a file that needs columns: with one row or none, all are constant, and all stay."""
        return self.clean if self.clean.columns else self.kept

    def stage_drop_counts(self) -> DataFrame:
        return stage_drop_counts(self.rows)

    def retention_summary(self) -> DataFrame:
        return retention_summary(self.rows, self.initial_columns, len(self.clean.columns))


def run_cleaning(
    raw: DataFrame,
    path: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    key: str | None = None,
    keep_key_value: bool = False,
) -> CleaningRun:
    """Clean `raw` into `path` (a fresh run folder by default) and return the views.

    Writes `path/rows`, every row with its outcome: the kept rows are the
    cleaned table, the others are the quarantine with the rule each row failed.
    """
    spark = raw.sparkSession
    path = path or new_run_dir(spark, "clean")
    labelled, key = label_outcomes(raw, rules, key)
    labelled.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    kept = rows.filter(F.col("outcome") == "kept").drop("outcome")
    if not keep_key_value:
        kept = kept.drop("key_value")
    # One code-generated aggregate over the written kept rows finds the
    # constant columns (text is compared through hashes, so it stays a hash
    # aggregate).
    dropped = constant_column_names(kept)
    clean = kept.drop(*dropped)
    return CleaningRun(
        rows=rows,
        kept=kept,
        clean=clean,
        dedup_key=key,
        dropped_columns=dropped,
        initial_columns=len(raw.columns),
        path=path,
    )


def stage_drop_counts(rows: DataFrame) -> DataFrame:
    """Rows removed by each of the four stages (0 when a stage removes nothing)."""
    aggs = [
        F.count_if(F.col("outcome").isin(*outs)).alias(stage) for stage, outs in STAGES
    ]
    pairs = [F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows_removed")) for s, _ in STAGES]
    return rows.agg(*aggs).select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def retention_summary(rows: DataFrame, initial_columns: int, final_columns: int) -> DataFrame:
    """Initial and final shape, rows removed and percent of rows kept."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col("outcome") == "kept").alias("final_rows"),
    )
    return agg.select(
        "initial_rows",
        F.lit(initial_columns).cast("int").alias("initial_columns"),
        "final_rows",
        F.lit(final_columns).cast("int").alias("final_columns"),
        (F.col("initial_rows") - F.col("final_rows")).alias("rows_removed"),
        F.try_divide(F.col("final_rows") * 100.0, F.col("initial_rows")).alias("retention_pct"),
    )


def retention(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The retention summary of rows with their outcome, which needn't be written: one aggregate over `columns`."""
    found = rows.agg(F.count("*").alias("_all"), *constant_aggs(rows, columns, F.col("outcome") == "kept")).first()
    before, kept = found["_all"], found["_n"]
    left = len(columns) - len(constant_from_metrics(found, rows, columns))
    return rows.sparkSession.createDataFrame(
        [(before, len(columns), kept, left, before - kept, 100.0 * kept / before if before else None)],
        "initial_rows bigint, initial_columns int, final_rows bigint, final_columns int, rows_removed bigint, retention_pct double")


def file_quality(rows: DataFrame) -> DataFrame:
    """Per source file: input rows, kept rows, rows rejected for an address, percent kept."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("outcome") == "kept").alias("n_kept"),
        F.count_if(F.col("outcome").isin("source_ip", "dest_ip")).alias("n_invalid_ip"),
    ).withColumn("retention_pct", F.try_divide(F.col("n_kept") * 100.0, F.col("n_rows")))
