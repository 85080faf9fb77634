"""Profiles and reports. Each is one aggregate pass returning a small DataFrame.

Wide profiles (nulls, constants, numeric summaries) compute every column in a
single `agg` and unpivot the one-row result with `explode(array(struct...))`,
so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, TWIN_COLUMNS, TWIN_PORT_COLUMNS, CleaningRules
from connscrub.functions.labels import is_attack_label, is_known_label
from connscrub.functions.parse import parse_double
from connscrub.operators.coerce import present
from connscrub.operators.quantiles import exact_quantiles


def _unpivot(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (copies counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Each column's name, 1-based position and Spark simple type name."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, only for columns that have nulls."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return _unpivot(agg, structs).filter(F.col("null_count") > 0)


def null_total(df: DataFrame) -> DataFrame:
    """Null cells over all columns and rows."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        total = total + F.count_if(F.col(c).isNull())
    return df.agg(total.alias("null_cells"))


def comparable(c: str, data_type: str) -> list[Column]:
    """Fixed-width stand-ins for a column's value, for min/max equality tests.

    Text is compared through two independent 64- and 32-bit hashes, so min/max
    stay in a code-generated hash aggregate instead of a sort-based one over
    long strings; two different texts would both have to collide in 96 bits to
    look equal. Other types are compared as they are.
    """
    x = F.col(c)
    if data_type in ("string", "binary"):
        present_x = x.isNotNull()
        return [F.when(present_x, F.xxhash64(x)), F.when(present_x, F.hash(x))]
    return [x]


def constant_aggs(df: DataFrame, columns: Sequence[str], kept: Column | None = None) -> list[Column]:
    """Aggregates deciding, per column, whether it holds at most one distinct value.

    With `kept`, only rows where it is true are profiled.
    """
    types = dict(df.dtypes)
    pick = (lambda e: e) if kept is None else (lambda e: F.when(kept, e))
    aggs = [F.count_if(F.lit(True) if kept is None else kept).alias("_n")]
    for i, c in enumerate(columns):
        aggs.append(F.count(pick(F.col(c))).alias(f"_k{i}"))
        for j, v in enumerate(comparable(c, types[c])):
            aggs += [F.min(pick(v)).alias(f"_lo{i}_{j}"), F.max(pick(v)).alias(f"_hi{i}_{j}")]
    return aggs


def constant_from_metrics(metrics, df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns all null, or with no null and one value, from a row of constant_aggs."""
    types = dict(df.dtypes)
    n = metrics["_n"]
    out = []
    for i, c in enumerate(columns):
        k = metrics[f"_k{i}"]
        parts = range(len(comparable(c, types[c])))
        if k == 0 or (k == n and all(metrics[f"_lo{i}_{j}"] == metrics[f"_hi{i}_{j}"] for j in parts)):
            out.append(c)
    return out


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with at most one distinct value, null counting as a value.

    Uses count/min/max rather than count_distinct: several distinct counts in one
    aggregate would multiply the rows through an Expand.
    """
    names = constant_column_names(df)
    return df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")


def constant_column_names(df: DataFrame) -> list[str]:
    """Names of the constant columns, from one aggregate pass."""
    cols = df.columns
    return constant_from_metrics(df.agg(*constant_aggs(df, cols)).first(), df, cols)


def column_match_rate(df: DataFrame, twins: Sequence[str] = TWIN_COLUMNS,
                      numeric: Sequence[str] = TWIN_PORT_COLUMNS) -> DataFrame:
    """Share of all rows where a second-collector column equals its primary twin.

    Addresses compare as text; ports compare as parsed numbers. Nulls never match.
    """
    pairs = [c for c in twins if c in df.columns and f"{c}_zeek" in df.columns]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_name string, match_rate double")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(pairs):
        a, b = (parse_double(c), parse_double(f"{c}_zeek")) if c in numeric else (F.col(c), F.col(f"{c}_zeek"))
        aggs.append(F.count_if(F.coalesce(a == b, F.lit(False))).alias(f"m{i}"))
    agg = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.try_divide(F.col(f"m{i}"), F.col("_n")).cast("double").alias("match_rate"))
        for i, c in enumerate(pairs)
    ]
    return _unpivot(agg, structs)


def twin_mismatch_rows(df: DataFrame, twins: Sequence[str] = TWIN_COLUMNS,
                       numeric: Sequence[str] = TWIN_PORT_COLUMNS) -> DataFrame:
    """One row per (row, pair) where both twins are non-null and unequal."""
    pairs = [c for c in twins if c in df.columns and f"{c}_zeek" in df.columns]
    structs = []
    for c in pairs:
        v, z = F.col(c), F.col(f"{c}_zeek")
        same = F.coalesce(parse_double(v) == parse_double(z), F.lit(False)) if c in numeric else (v == z)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), v.cast("string").alias("value"),
            z.cast("string").alias("zeek_value"), (v.isNotNull() & z.isNotNull() & ~same).alias("_bad"),
        ))
    return (
        df.select("file_name", "line_no", F.explode(F.array(*structs)).alias("p"))
        .filter("p._bad")
        .select("file_name", "line_no", "p.column_name", "p.value", "p.zeek_value")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and max of each column."""
    cols = present(df, columns)
    measures = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    agg = df.agg(*[measure(F.col(c)).alias(f"{name}{i}") for i, c in enumerate(cols) for name, measure in measures.items()])
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[
            F.col(f"{name}{i}").cast("bigint" if name == "count" else "double").alias(name) for name in measures])
        for i, c in enumerate(cols)
    ]
    quartiles = exact_quantiles(df, cols).withColumnRenamed("column_name", "_name")
    return _unpivot(agg, structs).join(quartiles, F.col("column_name") == F.col("_name"), "left").select(
        "column_name", "count", "mean", "std", "min",
        *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], "max")


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (rank error about 1/accuracy of the count).

    percentile_approx keeps a bounded sketch per column per task, so it scales
    with any number of distinct values.
    """
    cols = present(df, columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"),
                 F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    agg = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                 F.col(f"q{i}")[0].cast("double").alias("q25"), F.col(f"q{i}")[1].cast("double").alias("q50"),
                 F.col(f"q{i}")[2].cast("double").alias("q75"))
        for i, c in enumerate(cols)
    ]
    return _unpivot(agg, structs)


def time_coverage(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Earliest and latest instant and the whole days between them (rounded down)."""
    micros_per_day = 86_400_000_000
    agg = df.agg(F.min(column).alias("first_dt"), F.max(column).alias("last_dt"))
    days = (F.unix_micros("last_dt") - F.unix_micros("first_dt")).cast("bigint") / F.lit(micros_per_day)
    return agg.select("first_dt", "last_dt", F.floor(days).cast("bigint").alias("days_covered"))


def attack_ratio(df: DataFrame, column: str = "label_binary") -> DataFrame:
    """Percent of rows whose attack flag is true (null labels are benign)."""
    flag = F.col(column) if dict(df.dtypes)[column] == "boolean" else is_attack_label(column)
    return df.agg(
        F.try_divide(F.count_if(F.coalesce(flag, F.lit(False))) * 100.0, F.count(F.lit(1))).cast("double")
        .alias("attack_pct")
    )


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """(value, n) frequencies of one column; null is a value unless dropna."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def unknown_labels(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Non-null label texts in neither vocabulary, with their row counts."""
    c = rules.label_column
    known = is_known_label(c, rules.attack_words, rules.benign_words)
    return value_counts(df.filter(F.col(c).isNotNull() & ~known), c)


def first_seen_values(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct values per column, ranked by the row order of their first occurrence.

    Each column's distinct values are found with a partial min of the position,
    then ranked within the (small) set of distinct values.
    """
    parts = []
    for c in present(df, columns):
        pos = F.min(F.struct(*[F.col(o) for o in order])).alias("_pos")
        parts.append(df.groupBy(F.col(c).cast("string").alias("value")).agg(pos)
                     .withColumn("column_name", F.lit(c)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("column_name").orderBy("_pos")
    return out.withColumn("first_seen", F.row_number().over(w)).select("column_name", "value", "first_seen")


def top_counts(df: DataFrame, column: Column | str, k: int, name: str | None = None,
               by: Sequence[str] = ()) -> DataFrame:
    """The k most frequent values (per `by` group), ties to the lower value; with rank.

    Counting is a partial aggregate (a hot value is pre-counted per task); the
    ranking window is planned with a per-partition group limit before its
    exchange, so only k candidates per task and group travel.
    """
    col = F.col(column) if isinstance(column, str) else column
    name = name or (column if isinstance(column, str) else "value")
    counts = df.groupBy(*by, col.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc(name)) if by else Window.orderBy(F.desc("n"), F.asc(name))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
