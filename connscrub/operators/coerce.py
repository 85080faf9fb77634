"""Typing rules: null tokens, date-times, epochs, numbers, booleans, inferred types.

Every rule touches only the columns present, so partial exports still clean.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from connscrub.config import DEFAULT_RULES, INFERRED_COLUMNS, CleaningRules
from connscrub.functions.parse import is_numeric_text, parse_boolean, parse_double, parse_utc_timestamp
from connscrub.functions.text import null_if_token


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """The columns of the list that the frame has, in list order."""
    have = set(df.columns)
    return [c for c in columns if c in have]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def text_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """The listed columns that exist and are still text (typed columns are left alone)."""
    text = set(string_columns(df))
    return [c for c in columns if c in text]


def null_tokens(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Turn whole-cell null-like text into null in every string column."""
    cols = string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: null_if_token(c, rules.null_tokens) for c in cols})


def parse_datetime(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, out: str | None = None) -> DataFrame:
    """Parse the date-time text to a UTC timestamp (into `out`, default in place)."""
    c = rules.datetime_column
    if not text_columns(df, [c]):
        return df.withColumn(out, F.col(c)) if out and c in df.columns else df
    return df.withColumn(out or c, parse_utc_timestamp(c))


def coerce_epoch(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, out: str | None = None) -> DataFrame:
    """Make the epoch-seconds column a double (into `out`, default in place)."""
    c = rules.epoch_column
    if not text_columns(df, [c]):
        return df.withColumn(out, F.col(c)) if out and c in df.columns else df
    return df.withColumn(out or c, parse_double(c))


def coerce_numeric(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Make the counter, duration, port and vlan columns doubles; bad text is null."""
    cols = text_columns(df, rules.numeric_columns)
    return df.withColumns({c: parse_double(c) for c in cols}) if cols else df


def coerce_boolean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Map true/false text (any case, unstripped) to booleans; anything else is null."""
    cols = text_columns(df, rules.boolean_columns)
    return df.withColumns({c: parse_boolean(c) for c in cols}) if cols else df


def inference_aggs(columns: Sequence[str], prefix: str = "_t") -> list:
    """Aggregates that let `inference_result` type the given text columns."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"{prefix}n{i}"),
            F.count_if(is_numeric_text(c)).alias(f"{prefix}d{i}"),
            F.count_if(F.lower(c).isin("true", "false")).alias(f"{prefix}b{i}"),
        ]
    return aggs


def inference_result(row, columns: Sequence[str], prefix: str = "_t") -> dict[str, str]:
    """Types from one row of `inference_aggs`: double, then boolean, else string."""
    out = {}
    for i, c in enumerate(columns):
        n, d, b = row[f"{prefix}n{i}"], row[f"{prefix}d{i}"], row[f"{prefix}b{i}"]
        out[c] = "double" if d == n else "boolean" if b == n else "string"
    return out


def infer_types(df: DataFrame, columns: Sequence[str] = INFERRED_COLUMNS) -> DataFrame:
    """Infer 'double', 'boolean' or 'string' for text columns from all their values.

    One aggregate pass: a column is double when every non-null value is a
    number (or all are null), boolean when every non-null value is true/false.
    Returns (column_name, inferred_type).
    """
    cols = text_columns(df, columns)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string")
    counts = df.agg(*inference_aggs(cols, "t"))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"td{i}") == F.col(f"tn{i}"), "double")
            .when(F.col(f"tb{i}") == F.col(f"tn{i}"), "boolean")
            .otherwise("string")
            .alias("inferred_type"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given 'double' / 'boolean' / 'string' types."""
    exprs = {}
    text = set(string_columns(df))
    for c, t in types.items():
        if c not in text:
            continue
        if t == "double":
            exprs[c] = parse_double(c)
        elif t == "boolean":
            exprs[c] = parse_boolean(c)
    return df.withColumns(exprs) if exprs else df


def inferred_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Run infer_types for a few columns and return the (tiny) result as a dict."""
    if not text_columns(df, columns):
        return {}
    return {r["column_name"]: r["inferred_type"] for r in infer_types(df, columns).collect()}


def type_columns(
    df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    retypes: dict[str, str] | None = None,
) -> DataFrame:
    """Date-time, epoch, numeric and boolean typing, plus the given inferred types."""
    df = parse_datetime(df, rules)
    df = coerce_epoch(df, rules)
    df = coerce_numeric(df, rules)
    df = coerce_boolean(df, rules)
    if retypes:
        df = apply_types(df, retypes)
    return df
