"""Missing-value rules: drop rows without critical fields, fill measures and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.operators.coerce import present


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")


def missing_critical(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when any critical column (source, destination, protocol) is null."""
    require_columns(df, rules.critical_columns)
    out = F.lit(False)
    for c in rules.critical_columns:
        out = out | F.col(c).isNull()
    return out


def drop_missing_critical(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose source address, destination address or protocol is null."""
    require_columns(df, rules.critical_columns)
    return df.na.drop(how="any", subset=list(rules.critical_columns))


def fill_numeric(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """A missing traffic measure means nothing was sent: fill it with 0.0."""
    cols = present(df, rules.zero_fill_columns)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}) if cols else df


def fill_categorical(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fill missing categorical and label text with each column's default."""
    fills = {c: v for c, v in rules.categorical_fills if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()}) if fills else df
