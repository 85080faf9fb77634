"""Case folding of protocol fields and normalisation of the binary label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.config import DEFAULT_RULES, CleaningRules
from connscrub.functions.labels import is_attack_label
from connscrub.functions.text import strip_ws
from connscrub.operators.coerce import present


def standardize_lower(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Lower-case, then strip Unicode white space, protocol and service names."""
    cols = present(df, rules.lower_columns)
    return df.withColumns({c: strip_ws(F.lower(c)) for c in cols}) if cols else df


def standardize_upper(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Upper-case, then strip Unicode white space, connection state codes."""
    cols = present(df, rules.upper_columns)
    return df.withColumns({c: strip_ws(F.upper(c)) for c in cols}) if cols else df


def normalize_label(df: DataFrame, rules: CleaningRules = DEFAULT_RULES, out: str | None = None) -> DataFrame:
    """Map the free-text binary label to a never-null attack flag (in place by default)."""
    c = rules.label_column
    if c not in df.columns:
        return df
    if dict(df.dtypes)[c] == "boolean":
        return df.withColumn(out or c, F.coalesce(F.col(c), F.lit(False)))
    return df.withColumn(out or c, is_attack_label(c, rules.attack_words))


def standardize(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """All three folding rules, in pipeline order."""
    return normalize_label(standardize_upper(standardize_lower(df, rules), rules), rules)
