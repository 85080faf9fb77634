"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscrub.config import NULL_TOKENS, UNICODE_WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, as Python's str.strip() does.

    Spark's trim() removes only the ASCII space, so a no-break space or an
    ideographic space would survive it.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def sql_string(s: str) -> str:
    """A Spark SQL string literal for `s`."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the whole cell equals one of the tokens (case-sensitive, unstripped).

    For a column name the rule is one SQL expression, built in the JVM in one
    call; wide tables apply it to every column, and a literal per token per
    column would cost one round trip each.
    """
    listed = ", ".join(sql_string(t) for t in tokens)
    if isinstance(c, str):
        name = sql_name(c)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(list(tokens)), c)
