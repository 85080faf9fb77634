"""Address shape test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscrub.config import IPV4_PATTERN, IPV6_PATTERN
from connscrub.functions.text import _col, strip_ws


def is_valid_ip(c: Column | str) -> Column:
    """True when the stripped text looks like an IPv4 or IPv6 address; false for null.

    This is a shape test, not an address parser: ':::' and MAC-like text pass,
    '::ffff:1.2.3.4' and zone-suffixed addresses fail. The stored value keeps
    its padding; only the test strips it.
    """
    s = strip_ws(_col(c))
    return F.coalesce(s.rlike(IPV4_PATTERN) | s.rlike(IPV6_PATTERN), F.lit(False))
