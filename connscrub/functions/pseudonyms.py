"""Pseudonyms for network addresses that keep the structure of the network.

Every bit of an address is kept or turned over, as a keyed hash of the bits before it
says. So two addresses share exactly as many leading bits as their pseudonyms do, and
without the key nobody can tell which address stands behind one.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from functools import lru_cache
from ipaddress import AddressValueError, IPv4Address, IPv6Address

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from connscrub.functions.text import strip_ws

# Hashed prefixes that a batch remembers; neighbouring addresses share most of them.
REMEMBERED_PREFIXES = 100_000


def parse_address(text: str) -> IPv4Address | IPv6Address | None:
    """The address that `text` spells, or None. Leading zeros don't make a number octal."""
    try:
        if ":" in text:
            return IPv6Address(text)
        return IPv4Address(".".join(str(int(part)) for part in text.split(".")))
    except (AddressValueError, ValueError):
        return None


def pseudonymiser(key: str) -> Callable[[str], str | None]:
    """A function from an address's text to its pseudonym under `key`; None for text that is no address."""
    secret = key.encode()

    @lru_cache(REMEMBERED_PREFIXES)
    def flip(family: int, length: int, prefix: int) -> int:
        return hmac.digest(secret, f"{family}/{length}/{prefix:x}".encode(), "sha256")[0] & 1

    def pseudonym(text: str) -> str | None:
        address = parse_address(text)
        if address is None:
            return None
        bits, value, mask = address.max_prefixlen, int(address), 0
        for length in range(bits):
            mask = mask << 1 | flip(address.version, length, value >> (bits - length))
        return str(type(address)(value ^ mask))

    return pseudonym


def pseudonym(address: Column | str, key: str) -> Column:
    """The pseudonym of a text column of addresses; null where it is null or no address.

    Each distinct address of an Arrow batch is worked out once, and no row is shuffled.
    """
    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        known = texts.dropna().unique()
        of = pseudonymiser(key)
        return texts.map({t: of(t) for t in known}).astype(object).where(texts.notna(), None)

    return replaced(F.lower(strip_ws(address)))
