"""Binary attack label normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscrub.config import ATTACK_WORDS, BENIGN_WORDS
from connscrub.functions.text import _col, strip_ws


def _folded(c: Column | str) -> Column:
    return F.lower(strip_ws(_col(c)))


def is_attack_label(c: Column | str, attack_words: Iterable[str] = ATTACK_WORDS) -> Column:
    """True for an attack word; false for benign words, unknown text and null. Never null."""
    return F.coalesce(_folded(c).isin(list(attack_words)), F.lit(False))


def is_known_label(
    c: Column | str,
    attack_words: Iterable[str] = ATTACK_WORDS,
    benign_words: Iterable[str] = BENIGN_WORDS,
) -> Column:
    """True when the label is in either vocabulary; null for a null label."""
    return _folded(c).isin(list(attack_words) + list(benign_words))
