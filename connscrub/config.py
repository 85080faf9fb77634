"""Column lists, fill values and vocabularies used by the cleaning rules.

Every operator takes these as parameters; the values here are the defaults for
connection-log exports with the usual 32 logged columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 32 logged connection columns, in the order a sensor export names them.
LOGGED_COLUMNS: tuple[str, ...] = (
    "uid", "community_id", "ts", "datetime",
    "src_ip_zeek", "src_port_zeek", "dest_ip_zeek", "dest_port_zeek",
    "proto", "service", "duration", "orig_bytes", "resp_bytes", "conn_state",
    "local_orig", "local_resp", "missed_bytes", "history",
    "orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "vlan",
    "label_tactic", "label_technique", "label_cve", "mitre_attack_tactics",
    "label_binary", "src_ip", "src_port", "dest_ip", "dest_port",
)

# Columns that identify where a record came from; they are not logged fields.
LINEAGE_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "received_at")

# Text cells equal to one of these tokens (whole cell, case-sensitive) are missing.
# These are the 19 markers a standard CSV reader treats as missing by default.
NULL_TOKENS: tuple[str, ...] = (
    "", "None", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "NaN", "nan",
    "-NaN", "-nan", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The 29 characters Python's str.isspace() accepts; strip() removes them at both ends.
UNICODE_WHITESPACE: str = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Address shape tests: dotted quad of 0-255 (leading zeros allowed), and a loose
# IPv6 shape of three to eight colon-separated groups of up to four hex digits.
IPV4_PATTERN = r"^((25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(25[0-5]|2[0-4]\d|[01]?\d\d?)$"
IPV6_PATTERN = r"^([0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}$"

# Binary label vocabularies, compared after stripping and lower-casing.
ATTACK_WORDS: tuple[str, ...] = ("true", "1", "yes", "attack", "malicious")
BENIGN_WORDS: tuple[str, ...] = ("false", "0", "no", "benign", "normal")

# Columns made numeric (double); unparsable text becomes null.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts",
    "orig_ip_bytes", "resp_ip_bytes", "src_port_zeek", "dest_port_zeek",
    "missed_bytes", "vlan",
)
# Traffic measures whose missing values mean "nothing was sent": filled with 0.
ZERO_FILL_COLUMNS: tuple[str, ...] = (
    "duration", "orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts",
    "orig_ip_bytes", "resp_ip_bytes", "missed_bytes", "vlan",
)
# Default text for missing categorical and label values.
CATEGORICAL_FILLS: tuple[tuple[str, str], ...] = (
    ("service", "unknown"),
    ("label_tactic", "none"),
    ("label_technique", "none"),
    ("label_cve", "none"),
    ("mitre_attack_tactics", "none"),
    ("history", ""),
    ("conn_state", "unknown"),
)
BOOLEAN_COLUMNS: tuple[str, ...] = ("local_orig", "local_resp")
CRITICAL_COLUMNS: tuple[str, ...] = ("src_ip_zeek", "dest_ip_zeek", "proto")
PORT_COLUMNS: tuple[str, ...] = ("src_port_zeek", "dest_port_zeek")
COUNTER_COLUMNS: tuple[str, ...] = ("orig_bytes", "resp_bytes", "orig_pkts", "resp_pkts", "missed_bytes")
LOWER_COLUMNS: tuple[str, ...] = ("proto", "service")
UPPER_COLUMNS: tuple[str, ...] = ("conn_state",)
LABEL_COLUMN = "label_binary"
DATETIME_COLUMN = "datetime"
EPOCH_COLUMN = "ts"
# Second-collector copies of the endpoints and their primary twins.
TWIN_COLUMNS: tuple[str, ...] = ("src_ip", "dest_ip", "src_port", "dest_port")
TWIN_PORT_COLUMNS: tuple[str, ...] = ("src_port", "dest_port")
# Text columns no rule types; their type is inferred from the data.
INFERRED_COLUMNS: tuple[str, ...] = (
    "uid", "community_id", "src_ip_zeek", "dest_ip_zeek", "proto", "service",
    "conn_state", "history", "label_tactic", "label_technique", "label_cve",
    "mitre_attack_tactics", "src_ip", "dest_ip", "src_port", "dest_port",
)
# Of the inferred columns, the ones whose inferred type is applied while cleaning.
RETYPED_COLUMNS: tuple[str, ...] = ("src_port", "dest_port")
# Dedup keys in order of preference.
PRIMARY_KEY = "uid"
FALLBACK_KEY = "community_id"

# Row order of a raw table: export file, then line within it.
ORDER_COLUMNS: tuple[str, ...] = ("file_name", "line_no")


@dataclass(frozen=True)
class CleaningRules:
    """The parameters of one cleaning run; defaults follow the standard export."""

    null_tokens: tuple[str, ...] = NULL_TOKENS
    numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS
    zero_fill_columns: tuple[str, ...] = ZERO_FILL_COLUMNS
    categorical_fills: tuple[tuple[str, str], ...] = CATEGORICAL_FILLS
    boolean_columns: tuple[str, ...] = BOOLEAN_COLUMNS
    critical_columns: tuple[str, ...] = CRITICAL_COLUMNS
    port_columns: tuple[str, ...] = PORT_COLUMNS
    counter_columns: tuple[str, ...] = COUNTER_COLUMNS
    lower_columns: tuple[str, ...] = LOWER_COLUMNS
    upper_columns: tuple[str, ...] = UPPER_COLUMNS
    retyped_columns: tuple[str, ...] = RETYPED_COLUMNS
    label_column: str = LABEL_COLUMN
    datetime_column: str = DATETIME_COLUMN
    epoch_column: str = EPOCH_COLUMN
    ip_columns: tuple[str, str] = ("src_ip_zeek", "dest_ip_zeek")
    order_columns: tuple[str, ...] = ORDER_COLUMNS
    key_preference: tuple[str, ...] = (PRIMARY_KEY, FALLBACK_KEY)
    port_range: tuple[float, float] = (0.0, 65535.0)
    attack_words: tuple[str, ...] = ATTACK_WORDS
    benign_words: tuple[str, ...] = BENIGN_WORDS
    # Columns never taken into the whole-row comparison of the full-row dedup.
    non_logged_columns: tuple[str, ...] = LINEAGE_COLUMNS


DEFAULT_RULES = CleaningRules()
