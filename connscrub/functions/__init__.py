"""Column builders: every rule is a Spark expression, so it runs inside codegen."""

from connscrub.functions.text import null_if_token, strip_ws
from connscrub.functions.parse import parse_boolean, parse_double, parse_utc_timestamp, is_numeric_text
from connscrub.functions.network import is_valid_ip
from connscrub.functions.labels import is_attack_label, is_known_label

__all__ = [
    "null_if_token", "strip_ws", "parse_boolean", "parse_double", "parse_utc_timestamp",
    "is_numeric_text", "is_valid_ip", "is_attack_label", "is_known_label",
]
