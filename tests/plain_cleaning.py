"""The cleaning rules once more, in plain Python over lists of rows, to compare the library with."""

from __future__ import annotations

import datetime as dt
import re

from connscrub.config import (
    ATTACK_WORDS, BOOLEAN_COLUMNS, CATEGORICAL_FILLS, COUNTER_COLUMNS, IPV4_PATTERN, IPV6_PATTERN, NULL_TOKENS, NUMERIC_COLUMNS,
    ZERO_FILL_COLUMNS,
)

NUMBER = re.compile(r"[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity)", re.I | re.A)
TIME = re.compile(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", re.A)


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def boolean(text):
    return {"true": True, "false": False}.get((text or "").lower())


def instant(text):
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        when = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return when.astimezone(dt.timezone.utc).replace(tzinfo=None) if when.tzinfo else when


def address(text):
    text = text.strip()
    return bool(re.match(IPV4_PATTERN, text, re.A) or re.match(IPV6_PATTERN, text))


def clean(rows: list[dict]) -> tuple[list[dict], str]:
    """The surviving rows, typed and without constant columns, and the column that told duplicates apart."""
    rows = [{c: None if v in NULL_TOKENS else v for c, v in row.items()} for row in rows]
    kinds = {c: number for c in ("ts", *NUMERIC_COLUMNS)} | dict.fromkeys(BOOLEAN_COLUMNS, boolean) | {"datetime": instant}
    for c in ("src_port", "dest_port"):
        values = [row[c] for row in rows if row.get(c) is not None]
        if all(number(v) is not None for v in values):
            kinds[c] = number
    rows = [{c: kinds[c](v) if c in kinds else v for c, v in row.items()} for row in rows]
    rows = [row for row in rows if None not in (row["src_ip_zeek"], row["dest_ip_zeek"], row["proto"])]
    fills = dict.fromkeys(ZERO_FILL_COLUMNS, 0.0) | dict(CATEGORICAL_FILLS)
    rows = [{c: fills.get(c) if v is None else v for c, v in row.items()} for row in rows]
    key = "uid" if all(row["uid"] is not None for row in rows) else "community_id"
    first = {}
    for row in sorted(rows, key=lambda row: (row["file_name"], row["line_no"])):
        first.setdefault(row[key], row)
    kept = []
    for row in first.values():
        ports = [row["src_port_zeek"], row["dest_port_zeek"]]
        if (address(row["src_ip_zeek"]) and address(row["dest_ip_zeek"]) and all(p is not None and 0 <= p <= 65535 for p in ports)
                and all(row[c] >= 0 for c in COUNTER_COLUMNS)):
            row["proto"], row["service"], row["conn_state"] = row["proto"].lower().strip(), row["service"].lower().strip(), row["conn_state"].upper().strip()
            row["label_binary"] = (row["label_binary"] or "").strip().lower() in ATTACK_WORDS
            kept.append(row)
    varied = [c for c in (kept[0] if kept else ()) if len({row[c] for row in kept}) > 1]
    return [{c: row[c] for c in varied} for row in kept], key
