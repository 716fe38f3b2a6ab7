"""A plain-Python reading of the download lines, used to check the Spark jobs."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from cardlens.sources.schema import CARD_FIELDS

_TYPES = {f.name: f.dataType.simpleString() for f in CARD_FIELDS}


def _fits(kind: str, value) -> bool:
    if value is None:
        return True
    if kind == "string":
        return not isinstance(value, (dict, list))
    if kind == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "bigint":
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == "boolean":
        return isinstance(value, bool)
    if kind.startswith("array<struct"):
        return isinstance(value, list) and all(v is None or isinstance(v, dict) for v in value)
    if kind.startswith("array"):
        return isinstance(value, list) and all(v is None or not isinstance(v, (dict, list)) for v in value)
    if kind.startswith("struct"):
        return isinstance(value, dict)
    raise AssertionError(kind)


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    line = line.strip(" \t\n\r\x0b\x0c")
    return line[:-1] if line.endswith(",") else line


def classify(line: str):
    """(outcome, reason, object) of one line."""
    text = clean(line)
    if text in ("[", "]", ""):
        return "skip", None, None
    try:
        value = json.loads(text)
    except ValueError:
        return "bad", "not_json", None
    if not isinstance(value, dict):
        return "bad", "not_object", None
    if not isinstance(value.get("id"), str):
        return "bad", "no_id", None
    if not all(_fits(_TYPES[k], v) for k, v in value.items() if k in _TYPES):
        return "bad", "bad_field", None
    return "record", None, value


def read_lines(folder: str) -> list[dict]:
    """Distinct (drop_id, line_no) lines with their classification."""
    table = pq.read_table(f"{folder}/card_drops.parquet").to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["drop_id"], row["line_no"]), row)
    out = []
    for row in seen.values():
        outcome, reason, obj = classify(row["line"])
        out.append({**row, "outcome": outcome, "reason": reason, "obj": obj})
    return out


def merged(folder: str) -> dict[str, tuple]:
    """id -> (last_drop_id, name, eur) after merging every record into the catalog."""
    cards = pq.read_table(f"{folder}/cards.parquet", columns=["id", "name", "prices"]).to_pylist()
    best = {c["id"]: ((0,), (None, c["name"], (c["prices"] or {}).get("eur"))) for c in cards}
    for line in read_lines(folder):
        if line["outcome"] != "record":
            continue
        o = line["obj"]
        key = (1, line["fetched_at"], line["drop_id"], line["line_no"])
        value = (line["drop_id"], o.get("name"), (o.get("prices") or {}).get("eur"))
        if o["id"] not in best or best[o["id"]][0] < key:
            best[o["id"]] = (key, value)
    return {k: v for k, (_, v) in best.items()}
