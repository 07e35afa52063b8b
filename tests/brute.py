"""Plain-Python reference implementations of the export-line rules, for brute-force checks."""

from __future__ import annotations

import csv
import datetime as dt
import re

from trackstats.schema import GROUPED_COUNT_COLUMNS, RAW_FIELDS

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
GROUPED_RE = re.compile(r"([+-]?[0-9]+)([.][0-9]*)?")


def split(line: str) -> list[str]:
    rows = list(csv.reader([line]))
    return rows[0] if rows else []


def typed_value(text, kind: str):
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        if not INT_RE.fullmatch(text):
            return None
        v = int(text)
        bound = 2**31 if kind == "int" else 2**63
        return v if -bound <= v < bound else None
    if kind == "double":
        return float(text) if DEC_RE.fullmatch(text) else None
    raise ValueError(kind)


KINDS = [t.simpleString() for _, t in RAW_FIELDS]
NAMES = [n for n, _ in RAW_FIELDS]


def typed_row(line: str) -> list:
    f = split(line)
    return [typed_value(f[i] if i < len(f) else None, KINDS[i]) for i in range(len(NAMES))]


def grouped_int(text):
    if text is None:
        return None
    s = text.replace(",", "").strip(" ")
    m = GROUPED_RE.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def make_date(y, m, d):
    if y is None or m is None or d is None or not (1000 <= y <= 9999):
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def reason(line: str):
    f = split(line)
    bad = None
    for i, (name, kind) in enumerate(zip(NAMES, KINDS)):
        if kind == "string" or name in GROUPED_COUNT_COLUMNS or i >= len(f):
            continue
        if f[i] != "" and typed_value(f[i], kind) is None:
            bad = name
            break
    if len(f) < 24:
        return "short", bad
    if len(f) > 24:
        return "long", bad
    if bad:
        return "unreadable", bad
    return None, None


def clean_row(line: str) -> dict:
    r = dict(zip(NAMES, typed_row(line)))
    out = {k: v for k, v in r.items() if k not in ("released_year", "released_month", "released_day")}
    out["released_date"] = make_date(r["released_year"], r["released_month"], r["released_day"])
    for c in GROUPED_COUNT_COLUMNS:
        out[c] = grouped_int(r[c])
    return out
