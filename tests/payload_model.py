"""Plain-Python statement of the payload rules, used as the expected side of tests."""

from __future__ import annotations

import ast
import datetime as dt
import re

FACT_FIELDS = ["rank", "revenue", "crawled_date", "id", "market"]
DIM_FIELDS = ["title", "movie_id", "url", "director", "crawled_date"]


def decode(text):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(r, dict) for r in value):
        return None
    return value


def records(rows, task_id, fields):
    out = []
    for r in rows:
        if r["task_id"] != task_id:
            continue
        recs = decode(r["payload"])
        if recs is None:
            continue
        for i, rec in enumerate(recs, start=1):
            out.append((r["payload_id"], i, *[rec.get(f) for f in fields]))
    return out


def final_tries(rows, task_id):
    best = {}
    for r in rows:
        if r["task_id"] != task_id:
            continue
        g = (r["dag_id"], r["task_id"], r["market"], r["logical_date"])
        k = (r["try_number"], r["pushed_at"], r["payload_id"])
        if g not in best or k > best[g][0]:
            best[g] = (k, r)
    return [v[1] for v in best.values()]


def iso(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def as_int(text):
    if not isinstance(text, str) or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None
