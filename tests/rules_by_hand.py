"""Plain-Python statements of the cleaning and report rules, used only to check the Spark jobs.

Rows are read with pyarrow and processed one value at a time, so nothing here shares code with the
library's Column expressions.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq

CSV_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
SENTINELS = {"N/R", "n/r", "-", "", "None", "nan"}
NUM = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?$", re.ASCII)
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", re.ASCII)
TRUE = {"yes", "y", "true", "1", "1.0"}
FALSE = {"no", "n", "false", "0", "0.0"}


def table(source_dir, name):
    return pq.read_table(os.path.join(source_dir, f"{name}.parquet")).to_pylist()


def csv_read(v):
    return None if v is None or v in CSV_TOKENS else v


def number(v):
    if v is None:
        return None
    s = v.strip()
    if not NUM.match(s):
        return None
    return float(s)


def fits(v):
    s = v.strip() if v is not None else None
    d = number(v)
    if d is None:
        return None
    if re.match(r"^[+-]?\d+$", s, re.ASCII):
        return -2**63 <= int(s) < 2**63
    if math.isinf(d) or d != math.floor(d):
        return False
    from decimal import Decimal
    x = Decimal(s)
    return x == x.to_integral_value() and -2**63 <= int(x) < 2**63


def integer(v):
    d = number(v)
    if d is None:
        return None
    from decimal import Decimal
    return int(Decimal(v.strip()))


def flag(v):
    if v is None:
        return None
    t = v.strip().lower()
    return 1 if t in TRUE else 0 if t in FALSE else None


def timestamp(v):
    if v is None:
        return None
    s = v.strip()
    m = ISO.match(s)
    try:
        if m:
            y, mo, d, h, mi, se, fr = m.groups()
            out = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                              int((fr or "0").ljust(6, "0")))
        elif US.match(s):
            mo, d, y = US.match(s).groups()
            out = dt.datetime(int(y), int(mo), int(d))
        else:
            return None
    except ValueError:
        return None
    return out if 1678 <= out.year <= 2261 else None


def millis(t):
    return None if t is None else t.replace(microsecond=t.microsecond // 1000 * 1000)


def contract(source_dir, dataset):
    kinds = {}
    for r in sorted(table(source_dir, "column_kinds"), key=lambda r: r["position"]):
        if r["dataset"] == dataset:
            kinds.setdefault(r["kind"], [])
            if r["column_name"] not in kinds[r["kind"]]:
                kinds[r["kind"]].append(r["column_name"])
    return kinds


def infer(values):
    if all(v is not None and re.match(r"^[+-]?\d+$", v, re.ASCII) for v in values):
        return "bigint"
    if all(v is None or NUM.match(v) for v in values):
        return "double"
    if all(v is None or v in {"True", "False", "true", "false", "TRUE", "FALSE"} for v in values):
        return "boolean"
    return "string"


def silver(rows, kinds):
    """Apply the contract to rows of text (after CSV token nulling); returns (typed rows, types)."""
    if not rows:
        return [], {}
    cols = list(rows[0].keys())
    rows = [{c: (csv_read(v) if isinstance(v, str) or v is None and c != "file_id" else v) for c, v in r.items()}
            for r in rows]
    listed = {c for v in kinds.values() for c in v}
    types = {}
    out = [dict(r) for r in rows]
    for c in cols:
        ks = [k for k in ("float", "int", "boolean", "date") if c in kinds.get(k, [])]
        if c == "file_id":
            types[c] = "bigint"
            continue
        if not ks:
            t = infer([r[c] for r in rows])
            types[c] = t
            for r in out:
                v = r[c]
                r[c] = (None if v is None else int(v) if t == "bigint" else float(v) if t == "double"
                        else v.lower() == "true" if t == "boolean" else v)
            continue
        for k in ks:
            if k == "float":
                for r in out:
                    r[c] = number(r[c])
                types[c] = "double"
            elif k == "int":
                text = [None if r[c] is None else (r[c] if isinstance(r[c], str) else repr(r[c])) for r in out]
                whole = all(fits(v) is not False for v in text)
                types[c] = "bigint" if whole else "double"
                for r, v in zip(out, text):
                    r[c] = integer(v) if whole else number(v)
            elif k == "boolean":
                for r in out:
                    v = r[c]
                    text = None if v is None else v if isinstance(v, str) else (
                        str(v) if isinstance(v, int) else repr(float(v)))
                    r[c] = flag(text)
                types[c] = "bigint"
            else:
                for r in out:
                    r[c] = millis(timestamp(r[c]))
                types[c] = "timestamp_ntz"
    return out, types


def current(rows, listings, grain):
    """Latest-delivery rows per grain, exact copies once."""
    modified = {r["file_id"]: r["modified_at"] for r in listings}
    keyed = [r for r in rows if all(r[g] is not None for g in grain)]
    best = {}
    for r in keyed:
        key = tuple(r[g] for g in grain)
        cand = (modified.get(r["file_id"]), r["file_id"])
        if key not in best or (cand[0], cand[1]) > best[key]:
            best[key] = cand
    seen, out = set(), []
    for r in keyed:
        if best[tuple(r[g] for g in grain)][1] == r["file_id"]:
            k = tuple(sorted(r.items(), key=lambda kv: kv[0]))
            k = repr(k)
            if k not in seen:
                seen.add(k)
                out.append(r)
    return out


def finite(v):
    return v is not None and not math.isinf(v) and not math.isnan(v)
