"""A plain-Python reading of the CSV record rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def split_record(record: str):
    """Fields of one record by a quote-state machine; None when a quote is left open."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(record):
        ch = record[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(record) and record[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if quoted:
        return None
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def clean(line: str, line_number: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_number == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def parse_time(text):
    if text is None:
        return None, True
    if not _TIME.fullmatch(text):
        return None, False
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
    except ValueError:
        return None, False


def order_rows(lines):
    """``(file_name, line_number, fields-or-None)`` for each non-blank data line of the order files."""
    out = []
    for file_name, line_number, line in lines:
        if not file_name.startswith("incoming/orders_") or line_number == 1:
            continue
        rec = clean(line, line_number)
        if rec == "":
            continue
        f = split_record(rec)
        ok = f is not None and len(f) == 6
        ts = None
        if ok:
            ts, ts_ok = parse_time(f[1])
            q = f[4]
            q_ok = q is None or (_INT.fullmatch(q) is not None and -(2**31) <= int(q) < 2**31)
            ok = ts_ok and q_ok
        out.append((file_name, line_number, [f[0], ts, f[2], f[3], None if f[4] is None else int(f[4]), f[5]] if ok else None))
    return out


def product_rows(lines):
    """``(line_number, fields-or-None)`` for each non-blank data line of the product list."""
    from decimal import Decimal

    out = []
    for file_name, line_number, line in lines:
        if file_name != "products.csv" or line_number == 1:
            continue
        rec = clean(line, line_number)
        if rec == "":
            continue
        f = split_record(rec)
        ok = f is not None and len(f) == 4
        if ok:
            p = f[2]
            ok = p is None or (_DEC.fullmatch(p) is not None and abs(Decimal(p)) < Decimal("100000000"))
        out.append((line_number, [f[0], f[1], None if f[2] is None else Decimal(f[2]), f[3]] if ok else None))
    return out
