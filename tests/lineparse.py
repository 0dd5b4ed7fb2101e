"""A line-by-line reading of the delivered-file rules, to check the Spark parse against."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation


def split_quoted(text: str) -> list[str | None]:
    """A field is wholly double-quoted (doubled quotes inside) or runs to the next comma."""
    fields, i, n = [], 0, len(text)
    while True:
        if text.startswith('"', i):
            j = i + 1
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < n and (j + 1 == n or text[j + 1] == ","):
                value = text[i + 1:j].replace('""', '"')
                fields.append(value or None)
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = text.find(",", i)
        token = text[i:] if k < 0 else text[i:k]
        fields.append(token or None)
        if k < 0:
            return fields
        i = k + 1


def split_plain(text: str) -> list[str | None]:
    return [t or None for t in text.split(",")]


def typed(value: str | None, dtype: str):
    """(value, fits) of one field for a declared type."""
    if value is None or dtype == "STRING":
        return value, True
    if dtype == "BIGINT":
        ok = re.fullmatch(r"[+-]?[0-9]+", value) is not None and -2**63 <= int(value) < 2**63
        return (int(value) if ok else None), ok
    if dtype.startswith("DECIMAL"):
        p, s = map(int, re.findall(r"\d+", dtype))
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value):
            return None, False
        try:
            d = Decimal(value).quantize(Decimal(1).scaleb(-s))
        except InvalidOperation:
            return None, False
        ok = len(d.as_tuple().digits) <= p and abs(d) < Decimal(10) ** (p - s)
        return (d if ok else None), ok
    fmt = "%Y-%m-%d" if dtype == "DATE" else "%Y-%m-%d %H:%M:%S"
    pattern = r"\d{4}-\d{2}-\d{2}" if dtype == "DATE" else r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
    if not re.fullmatch(pattern, value):
        return None, False
    try:
        parsed = dt.datetime.strptime(value, fmt)
    except ValueError:
        return None, False
    return (parsed.date() if dtype == "DATE" else parsed), True


def ddl_types(ddl: str) -> list[str]:
    return [t for _, t in (c.strip().split(None, 1) for c in ddl.split(", "))]


def parse_file_line(file_name: str, line_no: int, line: str, kinds: dict):
    """None for a header, blank or unknown line; else (kind, values or None, text)."""
    parts = file_name.split("/")
    kind = (parts[0], parts[-1][:-4])
    text = line[:-1] if line.endswith("\r") else line
    if kind not in kinds or line_no == 1 or text == "":
        return None
    fields = split_quoted(text)
    types = kinds[kind]
    if len(fields) != len(types):
        return kind, None, text
    values = [typed(f, t) for f, t in zip(fields, types)]
    if not all(ok for _, ok in values):
        return kind, None, text
    return kind, tuple(v for v, _ in values), text
