"""A plain-Python statement of the CSV load rules, used as the tests' reference.

It is deliberately simple and slow: it walks each line character by
character and converts fields with Python's own parsers.
"""

from __future__ import annotations

import datetime
import re

WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_fields(line: str) -> list[str | None]:
    """Fields of one line; unquoted empty -> None, quoted empty -> ''."""
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(",", i)
            rest = line[i:] if j == -1 else line[i:j]
            i = n if j == -1 else j
            fields.append("".join(buf) + rest)
        else:
            j = line.find(",", i)
            value = line[i:] if j == -1 else line[i:j]
            i = n if j == -1 else j
            fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def convert(value: str | None, kind: str):
    """(ok, converted value) for one field; kind is s, l, d or t."""
    if value is None or value == "":
        return True, (value if kind == "s" else None)
    if kind == "s":
        return True, value
    if kind == "l":
        return (True, int(value)) if WHOLE.fullmatch(value) else (False, None)
    if kind == "d":
        return (True, float(value)) if DECIMAL.fullmatch(value) else (False, None)
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        if len(value) == (19 if " " in fmt else 10):
            try:
                return True, datetime.datetime.strptime(value, fmt)
            except ValueError:
                pass
    return False, None


KINDS = {
    "orders": "sssttttt",
    "order_items": "slsstdd",
    "customers": "sssss",
    "products": "ssddddddd",
    "payments": "slsld",
    "sellers": "ssss",
}


def load(lines: list[tuple[str, int, str]]):
    """(loaded rows per dataset, rejected (file, line_number, line)) of staged lines."""
    loaded: dict[str, list[tuple]] = {k: [] for k in KINDS}
    rejected = []
    for file_name, number, line in lines:
        if number == 1:
            continue
        kinds = KINDS[file_name.split("/", 1)[0]]
        fields = split_fields(line)
        ok = len(fields) == len(kinds)
        values = []
        if ok:
            for value, kind in zip(fields, kinds):
                good, converted = convert(value, kind)
                ok = ok and good
                values.append(converted)
        if ok:
            loaded[file_name.split("/", 1)[0]].append(tuple(values))
        else:
            rejected.append((file_name, number, line))
    return loaded, rejected
