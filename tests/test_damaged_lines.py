from __future__ import annotations

import csv
import json
import math
from collections import Counter

import pytest

from shoplake.datasets import TRANSACTIONS, USERS
from shoplake.plans.damaged_lines import damaged_lines, quarantine
from shoplake.sources import tables

LINES = "source_file string, line_no int, line string"


def fits(value: str, kind: str) -> bool:
    try:
        return -2**31 <= int(value) < 2**31 if kind == "int" else math.isfinite(float(value))
    except ValueError:
        return False


def slow(rows):
    """Damage found by Python's own CSV and JSON readers."""
    headers, found = {}, Counter()
    for file, number, line in sorted(rows):
        text = line.removesuffix("\r")
        if not text.strip():
            continue
        if file.endswith(".json"):
            try:
                sound = isinstance(json.loads(text), dict)
            except ValueError:
                sound = False
            if not sound:
                found[file, number, "json", line] += 1
            continue
        if number == 1:
            headers[file] = text
        separator = "\t" if "\t" in headers[file] else ","
        read = lambda t: next(csv.reader([t], delimiter=separator, escapechar="\\", doublequote=False))
        if number == 1:
            continue
        fields = read(text)
        if len(fields) != len(read(headers[file])):
            found[file, number, "fields", line] += 1
        dataset = USERS if file.startswith("raw/users/") else TRANSACTIONS
        for column, value in zip(dataset.schema.fields, fields[separator == "\t":]):
            kind = column.dataType.simpleString()
            if kind != "string" and value and not fits(value, kind):
                found[file, number, column.name, line] += 1
    return found


def test_damage_made_up_for_the_test(spark):
    users, sales, clicks = "raw/users/2026-03-01/a.csv", "raw/transactions/2026-03-02/b.tsv", "raw/clickstream/date=2026-03-03/c.json"
    tab = "\t".join(["", *TRANSACTIONS.columns])
    rows = [(users, 1, "﻿user_id,signup_date,country,age,signup_channel\r"), (users, 2, 'U1,2025-01-01,"Korea, Republic of",30,"say \\"hi\\", all"\r'),
            (users, 3, "U1,2025-01-01,US,30,ads,extra"), (users, 4, 'U1,2025-01-01,US,"thirty",ads'), (users, 5, "U1,x,US,-5,ads"),
            (users, 6, "U1,2025-01-01,US"), (users, 7, "  "), (users, 8, 'U1,,"",3.5,'), (users, 9, "U1,,,99999999999,"), (users, 10, 'U1,,"US","18",""'),
            (sales, 1, tab), (sales, 2, "0\tT1\tU1\tI1\tb\t1.5\t1\t1.5\tUSD\tcard\tx"), (sales, 3, "1    T1\tU1\tI1\tb\t1.5\t1\t1.5\tUSD\tcard\tx"),
            (sales, 4, "2\tT1\tU1\tI1\tb\tnan\t1.0\tinf\tUSD\tcard\tx"), (sales, 5, "3\tT1\tU1\tI1\tb\t1e2\t\t.5\tUSD\tcard\tx"),
            (clicks, 1, '{"event_id": "a}{b", "more": {"x": [1]}}\r'), (clicks, 2, '{"a": 1}{"a": 2}'), (clicks, 3, '{"a": "cut'), (clicks, 4, ""),
            (clicks, 5, "[1]"), (clicks, 6, '{"a": 1},{"a": 2}'), (clicks, 7, '{"a": 1} x'), (clicks, 8, "{}")]
    found = Counter(map(tuple, damaged_lines(spark.createDataFrame(rows, LINES)).collect()))
    assert found == slow(rows)
    assert {(r[1], r[2]) for r in found if r[0] == sales} == {(3, "fields"), (3, "quantity"), (4, "price"), (4, "quantity"), (4, "total"), (3, "total")}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_landed_lines(spark, folder, request, tmp_path):
    where = request.getfixturevalue(folder)
    lines = tables.landing_lines(spark, where).unionByName(tables.user_file_lines(spark, where))
    want = slow([tuple(r) for r in lines.select("source_file", "line_no", "line").collect()])
    target = str(tmp_path / "quarantine")
    for _ in range(2):  # repeating a run changes nothing
        found = Counter(tuple(r) for r in quarantine(lines, target).select("source_file", "line_no", "problem", "line").collect())
        assert found == want
