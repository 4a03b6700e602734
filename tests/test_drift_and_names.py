"""Schema drift of documents and similar names, against brute-force versions."""

from __future__ import annotations

import json
import os
from itertools import combinations

import pytest

from clickledger.plans import drift


def alike(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_pairs(rows: dict[str, int]) -> set[tuple]:
    rank = {n: (rows[n], [-ord(c) for c in n] + [1]) for n in rows}
    pairs = [sorted(p, key=rank.get) for p in combinations(rows, 2) if alike(*p)]
    return {(a, b, rows[a], rows[b]) for a, b in pairs}


def test_each_change_counts_once_per_document(spark):
    expected = {"id": drift.NUMBER, "who": {"name": drift.TEXT}, "days": [{"t": drift.NUMBER}]}
    # Made-up documents, each with one kind of drift or none.
    texts = [
        {"id": 1, "who": {"name": "a"}, "days": []},
        {"id": "2", "who": {"name": "a", "age": 3}, "days": [{"t": 1.5, "u": {"v": 1}}, {"t": 2, "u": None}, {"u": 1}]},
        {"id": None, "who": "a", "days": [{"t": "x"}, {"t": True}]},
        {"who": {}, "days": [1, {"t": "x"}], "new": None},
        {"id": 5, "who": {"name": "a"}, "days": {"t": 1}, "NEW": [1]},
    ]
    rows = spark.createDataFrame([(10 - k, json.dumps(t)) for k, t in enumerate(texts)], "at int, text string")
    found = {(r.field, r.change): (r.documents, r["first"].at) for r in drift.schema_drift(rows, expected, "text", ["at"]).collect()}
    assert found == {
        ("id", "retyped"): (1, 9), ("who.age", "added"): (1, 9), ("days.u", "added"): (1, 9), ("days.t", "missing"): (1, 9),
        ("id", "missing"): (2, 7), ("who", "retyped"): (1, 8), ("days.t", "retyped"): (1, 8),
        ("who.name", "missing"): (1, 7), ("days", "retyped"): (2, 6), ("NEW", "added"): (1, 6),
    }
