"""Reports that join the finance datasets, against plain-Python statements of their rules."""

import math
from collections import defaultdict

import pytest

from ledgerlake.pensions.datasets import DATASETS
from ledgerlake.plans import reports

import rules_by_hand as ref

NAMES = ("finance_full", "finance_contributions", "finance_investments", "finance_allocations", "unfunded_liabilities")


@pytest.fixture(scope="module")
def current(sf001):
    listings = ref.table(sf001, "landing_files")
    tables = {}
    for name in NAMES:
        rows, _ = ref.silver(ref.table(sf001, DATASETS[name].bronze_table), ref.contract(sf001, name))
        tables[name] = ref.current(rows, listings, list(DATASETS[name].grain))
    return tables


def finite(rows, column):
    return [r[column] for r in rows if r.get(column) is not None and math.isfinite(r[column])]


def by_plan_year(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["equableid"], r["year"]].append(r)
    return groups


def test_plan_year_scorecard(spark, sf001, current):
    groups = {name: by_plan_year(rows) for name, rows in current.items()}
    got = {(r.equableid, r.year): r for r in reports.plan_year_scorecard(spark, sf001).collect()}
    assert set(got) == set().union(*groups.values())

    def ratio(rows, top, bottom):
        both = [r for r in rows if finite([r], top) and finite([r], bottom)]
        total = sum(r[bottom] for r in both)
        return sum(r[top] for r in both) / total if total else None

    mean = lambda values: sum(values) / len(values) if values else None
    for key, row in got.items():
        full, paid, returns, shares, change = (groups[name].get(key, []) for name in NAMES)
        expected = (ratio(full, "ava", "aal"), ratio(paid, "paidemployercontribution", "requiredemployercontribution"),
                    max(finite(full, "activemembertotal"), default=None), mean(finite(returns, "returns_10year")),
                    mean(finite(shares, "equityallocationactual")), sum(finite(change, "aggtotal")) if finite(change, "aggtotal") else None)
        assert tuple(row)[4:] == tuple(None if e is None else pytest.approx(e, rel=1e-9, abs=1e-6) for e in expected), key


def test_shared_measure_reconciliation(spark, sf001, current):
    kinds = {(k["dataset"], k["column_name"]) for k in ref.table(sf001, "column_kinds") if k["kind"] == "float"}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    panel = by_plan_year(current["finance_full"])
    for name in NAMES[1:]:
        other = by_plan_year(current[name])
        for measure in {c for d, c in kinds if d == name and c != "month" and ("finance_full", c) in kinds}:
            for key in panel.keys() | other.keys():
                a, b = set(finite(panel.get(key, []), measure)), set(finite(other.get(key, []), measure))
                if a or b:
                    expected[name, measure, key[1]][0 if a & b else 1 if a and b else 2 if a else 3] += 1
    got = {tuple(r)[:3]: list(r)[3:] for r in reports.shared_measure_reconciliation(spark, sf001).collect()}
    assert got == dict(expected) and len(got) > 0
