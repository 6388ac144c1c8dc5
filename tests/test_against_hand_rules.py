"""Spark jobs against the plain-Python rules of tests/rules_by_hand.py on whole delivered tables."""

import math
from collections import defaultdict

import pytest

from ledgerlake.pensions.datasets import DATASETS
from ledgerlake.plans import reports, silver as silver_jobs

import rules_by_hand as ref


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def rowset(rows, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in rows), key=repr)


def close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12), (x, y)
            else:
                assert u == v, (x, y)


def ref_silver(source_dir, name):
    ds = DATASETS[name]
    rows = ref.table(source_dir, ds.bronze_table)
    if ds.sheet:
        rows = [r for r in rows if r["sheet"] == ds.sheet]
    return ref.silver(rows, ref.contract(source_dir, name))


@pytest.mark.parametrize("where", ["sf01", "odd"])
@pytest.mark.parametrize("name", list(DATASETS))
def test_silver_matches_rules(spark, request, where, name):
    source = request.getfixturevalue(where)
    expected, types = ref_silver(source, name)
    df = silver_jobs.silver(spark, source, name)
    assert dict(df.dtypes) == types
    cols = df.columns
    close_rows(rowset(df.collect(), cols), rowset(expected, cols))


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_plan_funding_by_year(spark, request, where):
    source = request.getfixturevalue(where)
    finance, _ = ref_silver(source, "finance_full")
    contrib, _ = ref_silver(source, "finance_contributions")
    cur = ref.current(finance, ref.table(source, "landing_files"), ["equableid", "year", "month"])
    names = defaultdict(set)
    for r in contrib:
        names[r["equableid"]].add(r["plan_fullname"])
    groups = defaultdict(list)
    for r in cur:
        groups[(r["equableid"], r["year"])].append(r)
    expected = {}
    for (p, y), rs in groups.items():
        ok = [r for r in rs if ref.finite(r["ava"]) and ref.finite(r["aal"])]
        ava = sum(r["ava"] for r in ok) if ok else None
        aal = sum(r["aal"] for r in ok) if ok else None
        ratio = ava / aal if ok and aal != 0 else None
        expected[(p, y)] = (len(rs), ava, aal, ratio)
    got = {(r["equableid"], r["year"]): r for r in reports.plan_funding_by_year(spark, source).collect()}
    assert set(got) == set(expected)
    for k, (n, ava, aal, ratio) in expected.items():
        r = got[k]
        assert r["rows"] == n
        for a, b in ((r["ava"], ava), (r["aal"], aal), (r["funded_ratio"], ratio)):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)
        assert r["plan_fullname"] in names.get(k[0], {None})


def test_top_funded_and_membership(spark, sf01):
    finance, _ = ref_silver(sf01, "finance_full")
    cur = ref.current(finance, ref.table(sf01, "landing_files"), ["equableid", "year", "month"])
    best = {}
    active = {}
    for r in cur:
        if ref.finite(r["fundedratio_actuarial"]):
            k = (r["year"], r["equableid"])
            best[k] = max(best.get(k, -math.inf), r["fundedratio_actuarial"])
        if r["activemembertotal"] is not None:
            k = (r["equableid"], r["year"])
            active[k] = max(active.get(k, r["activemembertotal"]), r["activemembertotal"])
    by_year = defaultdict(list)
    for (y, p), v in best.items():
        by_year[y].append((-v, p))
    expected = sorted((y, i + 1, p, -v) for y, lst in by_year.items() for i, (v, p) in enumerate(sorted(lst)[:10]))
    got = sorted(tuple(r) for r in reports.top_funded_plans_by_year(spark, sf01).collect())
    assert got == expected

    exp_yoy = {}
    per_plan = defaultdict(list)
    for (p, y), a in active.items():
        per_plan[p].append((y, a))
    for p, lst in per_plan.items():
        lst.sort()
        for i, (y, a) in enumerate(lst):
            py, pa = lst[i - 1] if i else (None, None)
            ch = None if pa is None else a - pa
            exp_yoy[(p, y)] = (a, py, pa, ch, None if not pa else ch / pa)
    got_yoy = {(r[0], r[1]): tuple(r)[2:] for r in reports.membership_yoy_change(spark, sf01).collect()}
    assert got_yoy.keys() == exp_yoy.keys()
    for k in exp_yoy:
        assert got_yoy[k][:4] == exp_yoy[k][:4]
        assert (got_yoy[k][4] is None and exp_yoy[k][4] is None) or got_yoy[k][4] == pytest.approx(exp_yoy[k][4])


def test_gain_loss_by_source_year(spark, sf01):
    rows, _ = ref_silver(sf01, "unfunded_liabilities")
    cur = ref.current(rows, ref.table(sf01, "landing_files"), ["equableid", "year"])
    from ledgerlake.pensions.analytics import AGG_SOURCES
    exp = {}
    for src in AGG_SOURCES:
        acc = defaultdict(lambda: [None, set()])
        for r in cur:
            a = acc[r["year"]]
            if ref.finite(r[src]):
                a[0] = (a[0] or 0.0) + r[src]
                a[1].add(r["equableid"])
        for y, (t, ps) in acc.items():
            exp[(y, src)] = (t, len(ps))
    got = {(r["year"], r["source"]): (r["total"], r["plans"]) for r in reports.gain_loss_by_source_year(spark, sf01).collect()}
    assert got.keys() == exp.keys()
    for k, (t, n) in exp.items():
        assert got[k][1] == n
        assert (got[k][0] is None and t is None) or got[k][0] == pytest.approx(t, rel=1e-9)


def test_funded_ratio_yoy_change(spark, sf01):
    finance, _ = ref_silver(sf01, "finance_full")
    cur = ref.current(finance, ref.table(sf01, "landing_files"), ["equableid", "year", "month"])
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for r in cur:
        if ref.finite(r["ava"]) and ref.finite(r["aal"]):
            s = sums[(r["equableid"], r["year"])]
            s[0] += r["ava"]
            s[1] += r["aal"]
            s[2] += 1
    per_plan = defaultdict(list)
    for (p, y), (a, l, n) in sums.items():
        if n and l != 0:
            per_plan[p].append((y, a / l))
    expected = {}
    for p, lst in per_plan.items():
        lst.sort()
        for i, (y, ratio) in enumerate(lst):
            py, pr = lst[i - 1] if i else (None, None)
            expected[(p, y)] = (ratio, py, pr, None if pr is None else ratio - pr)
    got = {(r["equableid"], r["year"]): (r["funded_ratio"], r["prev_year"], r["prev_funded_ratio"], r["change"])
           for r in reports.funded_ratio_yoy_change(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert g[1] == e[1]
        for a, b in ((g[0], e[0]), (g[2], e[2]), (g[3], e[3])):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
