"""Registered cleaning views and reports against plain-Python statements of their rules (sf0.01)."""

import math
import re
from collections import defaultdict

import pytest

from ledgerlake.pensions.analytics import ASSET_CLASSES
from ledgerlake.pensions.datasets import DATASETS, FINANCE_FULL_SUMMARY
from ledgerlake.pensions.gold import FACTS
from ledgerlake.plans import cleaning, gold, quality, reports

import rules_by_hand as ref


@pytest.fixture(scope="module")
def finance(sf01):
    rows, types = ref.silver(ref.table(sf01, "finance_full_raw"), ref.contract(sf01, "finance_full"))
    return rows, types


@pytest.fixture(scope="module")
def current_finance(sf01, finance):
    return ref.current(finance[0], ref.table(sf01, "landing_files"), ["equableid", "year", "month"])


def approx_equal(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    return a == b


def assert_keyed(got_rows, expected, key):
    got = {tuple(r[k] for k in key): r for r in got_rows}
    assert set(got) == set(expected)
    for k, values in expected.items():
        for name, v in values.items():
            assert approx_equal(got[k][name], v), (k, name, got[k][name], v)


def multiset(rows, cols):
    def canon(v):
        return round(v, 9) if isinstance(v, float) and not math.isnan(v) and not math.isinf(v) else v
    return sorted((tuple(canon(r[c]) for c in cols) for r in rows), key=repr)


def test_text_views(spark, sf01):
    raw = ref.table(sf01, "finance_full_raw")
    cols = list(FINANCE_FULL_SUMMARY)
    read = [{c: (ref.csv_read(r[c]) if c != "file_id" else r[c]) for c in cols} for r in raw]
    assert multiset(cleaning.finance_csv_read(spark, sf01).collect(), cols) == multiset(read, cols)

    def sentinel(v):
        if v is None or not isinstance(v, str):
            return v
        s = v.strip()
        return None if s in ref.SENTINELS else s
    cleaned = [{c: sentinel(r[c]) for c in cols} for r in raw]
    assert multiset(cleaning.finance_missing_markers(spark, sf01).collect(), cols) == multiset(cleaned, cols)


def test_typed_views(spark, sf01):
    raw = ref.table(sf01, "finance_full_raw")
    kinds = ref.contract(sf01, "finance_full")
    cols = list(FINANCE_FULL_SUMMARY)
    nums = [{c: (ref.number(r[c]) if c in kinds["float"] else r[c]) for c in cols} for r in raw]
    assert multiset(cleaning.finance_numbers(spark, sf01).collect(), cols) == multiset(nums, cols)
    dates = [{c: (ref.timestamp(r[c]) if c in kinds["date"] else r[c]) for c in cols} for r in raw]
    assert multiset(cleaning.finance_dates(spark, sf01).collect(), cols) == multiset(dates, cols)
    ints = [{c: (ref.integer(r[c]) if c in kinds["int"] else r[c]) for c in cols} for r in raw]
    assert all(all(ref.fits(r[c]) is not False for r in raw) for c in kinds["int"])
    assert multiset(cleaning.finance_integers(spark, sf01).collect(), cols) == multiset(ints, cols)


def test_flag_view_and_tokens(spark, sf01):
    raw = ref.table(sf01, "benefit_general_raw")
    flags = ref.contract(sf01, "benefits_benefit_general")["boolean"]
    got = cleaning.benefit_flags(spark, sf01)
    cols = got.columns
    expected = [{c: (ref.flag(r[c]) if c in flags else r[c]) for c in cols} for r in raw]
    assert multiset(got.collect(), cols) == multiset(expected, cols)
    known = ref.TRUE | ref.FALSE | {"n/r", "-", "", "none", "nan", "null"}
    counts = defaultdict(int)
    for r in raw:
        for c in flags:
            if r[c] is not None and r[c].strip().lower() not in known:
                counts[(c, r[c].strip().lower())] += 1
    per_col = defaultdict(list)
    for (c, t), n in counts.items():
        per_col[c].append((t, n))
    expected_tokens = sorted((c, t, n) for c, lst in per_col.items() for t, n in sorted(lst)[:10])
    got_tokens = sorted(tuple(r) for r in cleaning.benefit_flag_tokens(spark, sf01).collect())
    assert got_tokens == expected_tokens


@pytest.mark.parametrize("fact", ["fact_funding_status", "fact_membership", "fact_contributions",
                                  "fact_investment_performance", "fact_unfunded_liabilities"])
def test_facts_are_projections(spark, sf01, fact):
    spec = FACTS[fact]
    ds = DATASETS[spec.dataset]
    rows, _ = ref.silver(ref.table(sf01, ds.bronze_table), ref.contract(sf01, spec.dataset))
    got = getattr(gold, fact)(spark, sf01)
    assert got.columns == list(spec.columns)
    assert multiset(got.collect(), spec.columns) == multiset(rows, spec.columns)


def test_funding_years_and_head(spark, sf01, finance):
    cols = list(FACTS["fact_funding_status"].columns)
    rows = finance[0]
    expected = [r for r in rows if r["year"] is not None and 2010 <= r["year"] <= 2019]
    assert multiset(gold.funding_status_for_years(spark, sf01).collect(), cols) == multiset(expected, cols)
    def key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in cols)

    head = sorted(rows, key=key)[:20]
    assert [tuple(r) for r in gold.head_rows_funding(spark, sf01).collect()] == [tuple(r[c] for c in cols) for r in head]


def test_latest_delivery(spark, sf01, current_finance):
    cols = list(FINANCE_FULL_SUMMARY)
    got = reports.latest_delivery_per_grain(spark, sf01).collect()
    assert len(got) == len(current_finance)
    assert multiset(got, cols) == multiset(current_finance, cols)


def test_finance_reports(spark, sf01, current_finance):
    groups = defaultdict(list)
    for r in current_finance:
        groups[r["year"]].append(r)
    exp_returns, exp_quant = {}, {}
    for y, rs in groups.items():
        ok = [r for r in rs if ref.finite(r["returns_10year"]) and ref.finite(r["arr"])]
        plans = {r["equableid"] for r in ok}
        below = {r["equableid"] for r in ok if r["returns_10year"] < r["arr"]}
        if plans:
            exp_returns[(y,)] = {"plans": len(plans), "plans_below": len(below), "share_below": len(below) / len(plans)}
        rates = sorted(r["discountrate"] for r in rs if ref.finite(r["discountrate"]))
        if rates:
            exp_quant[y] = rates
    assert_keyed(reports.returns_vs_assumed(spark, sf01).collect(), exp_returns, ["year"])
    for r in reports.discount_rate_quantiles_by_year(spark, sf01).collect():
        values = exp_quant[r["year"]]
        assert r["values"] == len(values)
        tolerance = max(1, math.ceil(0.01 * len(values)))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = q * (len(values) - 1)
            ranks = [i for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= tolerance + 1

    firm = defaultdict(set)
    year_plans = defaultdict(set)
    for r in current_finance:
        firm[(r["year"], r["actuarialfirm"])].add(r["equableid"])
        year_plans[r["year"]].add(r["equableid"])
    exp_firm = {k: {"plans": len(v), "share": len(v) / len(year_plans[k[0]])} for k, v in firm.items()}
    assert_keyed(reports.actuarial_firm_share(spark, sf01).collect(), exp_firm, ["year", "actuarialfirm"])


def test_rate_unit_check(spark, sf01, finance):
    per_plan = defaultdict(list)
    for r in finance[0]:
        per_plan[r["equableid"]].append(r)
    expected = {}
    for p, rs in per_plan.items():
        if any((ref.finite(r["arr"]) and r["arr"] > 1) or (ref.finite(r["discountrate"]) and r["discountrate"] > 1)
               for r in rs):
            finite_arr = [r["arr"] for r in rs if ref.finite(r["arr"])]
            expected[(p,)] = {"rows": len(rs), "max_arr": max(finite_arr) if finite_arr else None,
                              "percent_rows": sum(1 for r in rs if (r["arr"] is not None and r["arr"] > 1)
                                                  or (r["discountrate"] is not None and r["discountrate"] > 1))}
    assert_keyed(reports.rate_unit_check(spark, sf01).collect(), expected, ["equableid"])


def test_contributions_reports(spark, sf01):
    rows, _ = ref.silver(ref.table(sf01, "finance_contributions_raw"), ref.contract(sf01, "finance_contributions"))
    cur = ref.current(rows, ref.table(sf01, "landing_files"), ["equableid", "year", "month"])
    acc = defaultdict(list)
    for r in cur:
        acc[(r["equableid"], r["year"])].append(r)
    expected = {}
    for k, rs in acc.items():
        ok = [r for r in rs if ref.finite(r["requiredemployercontribution"]) and ref.finite(r["paidemployercontribution"])]
        req = sum(r["requiredemployercontribution"] for r in ok) if ok else None
        paid = sum(r["paidemployercontribution"] for r in ok) if ok else None
        expected[k] = {"rows": len(ok), "required": req, "paid": paid,
                       "shortfall": None if req is None else req - paid,
                       "paid_ratio": None if not req else paid / req}
    assert_keyed(reports.contribution_shortfall(spark, sf01).collect(), expected, ["equableid", "year"])

    states = defaultdict(set)
    for r in rows:
        s = r["stateabbrev"].strip().upper() if r["stateabbrev"] is not None else None
        if r["equableid"] is not None:
            states[s].add(r["equableid"])
    for r in reports.distinct_plans_by_state(spark, sf01).collect():
        exact = len(states[r["state"]])
        assert abs(r["plans"] - exact) <= max(1, 0.05 * exact)


def test_allocation_reports(spark, sf01):
    rows, _ = ref.silver(ref.table(sf01, "finance_allocations_raw"), ref.contract(sf01, "finance_allocations"))
    shares = [f"{a}allocationactual" for a in ASSET_CLASSES]
    exp_rows = []
    for r in rows:
        finite = [r[s] for s in shares if ref.finite(r[s])]
        total = sum(finite) if finite else None
        exp_rows.append({"equableid": r["equableid"], "year": r["year"], "month": r["month"], "file_id": r["file_id"],
                         "allocation_sum": total, "missing_shares": sum(r[s] is None for s in shares),
                         "assetallocationtotal": r["assetallocationtotal"],
                         "difference": None if total is None or r["assetallocationtotal"] is None
                         else r["assetallocationtotal"] - total})
    got = reports.allocation_total_check(spark, sf01)
    assert multiset(got.collect(), got.columns) == multiset(exp_rows, got.columns)

    cur = ref.current(rows, ref.table(sf01, "landing_files"), ["equableid", "year", "month"])
    acc = defaultdict(list)
    years = {r["year"] for r in cur}
    for r in cur:
        for a in ASSET_CLASSES:
            v = r[f"{a}allocationactual"]
            acc[(r["year"], a)]
            if ref.finite(v):
                acc[(r["year"], a)].append(v)
    expected = {(y, a): {"rows": len(acc[(y, a)]), "mean_share": (sum(acc[(y, a)]) / len(acc[(y, a)]) if acc[(y, a)] else None)}
                for y in years for a in ASSET_CLASSES}
    assert_keyed(reports.allocation_mix_by_year(spark, sf01).collect(), expected, ["year", "asset_class"])


def test_benefit_views_and_dimensions(spark, sf01):
    rows, _ = ref.silver(ref.table(sf01, "benefit_general_raw"), ref.contract(sf01, "benefits_benefit_general"))

    def band(v):
        return "Fast Vesting" if v is not None and v <= 5 else "Moderate Vesting" if v is not None and v <= 10 else "Slow Vesting"

    def score(r):
        fs = [r["fas_additive_multipliers"], r["risk_sharing_tools"], r["fas_compoundcola"]]
        return None if any(f is None for f in fs) else sum(fs)

    def top(r):
        vals = [r[f"fas_eecont{i}"] for i in range(1, 9) if r[f"fas_eecont{i}"] is not None]
        return max(vals) if vals else None

    assert multiset(gold.vesting_view(spark, sf01).collect(), ["equable_class_id", "fas_vest", "vesting_category"]) == \
        multiset([{"equable_class_id": r["equable_class_id"], "fas_vest": r["fas_vest"], "vesting_category": band(r["fas_vest"])} for r in rows],
                 ["equable_class_id", "fas_vest", "vesting_category"])
    assert multiset(gold.risk_score_view(spark, sf01).collect(), ["equable_class_id", "risk_score"]) == \
        multiset([{"equable_class_id": r["equable_class_id"], "risk_score": score(r)} for r in rows], ["equable_class_id", "risk_score"])
    assert multiset(gold.top_employee_rate_view(spark, sf01).collect(), ["equable_class_id", "max_employee_contribution_pct"]) == \
        multiset([{"equable_class_id": r["equable_class_id"], "max_employee_contribution_pct": top(r)} for r in rows],
                 ["equable_class_id", "max_employee_contribution_pct"])
    assert multiset(gold.legacy_plan_view(spark, sf01).collect(), ["equable_class_id", "legacy_plan"]) == \
        multiset([{"equable_class_id": r["equable_class_id"], "legacy_plan": None if r["legacy_plan"] is None else bool(r["legacy_plan"])} for r in rows],
                 ["equable_class_id", "legacy_plan"])
    tiers = gold.tier_rows(spark, sf01).collect()
    assert len(tiers) == 7 * len(rows)

    features = gold.dim_plan_features(spark, sf01).collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["equable_class_id"]].append(r)
    assert len(features) == len(by_id)
    for f in features:
        candidates = by_id[f["equable_class_id"]]
        match = [c for c in candidates if all(approx_equal(f[k], c[k]) for k in ("system_start", "fas_vest", "arr", "plan_type", "file_id"))]
        assert match
        c = match[0]
        assert f["vesting_category"] == band(c["fas_vest"]) and f["risk_score"] == score(c)
        assert approx_equal(f["max_employee_contribution_pct"], top(c))
        assert f["plan_type_normalized"] == (None if c["plan_type"] is None else c["plan_type"].lower())
    assert gold.dim_plan_multipliers(spark, sf01).count() == 7 * len(by_id)

    mix = defaultdict(lambda: [set(), 0])
    for r in rows:
        k = (None if r["plan_type"] is None else r["plan_type"].lower(), band(r["fas_vest"]))
        mix[k][1] += 1
        if r["equable_class_id"] is not None:
            mix[k][0].add(r["equable_class_id"])
    expected = {k: {"tiers": len(v[0]), "rows": v[1]} for k, v in mix.items()}
    assert_keyed(reports.vesting_mix_by_plan_type(spark, sf01).collect(), expected,
                 ["plan_type_normalized", "vesting_category"])


def test_profile_and_type_reports(spark, sf01):
    raw = ref.table(sf01, "finance_full_raw")
    cols = [c for c in raw[0] if c != "file_id"]
    read = [{c: ref.csv_read(r[c]) for c in cols} for r in raw]
    expected_types = {c: ref.infer([r[c] for r in read]) for c in cols}
    got_types = {r["column_name"]: r["inferred_type"] for r in quality.finance_column_types(spark, sf01).collect()}
    assert got_types == expected_types

    report = {(r["table_name"], r["column_name"]): r for r in quality.profile_bronze(spark, sf01).collect()}
    dups = len(raw) - len({tuple(r[c] for c in cols) for r in read})
    for c in cols:
        r = report[("finance_full_raw", c)]
        nulls = sum(1 for x in read if x[c] is None)
        assert (r["rows"], r["columns"], r["duplicate_rows"], r["inferred_type"]) == (len(raw), len(cols), dups, expected_types[c])
        assert r["null_pct"] == pytest.approx(100.0 * nulls / len(raw)) and r["is_empty"] == (nulls == len(raw))

    resolution = {(r["dataset"], r["column_name"]): r for r in cleaning.int_type_resolution(spark, sf01).collect()}
    for name, ds in DATASETS.items():
        table = ref.table(sf01, ds.bronze_table)
        if ds.sheet:
            table = [r for r in table if r["sheet"] == ds.sheet]
        for c in ref.contract(sf01, name).get("int", []):
            if table and c not in table[0]:
                continue
            parsed = [ref.number(r[c]) for r in table]
            r = resolution[(name, c)]
            assert r["resolved_type"] == ("bigint" if all(ref.fits(x[c]) is not False for x in table) else "double")
            assert r["null_values"] == sum(p is None for p in parsed)
            assert r["fractional_values"] == sum(1 for p in parsed if p is not None and (math.isinf(p) or p != math.floor(p)))


def test_date_spellings(spark, sf01):
    raw = ref.table(sf01, "finance_full_raw")
    counts = defaultdict(int)
    for r in raw:
        for c in ("actrptdate", "datefye", "returnasof"):
            v = r[c]
            s = v.strip() if v is not None else None
            if s is None or s in ref.SENTINELS:
                kind = "missing"
            elif ref.timestamp(s) is None:
                kind = "invalid"
            elif "/" in s:
                kind = "us_slash"
            elif len(s) > 10:
                kind = "iso_datetime"
            else:
                kind = "iso_date"
            counts[(c, kind)] += 1
    got = {(r["column_name"], r["format"]): r["values"] for r in cleaning.finance_date_spellings(spark, sf01).collect()}
    assert got == dict(counts)


@pytest.fixture(scope="module")
def sf1(data_root):
    import os
    return os.path.join(data_root, "sf0.1")


def test_restatement_changes(spark, sf1):
    rows, _ = ref.silver(ref.table(sf1, "finance_full_raw"), ref.contract(sf1, "finance_full"))
    modified = {r["file_id"]: r["modified_at"] for r in ref.table(sf1, "landing_files")}
    groups = defaultdict(lambda: [set(), set()])
    for r in rows:
        if r["equableid"] is None or r["year"] is None or r["month"] is None:
            continue
        g = groups[(r["equableid"], r["year"], r["month"])]
        g[0].add(r["file_id"])
        if r["ava"] is not None:
            g[1].add(r["ava"])
    expected = {}
    for k, (files, avas) in groups.items():
        if len(files) > 1:
            order = sorted(files, key=lambda f: (modified[f], f))
            expected[k] = {"files": len(files), "first_file_id": order[0], "last_file_id": order[-1],
                           "ava_values": len(avas), "ava_changed": len(avas) > 1}
    assert expected
    assert_keyed(reports.restatement_changes(spark, sf1).collect(), expected, ["equableid", "year", "month"])


def test_state_and_fund_reports(spark, sf01, current_finance):
    contrib, _ = ref.silver(ref.table(sf01, "finance_contributions_raw"), ref.contract(sf01, "finance_contributions"))
    state = {}
    for r in contrib:
        if r["equableid"] is not None and r["stateabbrev"] is not None:
            s = r["stateabbrev"].strip().upper()
            state[r["equableid"]] = min(state.get(r["equableid"], s), s)
    acc = defaultdict(lambda: [set(), None, None])
    for r in current_finance:
        a = acc[(state.get(r["equableid"]), r["year"])]
        a[0].add(r["equableid"])
        if ref.finite(r["ava"]) and ref.finite(r["aal"]):
            a[1] = (a[1] or 0.0) + r["ava"]
            a[2] = (a[2] or 0.0) + r["aal"]
    expected = {k: {"plans": len(p), "total_ava": ava, "total_aal": aal,
                    "funded_ratio": None if not aal else ava / aal} for k, (p, ava, aal) in acc.items()}
    assert_keyed(reports.funded_ratio_by_state_year(spark, sf01).collect(), expected, ["state", "year"])

    inv, _ = ref.silver(ref.table(sf01, "finance_investments_raw"), ref.contract(sf01, "finance_investments"))
    cur = ref.current(inv, ref.table(sf01, "landing_files"), ["equableid", "year", "month"])
    funds = defaultdict(list)
    for r in cur:
        funds[(r["investment_fund"], r["year"])].append(r)
    expected = {}
    for k, rs in funds.items():
        one = [r["returns_1year"] for r in rs if ref.finite(r["returns_1year"])]
        ten = [r["returns_10year"] for r in rs if ref.finite(r["returns_10year"])]
        expected[k] = {"rows": len(rs), "plans": len({r["equableid"] for r in rs}),
                       "mean_1year": sum(one) / len(one) if one else None,
                       "mean_10year": sum(ten) / len(ten) if ten else None}
    assert_keyed(reports.fund_return_summary(spark, sf01).collect(), expected, ["investment_fund", "year"])


def test_one_row_per_plan_is_an_input_row(spark, sf01):
    contrib, _ = ref.silver(ref.table(sf01, "finance_contributions_raw"), ref.contract(sf01, "finance_contributions"))
    got = gold.contributions_one_per_plan(spark, sf01)
    cols = got.columns
    inputs = defaultdict(set)
    for r in contrib:
        inputs[r["equableid"]].add(repr(tuple(r[c] for c in cols)))
    rows = got.collect()
    assert len(rows) == len(inputs)
    for r in rows:
        assert repr(tuple(r[c] for c in cols)) in inputs[r["equableid"]]
    names = gold.dim_contributions(spark, sf01).collect()
    assert len(names) == len(inputs)


def test_contract_conformance(spark, sf01):
    expected = {}
    for name, ds in DATASETS.items():
        rows = ref.table(sf01, ds.bronze_table)
        if ds.sheet:
            rows = [r for r in rows if r["sheet"] == ds.sheet]
        kinds = ref.contract(sf01, name)
        for kind, cols in kinds.items():
            for c in cols:
                if rows and c not in rows[0]:
                    continue
                nulls = missing = rejected = 0
                for r in rows:
                    read = ref.csv_read(r[c])
                    cleaned = None if read is None or read.strip() in ref.SENTINELS else read.strip()
                    nulls += read is None
                    missing += read is not None and cleaned is None
                    if cleaned is None:
                        continue
                    if kind in ("float", "int"):
                        bad = ref.number(cleaned) is None
                    elif kind == "boolean" and c in kinds.get("int", []):
                        bad = ref.number(cleaned) not in (0.0, 1.0)
                    elif kind == "boolean":
                        bad = ref.flag(cleaned) is None
                    else:
                        bad = ref.timestamp(cleaned) is None
                    rejected += bad
                expected[(name, c, kind)] = {"cells": len(rows), "nulls": nulls, "missing_tokens": missing,
                                             "rejected": rejected}
    assert_keyed(cleaning.contract_conformance_report(spark, sf01).collect(), expected,
                 ["dataset", "column_name", "kind"])
