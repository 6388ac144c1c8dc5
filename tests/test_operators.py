"""DataFrame operators on small hand-built tables, including odd rows (nulls, copies, repeated keys)."""

import datetime as dt

from ledgerlake.operators.contract import Contract, apply_contract, csv_scan, int_resolution_report, resolve
from ledgerlake.operators.current import current_rows
from ledgerlake.operators.dedupe import dedupe_by_key, head_rows
from ledgerlake.operators.diagnostics import conformance_counts, grain_violations, unexpected_flag_tokens
from ledgerlake.operators.profiling import (
    duplicate_row_count, profile_empty_columns, profile_null_pct, profile_table, profile_types,
)
from ledgerlake.operators.reshape import unpivot_pairs


def test_contract_kinds_order_and_passthrough(spark):
    contract = Contract("t", {"float": ("f",), "int": ("i", "m", "absent"), "boolean": ("b", "m"), "date": ("d",)})
    rows = [("1.5", "5", "1", "yes", "2022-06-30", "7", "x", 1),
            ("N/R", "6.0", "0", " NO ", "6/30/2022", "8", "y", 2),
            ("$5", "x", "Yes", "maybe", "2022-02-30", "9", None, 3),
            (None, None, "2", None, None, "10", "z", 4)]
    df = spark.createDataFrame(rows, "f string, i string, m string, b string, d string, k string, s string, file_id bigint")
    out = apply_contract(csv_scan(df), contract)
    assert out.columns == df.columns
    types = dict(out.dtypes)
    assert types == {"f": "double", "i": "bigint", "m": "bigint", "b": "bigint", "d": "timestamp_ntz",
                     "k": "bigint", "s": "string", "file_id": "bigint"}
    got = [tuple(r) for r in out.orderBy("file_id").collect()]
    assert got == [
        (1.5, 5, 1, 1, dt.datetime(2022, 6, 30), 7, "x", 1),
        (None, 6, 0, 0, dt.datetime(2022, 6, 30), 8, "y", 2),
        (None, None, None, None, None, 9, None, 3),
        (None, None, None, None, None, 10, "z", 4),
    ]


def test_wide_tables_need_no_more_expressions_than_narrow_ones(spark, capsys):
    def expressions(width: int) -> int:
        columns = {kind: tuple(f"{kind}{k}" for k in range(width)) for kind in ("float", "int", "date")}
        names = [c for cols in columns.values() for c in cols]
        table = spark.createDataFrame([("1",) * len(names)], ", ".join(f"{c} string" for c in names))
        apply_contract(table, Contract("t", columns)).explain("extended")
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        return plan.count("regexp_extract") + plan.count("RLIKE")

    assert expressions(12) == expressions(2) > 0


def test_columns_of_one_type_read_as_single_values_do(spark):
    texts = ["1", " 2 ", "3\n", "\u20284\u2028", "5.0", "1e3", "+7", "-0", "6\r\n", "x", "1,000", "", None, "1 2", "9223372036854775808"]
    whole = [1, 2, 3, 4, 5, 1000, 7, 0, 6, None, None, None, None, None]
    rows = [(k, t, t, t if k < len(whole) else None) for k, t in enumerate(texts)]
    out = apply_contract(spark.createDataFrame(rows, "k int, f string, g string, i string"), Contract("t", {"float": ("f", "g"), "int": ("i",)}))
    assert out.dtypes[1:] == [("f", "double"), ("g", "double"), ("i", "bigint")]
    found = out.orderBy("k").collect()
    assert [r.i for r in found] == whole + [None]
    assert [r.f for r in found] == [r.g for r in found] == whole + [2.0 ** 63]


def test_int_column_with_fraction_stays_double(spark):
    df = spark.createDataFrame([("5",), ("6.5",), (None,)], "i string")
    contract = Contract("t", {"int": ("i",)})
    res = resolve(df, contract)
    assert res.int_types == {"i": "double"}
    assert [r[0] for r in apply_contract(df, contract, res).collect()] == [5.0, 6.5, None]
    report = int_resolution_report(df, contract).collect()[0]
    assert (report["resolved_type"], report["fractional_values"], report["null_values"]) == ("double", 1, 1)


def test_all_null_int_column_is_bigint(spark):
    df = spark.createDataFrame([(None,), ("N/R",)], "i string")
    out = apply_contract(df, Contract("t", {"int": ("i",)}))
    assert out.dtypes == [("i", "bigint")]


def test_unlisted_inference(spark):
    df = spark.createDataFrame([("1", "1.5", "True", "1", "a"), ("2", None, "false", None, "b")],
                               "a string, b string, c string, d string, e string")
    out = apply_contract(df, Contract("t"))
    assert out.dtypes == [("a", "bigint"), ("b", "double"), ("c", "boolean"), ("d", "double"), ("e", "string")]


def test_profile_null_and_duplicates(spark):
    df = spark.createDataFrame([("a", None)] * 3 + [("b", "x")], "p string, q string")
    assert [tuple(r) for r in profile_null_pct(df).collect()] == [("q", 75.0)]
    assert duplicate_row_count(df).collect()[0][0] == 2
    empty = spark.createDataFrame([], "p string, q string")
    assert profile_null_pct(empty).count() == 0
    assert sorted(r["column_name"] for r in profile_empty_columns(empty, "t").collect()) == ["p", "q"]
    report = {r["column_name"]: r for r in profile_table(df, "t").collect()}
    assert report["q"]["null_pct"] == 75.0 and report["q"]["duplicate_rows"] == 2 and not report["q"]["is_empty"]


def test_profile_types(spark):
    df = spark.createDataFrame([("1", "1", "2019.0", "True", None, "x"), ("-2", None, "3", "FALSE", None, "1")],
                               "a string, b string, c string, d string, e string, f string")
    got = {r["column_name"]: r["inferred_type"] for r in profile_types(df).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "double", "d": "boolean", "e": "double", "f": "string"}


def test_dedupe_keeps_one_whole_row_per_key_nulls_grouped(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 3.0), (None, "c", 1.0), (None, "d", None)],
                               "k bigint, s string, v double")
    out = [tuple(r) for r in dedupe_by_key(df, ["k"]).orderBy("k").collect()]
    assert out == [(None, "c", 1.0), (1, "a", 3.0)]


def test_grain_violations_null_is_a_group(spark):
    df = spark.createDataFrame([(1, 2020, 6.0), (1, 2020, 6.0), (None, 2020, None), (None, 2020, None), (2, 2020, 6.0)],
                               "equableid bigint, year bigint, month double")
    out = sorted((tuple(r) for r in grain_violations(df, ["equableid", "year", "month"]).collect()), key=str)
    assert out == [(1, 2020, 6.0, 2), (None, 2020, None, 2)]


def test_flag_tokens_top_ten_in_code_point_order(spark):
    tokens = [f"t{i:02d}" for i in range(12)] + ["Maybe", " maybe ", "yes", None, "nan"]
    df = spark.createDataFrame([(t,) for t in tokens], "f string")
    out = [(r["token"], r["occurrences"]) for r in unexpected_flag_tokens(df, ["f"]).orderBy("token").collect()]
    assert out == [("maybe", 2)] + [(f"t{i:02d}", 1) for i in range(9)]


def test_current_rows_latest_delivery_and_copies(spark):
    # Made-up deliveries and panel lines: a restatement, exact copies, a modification-time tie, null keys.
    listings = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2026, 1, 1)), (3, dt.datetime(2026, 1, 1))],
        "file_id bigint, modified_at timestamp")
    rows = [
        (7, 2020, 6.0, 100.0, 1), (7, 2020, 6.0, 110.0, 2), (7, 2020, 6.0, 110.0, 2), (7, 2020, 6.0, 111.0, 2),
        (8, 2020, 6.0, 5.0, 2), (8, 2020, 6.0, 6.0, 3),  # tie on modified_at: larger file_id wins
        (9, 2021, 6.0, 1.0, 1), (None, 2021, 6.0, 1.0, 3), (9, 2021, None, 2.0, 3),
    ]
    df = spark.createDataFrame(rows, "equableid bigint, year bigint, month double, ava double, file_id bigint")
    out = sorted(tuple(r) for r in current_rows(df, listings, ["equableid", "year", "month"]).collect())
    assert out == [(7, 2020, 6.0, 110.0, 2), (7, 2020, 6.0, 111.0, 2), (8, 2020, 6.0, 6.0, 3), (9, 2021, 6.0, 1.0, 1)]
    again = current_rows(current_rows(df, listings, ["equableid", "year", "month"]), listings,
                         ["equableid", "year", "month"])
    assert sorted(tuple(r) for r in again.collect()) == out


def test_unpivot_keeps_empty_tiers_and_widens(spark):
    df = spark.createDataFrame([(1, 0.02, 10, None, None)], "k bigint, m1 double, y1 bigint, m2 double, y2 double")
    out = [tuple(r) for r in unpivot_pairs(df, ["k"], [("m1", "y1"), ("m2", "y2"), ("m3", "y3")], "tier_number",
                                           ("multiplier", "yos")).collect()]
    assert out == [(1, 1, 0.02, 10.0), (1, 2, None, None), (1, 3, None, None)]


def test_head_rows_sorted_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "c"), (1, "a")], "k bigint, s string")
    assert [tuple(r) for r in head_rows(df, 3, ["k"]).collect()] == [(None, "z"), (1, "a"), (1, "c")]


def test_conformance_counts(spark):
    df = spark.createDataFrame([("1",), (" N/R ",), ("NA",), ("Yes",), ("2",), (None,)], "m string")
    contract = Contract("t", {"int": ("m",), "boolean": ("m",)})
    got = {(r["kind"]): (r["cells"], r["nulls"], r["missing_tokens"], r["rejected"])
           for r in conformance_counts([(df, contract)]).collect()}
    assert got == {"int": (6, 2, 1, 1), "boolean": (6, 2, 1, 2)}
