"""Versions of restated lines, rates in one unit, and cells to correct, against plain rules on small tables made up for the tests."""

import random
from datetime import datetime, timedelta

from ledgerlake.operators.versions import line_versions, valid_at
from ledgerlake.pensions.analytics import RATES, in_fractions
from ledgerlake.plans.workbook_files import cells_to_correct


def test_lines_of_any_date_are_those_of_the_latest_file(spark):
    day, pick = lambda n: datetime(2026, 1, 1) + timedelta(days=n), random.Random(1)
    dates = {1: None, 2: None, 3: day(3), 4: day(5), 5: day(5), 6: day(9)}
    lines = [(pick.randrange(3), file, pick.choice([None, 1.0, 2.0])) for file in dates for _ in range(4)]
    lines += [(7, 3, 1.0), (7, 4, 1.0), (7, 6, 1.0), (None, 6, 1.0), (8, 1, None), (8, 6, 0.0)]
    listed = [(f, d) for f, d in dates.items() if d] * 2
    table = spark.createDataFrame(lines, "plan long, file_id long, value double")
    history = line_versions(table, spark.createDataFrame(listed, "file_id long, modified_at timestamp"), ["plan"]).cache()
    for moment in map(day, range(0, 11)):
        expected = set()
        for plan in {p for p, _, _ in lines} - {None}:
            files = [(dates[f] or day(-1), f) for p, f, _ in lines if p == plan and (dates[f] or day(-1)) <= moment]
            expected |= {(p, v) for p, f, v in lines if files and p == plan and f == max(files)[1]}
        found = [(r.plan, r.value) for r in valid_at(history, moment).collect()]
        assert len(found) == len(expected) and set(found) == expected, moment
    # Unchanged lines start no version.
    assert [(r.file_id, r.valid_from, r.valid_to) for r in history.where("plan = 7").collect()] == [(3, day(3), None)]


def test_whole_lines_are_compared_once(spark, capsys):
    table = spark.createDataFrame([(1, 1, 2.0)], "plan long, file_id long, amount double")
    line_versions(table, spark.createDataFrame([], "file_id long, modified_at timestamp"), ["plan"]).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert len([line for line in plan.splitlines() if "Aggregate [" in line and "amount#" in line]) == 1


def test_rates_in_fractions(spark):
    inf = float("inf")
    lines = [(1, 7.0, None, 80.0, 5.0), (1, None, 6.5, None, 5.0), (1, 0.07, 0.07, 1.2, 5.0), (1, None, inf, 90.0, 5.0),
             (2, 7.0, None, 70.0, 5.0), (2, 0.07, None, 0.7, 5.0), (2, None, None, 0.8, 5.0), (3, None, None, 50.0, 5.0)]
    found = in_fractions(spark.createDataFrame(lines, "equableid long, arr double, discountrate double, fundedratio_gasb double, ava double"))
    assert sorted((r.equableid, r.in_percent, r.fundedratio_gasb or 0.0, r.ava) for r in found.collect()) == [
        (1, False, 1.2, 5.0), (1, True, 0.0, 5.0), (1, True, 0.8, 5.0), (1, True, 0.9, 5.0),
        (2, False, 0.7, 5.0), (2, False, 0.8, 5.0), (2, True, 0.7, 5.0), (3, False, 50.0, 5.0)]


def test_all_rates_are_columns_of_the_panel(spark, sf001):
    assert set(RATES) <= set(spark.read.parquet(f"{sf001}/finance_full_raw.parquet").columns)


def test_cells_to_correct(spark):
    kinds = [("d", "n", "int"), ("d", "n", "int"), ("d", "x", "float"), ("d", "b", "int"), ("d", "b", "boolean"), ("d", "t", "date"), ("e", "x", "int")]
    places = [(1, "s", "n", 1), (1, "s", "x", 26), (1, "s", "b", 28), (1, "s", "t", 703), (1, "s", "free", 4)]
    cells = [("n", 2, "1.5"), ("n", 3, "n/a"), ("n", 4, "12"), ("n", 5, "inf"), ("n", 6, "many"), ("x", 2, "$5"), ("x", 3, "1.5"), ("b", 2, "yes"),
             ("b", 3, "1"), ("b", 4, "2"), ("t", 2, "2020-02-30"), ("t", 3, "2/3/2020"), ("free", 2, "words")]
    found = cells_to_correct(
        spark.createDataFrame([(1, "s", "d", n, c, v) for c, n, v in cells],
                              "file_id long, sheet string, dataset string, row_number long, column_name string, value string"),
        spark.createDataFrame(places, "file_id long, sheet string, column_name string, place long"),
        spark.createDataFrame(kinds, "dataset string, column_name string, kind string"))
    assert sorted((r.cell, r.kind, r.problem) for r in found.collect()) == [
        ("A2", "int", "not whole"), ("A5", "int", "not whole"), ("A6", "int", "rejected"), ("AAA2", "date", "rejected"),
        ("AB2", "boolean", "rejected"), ("AB2", "int", "rejected"), ("AB4", "boolean", "rejected"), ("Z2", "float", "rejected")]
