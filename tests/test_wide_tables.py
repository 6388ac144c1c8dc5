"""Wide tables: keys are read without typing the rest, and whole rows are compared by hashes. All rows are made up."""

from pyspark.sql import functions as F

from ledgerlake.functions.text import csv_missing_to_null
from ledgerlake.operators.contract import Contract, resolve
from ledgerlake.operators.current import current_rows
from ledgerlake.operators.diagnostics import conformance_counts
from ledgerlake.operators.profiling import column_stats, duplicate_row_count
from ledgerlake.pensions.analytics import shared_measure_reconciliation
from ledgerlake.plans.silver import build_silver


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_keys_are_read_without_typing_other_columns(spark):
    rows = spark.createDataFrame([("7", "2020", "6", "0.5", "1"), ("7", "2021", " 6.0", "x", "1")],
                                 "equableid string, year string, month string, arr string, file_id string")
    contract = Contract("finance_full", {"int": ("year",), "float": ("month", "arr")})
    table = build_silver(rows, contract).table
    keys = table.select("equableid", "year", "month")
    assert "arr" not in plan(keys).split("LogicalRDD")[0]
    assert sorted(map(tuple, keys.collect())) == [(7, 2020, 6.0), (7, 2021, 6.0)]
    assert [r["arr"] for r in table.orderBy("year").collect()] == [0.5, None]


def test_copies_are_judged_on_whole_rows_though_few_columns_are_returned(spark):
    rows = spark.createDataFrame(
        [(1, 5.0, None, 2.0, 1), (1, 5.0, None, 2.0, 1), (1, 5.0, 2.0, None, 1), (1, 9.0, 1.0, 1.0, 0), (None, 5.0, 1.0, 1.0, 1)],
        "plan int, value double, other double, third double, file_id int")
    files = spark.sql("select id as file_id, timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(id) as modified_at from range(2)")
    found = current_rows(rows, files, ["plan"], ["value"])
    assert sorted(map(tuple, found.collect())) == [(1, 5.0, 1)] * 2
    assert found.columns == ["plan", "value", "file_id"]
    assert current_rows(rows, files, ["plan"], ["value"], copies=True).count() == 3


def test_profile_of_cells_as_read(spark):
    rows = spark.createDataFrame([("1", "NA"), ("1", None), ("NA", "1"), (None, "1"), ("2", "1")], "a string, b string")
    duplicates = duplicate_row_count(rows, csv_missing_to_null)
    assert duplicates.first()[0] == 2
    assert "groupBy" not in plan(duplicates) and "Aggregate [hash 1" in plan(duplicates)
    found = {r["column_name"]: (r["rows"], r["nulls"], r["inferred_type"]) for r in column_stats(rows, "t", csv_missing_to_null).collect()}
    assert found == {"a": (5, 2, "double"), "b": (5, 2, "double")}


def test_panel_is_read_once_for_all_other_datasets(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(x):
        reads.add(1)
        return x

    panel = spark.createDataFrame([(1, 2020, 1.0, 2.0)], "equableid int, year int, ava double, arr double").withColumn(
        "ava", F.udf(counted, "double")("ava"))
    one = spark.createDataFrame([(1, 2020, 1.0)], "equableid int, year int, ava double")
    two = spark.createDataFrame([(1, 2020, 5.0, 3.0), (2, 2020, 5.0, None)], "equableid int, year int, arr double, ava double")
    found = shared_measure_reconciliation(panel, {"one": one, "two": two}, {"one": ["ava"], "two": ["ava", "arr"]})
    assert sorted(map(tuple, found.collect())) == [
        ("one", "ava", 2020, 1, 0, 0, 0), ("two", "arr", 2020, 0, 1, 0, 1), ("two", "ava", 2020, 0, 1, 0, 0)]
    assert reads.value == 1


def test_column_statistics_settle_types_without_another_read(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(x):
        reads.add(1)
        return x

    lines = [("1", "2", "1.5", "7", None, "x", "True", "maybe"), (None, " 6.0", "3", "9223372036854775808", None, "1", None, "yes"),
             ("NA", "some", "1e3", "2", "NA", None, "false", None), ("1", "2", "1.5", "7", None, "x", "True", "maybe")]
    rows = spark.createDataFrame(lines, "whole string, spaced string, part string, wide string, empty string, words string, truth string, flag string")
    rows = rows.withColumns({c: F.udf(counted)(c) for c in rows.columns})
    contract = Contract("d", {"float": ("part",), "int": ("whole", "spaced", "part", "wide", "flag"), "boolean": ("flag",)})
    for table in (rows, rows.where("false")):
        read = table.select(*[csv_missing_to_null(c).alias(c) for c in table.columns])
        found = column_stats(table, "t", csv_missing_to_null, contract.of_kind("int")).collect()
        expected, before = resolve(read, contract, 10), reads.value
        assert resolve(read.drop("part"), contract, 10, {r["column_name"]: r for r in found}).inferred == expected.inferred
        assert reads.value == before > 0
        assert resolve(read, contract, 10, {r["column_name"]: r for r in found}) == expected
    expected = resolve(rows, contract)
    assert expected.int_types == {"whole": "bigint", "spaced": "bigint", "part": "double", "wide": "double", "flag": "bigint"}


def test_each_cell_is_read_and_cleaned_once_for_its_conformance(spark):
    cells = ["1.5", " 7 ", "7\n", "NA", "", None, "-", " n/r", "$5", "inf", "Yes", "0", "2", "3/4/2020", "2020-02-30"]
    rows = spark.createDataFrame([(c,) * 5 for c in cells], "x string, n string, b string, both string, t string")
    contract = Contract("d", {"float": ("x",), "int": ("n", "both"), "boolean": ("b", "both"), "date": ("t", "absent")})
    found = conformance_counts([(rows, contract), (rows.where("false").select("n"), Contract("empty", {"int": ("n",)}))])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        ("d", "x", "float"): (15, 3, 2, 4), ("d", "n", "int"): (15, 3, 2, 4), ("d", "both", "int"): (15, 3, 2, 4),
        ("d", "b", "boolean"): (15, 3, 2, 8), ("d", "both", "boolean"): (15, 3, 2, 9), ("d", "t", "date"): (15, 3, 2, 9),
        ("empty", "n", "int"): (0, 0, 0, 0)}
    # The plan holds the missing tokens of CSV files once for each table, not for each count and coercion.
    assert plan(found).count("#N/A N/A") == 2
