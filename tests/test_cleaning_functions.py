"""Column-level cleaning: missing tokens, numbers, integers, flags, dates, headers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlake.functions.dates import coerce_timestamp, date_spelling, truncate_to_millis
from ledgerlake.functions.flags import coerce_flag, is_unknown_flag
from ledgerlake.functions.numbers import fits_bigint, parse_integer, parse_number
from ledgerlake.functions.text import csv_missing_to_null, normalize_header, normalize_header_name, null_sentinels


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_csv_tokens_exact_and_case_sensitive(spark):
    vals = ["", "#N/A", "NA", "NULL", "null", "NaN", "n/a", "<NA>", " N/R ", "N/R", "na", " NA", "x"]
    out = one_col(spark, vals, csv_missing_to_null)
    assert out == [None] * 8 + [" N/R ", "N/R", "na", " NA", "x"]


def test_null_sentinels_strip_then_match(spark):
    vals = [" N/R ", "-", "None", "N/r", " n/r\t", " a b ", None, "NA", "NULL", "nan", "NaN"]
    out = one_col(spark, vals, null_sentinels)
    assert out == [None, None, None, "N/r", None, "a b", None, "NA", "NULL", None, "NaN"]


def test_parse_number(spark):
    vals = [" 1.5 ", "1e3", ".5", "-2", "inf", "-Infinity", "5.", "+7", "1E-2",
            "N/R", "1,000", "5%", "$5", "1d", "NaN", "0x1p3", "(123)", "12 (est.)", None, "\t3 "]
    out = one_col(spark, vals, parse_number)
    assert out[:9] == [1.5, 1000.0, 0.5, -2.0, math.inf, -math.inf, 5.0, 7.0, 0.01]
    assert out[9:19] == [None] * 10
    assert out[19] == 3.0


def test_integer_fit_and_value(spark):
    vals = ["5", "6.0", "1.242e+04", "6.5", "inf", "9223372036854775807", "9223372036854775808", "x", None]
    fits = one_col(spark, vals, fits_bigint)
    assert fits == [True, True, True, False, False, True, False, None, None]
    ints = one_col(spark, vals[:3] + [vals[5]], parse_integer)
    assert ints == [5, 6, 12420, 9223372036854775807]


def test_flags(spark):
    vals = [" YES ", "1.0", "n", "0.0", "N/R", "Maybe", "2", "t", "TRUE", "false", "Sí", "", None, "none"]
    assert one_col(spark, vals, coerce_flag) == [1, 1, 0, 0, None, None, None, None, 1, 0, None, None, None, None]
    unknown = one_col(spark, vals, is_unknown_flag)
    assert unknown == [False, False, False, False, False, True, True, True, False, False, True, False, False, False]


def test_timestamps(spark):
    vals = ["2022-06-30", "2022-02-30", "9999-12-31", "6/30/2022", " 2019-06-30T12:30:15.123456 ",
            "2019-06-30 00:00:00", "FY2019", "30.06.2019", "43646", "1677-12-31", "1678-01-01", "2019-06-30 24:00:00",
            "2/29/2020", "2/29/2019", None, "2019-06-30T12:30:15.5"]
    out = one_col(spark, vals, coerce_timestamp)
    assert out == [
        dt.datetime(2022, 6, 30), None, None, dt.datetime(2022, 6, 30), dt.datetime(2019, 6, 30, 12, 30, 15, 123456),
        dt.datetime(2019, 6, 30), None, None, None, None, dt.datetime(1678, 1, 1), None,
        dt.datetime(2020, 2, 29), None, None, dt.datetime(2019, 6, 30, 12, 30, 15, 500000),
    ]


def test_date_spelling(spark):
    vals = ["2022-06-30", "2022-06-30 00:00:00", "6/30/2022", "2022-02-30", None, "TBD"]
    assert one_col(spark, vals, date_spelling) == ["iso_date", "iso_datetime", "us_slash", "invalid", "missing", "invalid"]


def test_truncate_to_millis(spark):
    df = spark.sql("SELECT timestamp_ntz'2020-01-01 01:02:03.123999' t UNION ALL SELECT timestamp_ntz'1960-05-05 00:00:00.000999'")
    out = sorted(r[0] for r in df.select(truncate_to_millis("t")).collect())
    assert out == [dt.datetime(1960, 5, 5, 0, 0, 0), dt.datetime(2020, 1, 1, 1, 2, 3, 123000)]


def test_header_names(spark):
    raw = [" Plan Type ", "EE %", "Gain/Loss", "Rate (net)", "A  B", "x.y-z"]
    expected = ["plan_type", "ee_pct", "gain_loss", "rate_(net)", "a__b", "x.y-z"]
    assert [normalize_header_name(r) for r in raw] == expected
    assert one_col(spark, raw, normalize_header) == expected
