"""New deliveries in stored silver, overdue deliveries, similar names and missing years."""

from datetime import datetime, timedelta

from ledgerlake.operators.contract import Contract
from ledgerlake.operators.name_matching import match_names, similar_names
from ledgerlake.pensions.analytics import complete_years
from ledgerlake.pensions.datasets import DATASETS
from ledgerlake.plans import deliveries
from ledgerlake.plans.silver import full_build
from ledgerlake.session import WAREHOUSE_CONF


def rows(df):
    return sorted(map(repr, map(tuple, df.select(*sorted(df.columns)).collect())))


def test_added_deliveries_equal_a_full_build(spark, sf001, scratch):
    spark.conf.set(WAREHOUSE_CONF, scratch)
    try:
        first = rows(deliveries.incremental_silver(spark, sf001))
        added = spark.read.parquet(f"{sf001}/workbook_files.parquet").select("file_id")
        stored = spark.read.parquet(f"{scratch}/silver/finance_full")
        assert stored.join(added, "file_id", "left_semi").count() > 0
        for name in DATASETS:
            stored, full = spark.read.parquet(f"{scratch}/silver/{name}"), full_build(spark, sf001, name, scratch).table
            assert sorted(stored.dtypes) == sorted(full.dtypes), name
            assert rows(stored) == rows(full), name
        assert rows(deliveries.incremental_silver(spark, sf001)) == first
    finally:
        spark.conf.unset(WAREHOUSE_CONF)


def test_joint_resolution_keeps_or_widens_types(spark):
    contract = Contract("d", {"int": ("n", "m")})
    stored = spark.createDataFrame([(1, 2, 5, None, True)], "n long, m long, code long, note double, open boolean")
    text = lambda *cells: spark.createDataFrame([cells], "n string, m string, code string, note string, open string")
    found = deliveries.joint_resolution(stored, text("1.5", "3", "7", "late", None), contract)
    assert found.int_types == {"n": "double", "m": "bigint"}
    assert found.inferred == {"code": "bigint", "note": "string", "open": "boolean"}
    assert deliveries.joint_resolution(stored, text("1", "1", "1", None, "maybe"), contract) is None
    assert deliveries.joint_resolution(stored, text("1", "1", None, None, "True"), contract).inferred["code"] == "double"


def test_overdue_deliveries(spark):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    # Made-up listings: on time to the second, late, missing, listed twice, and a path with nothing due yet.
    listed = [("a", day(0)), ("a", day(8)), ("a", day(17)), ("b", day(1)), ("b", day(1)), ("c", day(12))]
    found = deliveries.overdue_deliveries(spark.createDataFrame(listed, "path string, modified_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [("a", day(8), day(16)), ("b", day(1), day(9))]


def test_watching_goes_on_after_a_restart(spark, scratch):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    put = lambda table, part, rows: spark.createDataFrame(rows, "path string, modified_at timestamp").write.parquet(
        f"{scratch}/in/{table}-{part}.parquet")
    put("landing_files", 1, [("a", day(20)), ("b", day(30))])
    put("workbook_files", 1, [("b", day(31))])
    watch = lambda: sorted(r["delivered_at"] for r in deliveries.watch_deliveries(spark, f"{scratch}/in", f"{scratch}/out").collect())
    assert watch() == [day(20)]
    # An earlier delivery is listed late, and the missing successor turns up as a file.
    put("landing_files", 2, [("a", day(0))])
    put("workbook_files", 2, [("a", day(27))])
    assert watch() == [day(0)]


def test_missing_years(spark):
    lines = [(1, 2000, 10.0, 20.0), (1, 2003, 40.0, 20.0), (1, 2001, None, 5.0), (2, 2010, 1.0, 0.0), (1, 9999, 1.0, 1.0), (1, 2004, 1.0, 2.0)]
    found = complete_years(spark.createDataFrame(lines, "equableid long, year long, ava double, aal double"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 2000, 10.0, 20.0, 0.5, False, 0), (1, 2001, 20.0, 20.0, 1.0, True, 2), (1, 2002, 30.0, 20.0, 1.5, True, 2),
        (1, 2003, 40.0, 20.0, 2.0, False, 0), (1, 2004, 1.0, 2.0, 0.5, False, 0), (2, 2010, 1.0, 0.0, None, False, 0)]


def test_similar_names(spark):
    # Made-up plan names.
    names = [(1, "City  Employees Plan"), (2, " city employees plan"), (3, "City Employees Plans"), (3, "Other"), (4, "ab"), (5, "AB "),
             (6, "abc"), (7, None), (8, "  "), (1, "City Employees Plan")]
    found = match_names(spark.createDataFrame(names, "owner long, name string"), 0.85)
    assert sorted((r[0], r[1], round(r[2], 3), r[3]) for r in found.collect()) == [
        (1, 2, 1.0, "city employees plan"), (1, 3, 0.944, "city employees plan"), (2, 3, 0.944, "city employees plan"), (4, 5, 1.0, "ab")]


def test_names_that_only_share_rare_pieces_are_parted_inside_the_join(spark, capsys):
    # Made-up plan names from a few syllables, so that many share their rarest pieces and few are alike.
    parts = ["bar", "dor", "mir", "sal", "ton", "vel", "zel"]
    texts = [f"{a}{b}{c} {kind} retirement plan" for a in parts for b in parts for c in parts[:3] for kind in ("teachers'", "judges'")] + ["ab", "ñu"]
    found = similar_names(spark.createDataFrame([(t,) for t in texts], "name string"), 0.85)
    pieces = {t: {t[i:i + 3] for i in range(len(t) - 2)} or {t} for t in texts}
    alike = lambda a, b: len(pieces[a] & pieces[b]) / len(pieces[a] | pieces[b])
    assert sorted(map(tuple, found.collect())) == sorted((a, b, alike(a, b)) for a in texts for b in texts if a <= b and alike(a, b) >= 0.85)
    found.explain()
    assert any("Join" in line and "bit_count" in line for line in capsys.readouterr().out.splitlines())
