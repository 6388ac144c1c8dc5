"""Gold tables from stored silver, and plans that must not gather a column in one task or read unneeded data."""

from ledgerlake.functions.numbers import fits_bigint
from ledgerlake.operators.contract import Contract, first_tokens, int_resolution_report
from ledgerlake.plans import gold, reports


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_all_gold_tables_follow_from_stored_silver(spark, sf001):
    rows = gold.gold_refresh(spark, sf001).collect()
    assert {r["table_name"] for r in rows} == {*gold.DIMENSIONS, *gold.gold.FACTS}
    total = lambda name: sum(r["rows"] for r in rows if r["table_name"] == name)
    lines = lambda table: spark.read.parquet(f"{sf001}/{table}.parquet").count()
    for fact in gold.gold.FINANCE_FULL_FACTS:
        assert total(fact) == lines("finance_full_raw")
    assert total("fact_contributions") == lines("finance_contributions_raw")
    assert total("fact_investment_performance") == lines("finance_investments_raw")
    assert total("fact_unfunded_liabilities") == lines("unfunded_liabilities_raw")
    assert total("dim_plan_multipliers") == 7 * total("dim_plan_features")


def test_requested_years_prune_partitions(spark, sf001):
    assert "PartitionFilters: [isnotnull(year" in plan_of(gold.funding_status_for_years(spark, sf001))


def test_reports_without_copies_read_their_own_columns(spark, sf001):
    plan = plan_of(reports.membership_yoy_change(spark, sf001))
    assert "activemembertotal" in plan and "ReadSchema" in plan
    assert not any("discountrate" in line for line in plan.splitlines() if "ReadSchema" in line)


def test_unknown_flag_tokens_are_ranked_before_the_shuffle(spark):
    tokens = spark.createDataFrame([("a", t) for t in "xyzzy"], "column_name string, token string")
    found = first_tokens(tokens, 2)
    assert sorted((r["token"], r["occurrences"]) for r in found.collect()) == [("x", 1), ("y", 2)]
    assert "WindowGroupLimit" in plan_of(found)


def test_tiny_fraction_is_not_whole_and_empty_tables_are_reported(spark):
    row = spark.createDataFrame([("1e-20",), ("1e3",)], "v string").select("v", fits_bigint("v").alias("fits"))
    assert dict(map(tuple, row.collect())) == {"1e-20": False, "1e3": True}
    empty = int_resolution_report(spark.createDataFrame([], "n string"), Contract("d", {"int": ("n",)}))
    assert [tuple(r) for r in empty.collect()] == [("d", "n", "bigint", 0, 0)]
