"""Jobs that share a warehouse keep what earlier runs have landed."""

import pytest

from ledgerlake.plans import cleaning, gold, quality, silver
from ledgerlake.plans.refresh import daily_refresh
from ledgerlake.session import WAREHOUSE_CONF


@pytest.fixture()
def warehouse(spark, scratch):
    spark.conf.set(WAREHOUSE_CONF, scratch)
    yield scratch
    spark.conf.unset(WAREHOUSE_CONF)


def test_no_job_drops_landed_deliveries_from_silver(spark, sf001, warehouse):
    landed = {r["dataset"]: r["rows"] for r in daily_refresh(spark, sf001).collect()}
    delivered = spark.read.parquet(f"{sf001}/finance_full_raw.parquet").count()
    assert landed["finance_full"] > delivered
    stored = lambda: {n: spark.read.parquet(f"{warehouse}/silver/{n}").count() for n in landed}
    facts = gold.gold_refresh(spark, sf001).where("table_name = 'fact_funding_status'").agg({"rows": "sum"}).first()[0]
    assert facts == landed["finance_full"] and stored() == landed
    assert {r["dataset"]: r["rows"] for r in silver.bronze_to_silver(spark, sf001).collect()} == landed
    gold.finance_full_gold_job(spark, sf001)
    gold.benefit_gold_job(spark, sf001)
    assert stored() == landed


def test_reports_read_missing_tokens_first(spark, scratch):
    # Made-up cells: an exact token is missing, a padded or capitalised one is text.
    lines = [("NA", "1", 1), (None, "1", 2), ("x", "1", 3)]
    spark.createDataFrame(lines, "a string, b string, file_id long").write.parquet(f"{scratch}/finance_full_raw.parquet")
    assert quality.finance_duplicate_rows(spark, scratch).first()[0] == 1
    flags = [("null",), ("NA",), (" null ",), ("Null",), ("yes",), ("maybe",)]
    spark.createDataFrame(flags, "f string").write.parquet(f"{scratch}/benefit_general_raw.parquet")
    spark.createDataFrame([("benefits_benefit_general", "f", "boolean", 1)],
                          "dataset string, column_name string, kind string, position long").write.parquet(f"{scratch}/column_kinds.parquet")
    assert sorted(map(tuple, cleaning.benefit_flag_tokens(spark, scratch).collect())) == [("f", "maybe", 1), ("f", "null", 2)]


def test_columns_without_rows_are_text(spark, scratch):
    spark.createDataFrame([], "a string, b string, file_id long").write.parquet(f"{scratch}/finance_full_raw.parquet")
    assert {r["inferred_type"] for r in quality.finance_column_types(spark, scratch).collect()} == {"string"}
    assert dict(silver.build_silver(spark.createDataFrame([], "a string"), silver.Contract("d")).table.dtypes) == {"a": "string"}
