"""Physical plans: pruning reaches the scan, no Python runs in cleaning, top-k limits before shuffling."""

import re

from ledgerlake.pensions import gold
from ledgerlake.plans import cleaning, reports, silver


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_bronze_scan(spark, sf01):
    spec = gold.FACTS["fact_funding_status"]
    fact = spec.project(silver.silver(spark, sf01, spec.dataset, columns=list(spec.columns)))
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan(fact))
    assert scans
    for scan in scans:
        columns = {re.sub(r"#\d+L?$", "", c.strip()) for c in scan.split(",")}
        assert columns <= set(spec.columns) | {"file_id"}


def test_cleaning_runs_without_python(spark, sf01):
    for df in (silver.silver(spark, sf01, "finance_full"), cleaning.finance_contract(spark, sf01),
               reports.plan_funding_by_year(spark, sf01)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_top_k_is_limited_per_task(spark, sf01):
    assert "WindowGroupLimit" in plan(reports.top_funded_plans_by_year(spark, sf01))
    assert "WindowGroupLimit" in plan(cleaning.benefit_flag_tokens(spark, sf01))
