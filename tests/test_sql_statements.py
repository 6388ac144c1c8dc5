"""Jobs against their DuckDB statements on whole delivered tables."""

import math
import os

import duckdb
import pytest

from ledgerlake.plans import gold, landing, quality, reports
from ledgerlake.plans.sql import statement

TABLES = ["finance_full_raw", "finance_contributions_raw", "finance_investments_raw", "finance_allocations_raw",
          "unfunded_liabilities_raw", "benefit_general_raw", "cola_actuals_raw", "landing_files", "sheet_rows",
          "sheet_manifest", "column_kinds"]

CASES = [
    ("bronze_shapes", quality.bronze_shapes),
    ("return_classifications", gold.return_classifications),
    ("finance_null_pct", quality.finance_null_pct),
    ("finance_duplicate_rows", quality.finance_duplicate_rows),
    ("empty_columns", quality.empty_columns),
    ("sheet_status", landing.sheet_status),
    ("sheet_headers", landing.sheet_headers),
    ("sheet_header_collisions", landing.sheet_header_collisions),
    ("finance_grain_violations", gold.finance_grain_violations),
    ("uaal_identity_check", reports.uaal_identity_check),
    ("gain_loss_reconciliation", reports.gain_loss_reconciliation),
    ("cola_year_over_year", reports.cola_year_over_year),
    ("plan_coverage_across_datasets", reports.plan_coverage_across_datasets),
    ("actuarial_firms", gold.dim_actuarial_firm),
    ("rate_unit_check", reports.rate_unit_check),
]


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module", params=["sf01", "odd"])
def duck(request):
    source = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source, t + '.parquet')}')")
    return source, con


@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, duck, sql_name, job):
    source, con = duck
    cur = con.execute(statement(sql_name))
    names = [d[0] for d in cur.description]
    expected = sorted((tuple(canon(v) for v in r) for r in cur.fetchall()), key=repr)
    df = job(spark, source)
    assert df.columns == names
    got = sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
