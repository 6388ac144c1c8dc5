"""The daily refresh: restarts finish without duplicates and a rerun with no new delivery changes nothing."""

import os
import shutil

from ledgerlake.pensions.datasets import DATASETS
from ledgerlake.plans.landing import Landing, run_landing
from ledgerlake.plans.refresh import run_refresh
from ledgerlake.sources.ledger import read_ledger


def snapshot(spark, warehouse):
    tables = {}
    for name in DATASETS:
        df = spark.read.parquet(os.path.join(warehouse, "silver", name))
        tables[name] = sorted(map(repr, map(tuple, df.select(*sorted(df.columns)).collect())))
    ledger = sorted(map(tuple, read_ledger(spark, Landing(warehouse).ledger).distinct().collect()))
    return tables, ledger


def test_restart_and_rerun(spark, sf001, scratch):
    source = os.path.join(scratch, "in")
    shutil.copytree(sf001, source)
    once = os.path.join(scratch, "once")
    counts = {r["dataset"]: r["rows"] for r in run_refresh(spark, source, once).collect()}
    assert set(counts) == set(DATASETS)
    expected = snapshot(spark, once)
    assert expected[1], "the delivered listings hold deliveries to convert"

    # A run stopped right after its conversions, then started again.
    restarted = os.path.join(scratch, "restarted")
    run_landing(spark, source, Landing(restarted))
    run_refresh(spark, source, restarted)
    assert snapshot(spark, restarted) == expected

    # Nothing new delivered: nothing converted, identical tables.
    again = {r["dataset"]: r["rows"] for r in run_refresh(spark, source, once).collect()}
    assert again == counts
    assert snapshot(spark, once) == expected
