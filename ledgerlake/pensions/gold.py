"""Gold star schema: four dimensions and seven year-partitioned facts built from silver tables.

Facts are pure projections of one silver table: they keep every silver row (duplicates, restatements and
null keys included) and compute nothing, so one spec per fact is enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.features import (
    legacy_plan_boolean, max_employee_contribution_pct, plan_type_normalized, risk_score, vesting_category,
)
from ledgerlake.functions.text import col
from ledgerlake.operators.dedupe import dedupe_by_key
from ledgerlake.operators.reshape import unpivot_pairs


@dataclass(frozen=True)
class FactSpec:
    name: str
    dataset: str
    columns: tuple[str, ...]
    partition: str = "year"

    def project(self, silver: DataFrame) -> DataFrame:
        return silver.select(*[col(c) for c in self.columns])


FACTS: dict[str, FactSpec] = {f.name: f for f in (
    FactSpec("fact_funding_status", "finance_full", (
        "equableid", "year", "datefye", "ava", "aal", "uaal", "fundedratio_actuarial", "fundedratio_gasb",
        "fundedratio_mva", "discountrate", "amortperiodr")),
    FactSpec("fact_investment_returns", "finance_full", (
        "equableid", "year", "arr", "returns_1year", "returns_3year", "returns_5year", "returns_10year",
        "returnclassification")),
    FactSpec("fact_membership", "finance_full", (
        "equableid", "year", "activemembertotal", "inactivevestedmembers", "inactivenonvested",
        "beneficiariestotal", "mem_nc", "mem_uaal", "mem_tot", "emp_nc", "emp_uaal", "emp_tot")),
    FactSpec("fact_macro_indicators", "finance_full", (
        "equableid", "year", "gdp", "stategenfundexpenditures", "stateownsourceexpenditures",
        "statetotalexpenditures")),
    FactSpec("fact_contributions", "finance_contributions", (
        "equableid", "datefye", "month", "year", "adec", "adecaspercentofcoveredpayroll",
        "paidcontributionaspercentofcover", "requiredemployercontribution", "paidemployercontribution",
        "percentreqcontpaidcontpaidasper", "mem_nc", "mem_uaal", "mem_tot", "emp_nc", "emp_uaal", "emp_tot",
        "nc_tot", "uaal_tot")),
    FactSpec("fact_investment_performance", "finance_investments", (
        "equableid", "investment_fund", "year", "month", "datefye", "arr", "discountrate",
        "returnclassification", "returns_1year", "returns_3year", "returns_5year", "returns_10year")),
    FactSpec("fact_unfunded_liabilities", "unfunded_liabilities", (
        "equableid", "year", "uaal", "arr", "agginvest", "aggdemo", "aggassume", "aggbenefit", "aggcont",
        "agginterest", "aggother", "agglegacy", "aggstart", "aggundoc", "aggtotal", "investexpnonaggregated",
        "otherinvestmentrelated", "generalunspecifiedassetgain", "demographicexperiencepayroll",
        "demographicexperiencemortalit", "demographicexperienceturnover", "demographicexperiencedisabili",
        "assumedreturnchange", "mortalityassumptionchange", "payrollassumptionchange",
        "otherspecifiedassumptioncha", "otheractuarialmethodchange", "generalunspecifiedassumption",
        "benefitformulachange", "colachange", "colaexperience", "servicepurchases", "benefitexperience",
        "generalunspecifiedbenefitde", "contributiondeficiencysurplus", "expectedchangeintheuaalint",
        "changestofundingpolicy", "generalunspecifiedactuarial", "generalunspecifiedexperience",
        "unspecifiedamendments", "datacorrections", "changeactuarialfirm", "undeclaredother")),
)}

FINANCE_FULL_FACTS = ("fact_funding_status", "fact_investment_returns", "fact_membership", "fact_macro_indicators")

EMPLOYEE_RATES = [f"fas_eecont{i}" for i in range(1, 9)]
RISK_FLAGS = ["fas_additive_multipliers", "risk_sharing_tools", "fas_compoundcola"]
MULTIPLIER_TIERS = [(f"fas_multiplier{i}", f"fas_multiplier{i}_yos") for i in range(1, 8)]

CONTRIBUTION_NAMES = ("equableid", "system_name", "plan_fullname", "plan_internalname", "plan_shorthand",
                      "stateabbrev", "statename")


def with_plan_features(benefits: DataFrame) -> DataFrame:
    """Benefit tiers with ``legacy_plan`` as a boolean and four derived features appended."""
    present = set(benefits.columns)
    rates = [r for r in EMPLOYEE_RATES if r in present]
    out = [legacy_plan_boolean(c).alias(c) if c == "legacy_plan" else col(c) for c in benefits.columns]
    return benefits.select(
        *out,
        plan_type_normalized().alias("plan_type_normalized"),
        (max_employee_contribution_pct(rates) if rates else F.lit(None).cast("double"))
        .alias("max_employee_contribution_pct"),
        vesting_category().alias("vesting_category"),
        risk_score(RISK_FLAGS).alias("risk_score"),
    )


def dim_plan_features(benefits: DataFrame) -> DataFrame:
    """One row per benefit tier (``equable_class_id``, nulls one group) with its provisions and features."""
    return dedupe_by_key(with_plan_features(benefits), ["equable_class_id"])


def dim_plan_multipliers(features: DataFrame) -> DataFrame:
    """Seven multiplier rows per plan-features row; empty tiers kept; years of service as double."""
    return unpivot_pairs(features, ["equable_class_id"], MULTIPLIER_TIERS, "tier_number", ("multiplier", "yos"))


def dim_actuarial_firm(finance: DataFrame) -> DataFrame:
    """Distinct actuarial firm names as spelled (null is one row)."""
    return finance.select("actuarialfirm").distinct()


def dim_contributions(contributions: DataFrame) -> DataFrame:
    """Plan names and state, one row per plan id, from the contributions dataset; no amounts."""
    names = contributions.select(*[col(c) for c in CONTRIBUTION_NAMES if c in contributions.columns])
    return dedupe_by_key(names, ["equableid"])
