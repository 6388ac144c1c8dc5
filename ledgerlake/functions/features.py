"""Derived benefit-tier features used by the plan-features dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col

# Vesting bands: at most FAST_VESTING_YEARS is fast, at most MODERATE_VESTING_YEARS moderate, the rest slow.
FAST_VESTING_YEARS = 5
MODERATE_VESTING_YEARS = 10


def plan_type_normalized(plan_type: str | Column = "plan_type") -> Column:
    """Lower-cased plan type; outer and inner spaces are kept so differently padded spellings stay apart."""
    return F.lower(col(plan_type))


def legacy_plan_boolean(flag: str | Column = "legacy_plan") -> Column:
    """0/1 flag as a boolean; null stays null."""
    return col(flag).cast("boolean")


def max_employee_contribution_pct(rates: list[str]) -> Column:
    """Largest non-null employee contribution rate of a tier (null only when all are null); not rescaled."""
    return F.greatest(*[col(r) for r in rates]) if len(rates) > 1 else col(rates[0])


def vesting_category(years: str | Column = "fas_vest") -> Column:
    """Fast, Moderate or Slow Vesting by vesting years; a missing value falls in the slow band."""
    y = col(years)
    return (
        F.when(y <= FAST_VESTING_YEARS, F.lit("Fast Vesting"))
        .when(y <= MODERATE_VESTING_YEARS, F.lit("Moderate Vesting"))
        .otherwise(F.lit("Slow Vesting"))
    )


def risk_score(flags: list[str]) -> Column:
    """Sum of the 0/1 risk-sharing flags as a 32-bit integer; null when any flag is null."""
    total = col(flags[0]).cast("int")
    for f in flags[1:]:
        total = total + col(f).cast("int")
    return total
