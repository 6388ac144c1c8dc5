"""Analytic reports over silver tables: funding, contributions, returns, allocations, liabilities, COLA.

Reports over a panel that deliveries restate use its current rows
(:func:`ledgerlake.operators.current.current_rows`). Distinct counts are computed in two aggregation
levels (first to one row per plan and group, then counted), so every shuffle is preceded by a map-side
combine and a plan holding a large share of the rows cannot overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.features import plan_type_normalized, vesting_category
from ledgerlake.functions.numbers import finite_or_null, is_finite
from ledgerlake.functions.text import col, strip
from ledgerlake.operators.reshape import unpivot_columns

AGG_SOURCES = ("aggstart", "aggtotal", "aggundoc", "agglegacy", "agginterest", "agginvest", "aggdemo",
               "aggassume", "aggbenefit", "aggcont", "aggother")
"""The eleven aggregate gain/loss columns of the liability sheet."""

RECONCILED_SOURCES = ("agginterest", "agginvest", "aggdemo", "aggassume", "aggbenefit", "aggcont", "aggother",
                      "agglegacy", "aggundoc")
"""Aggregate sources whose sum should equal the reported ``aggtotal``."""

RATES = ("mem_nc", "mem_uaal", "mem_tot", "emp_nc", "emp_uaal", "emp_tot", "nc_tot", "uaal_tot", "fundedratio_actuarial",
         "fundedratio_gasb", "fundedratio_mva", "arr", "discountrate", "adecaspercentofcoveredpayroll",
         "paidcontributionaspercentofcover", "percentreqcontpaidcontpaidasper", "payrollgrowthassumption",
         "inflationassumption_gasb", "returns_1year", "returns_3year", "returns_5year", "returns_10year")
"""Rates of the finance panel that a plan reports either all as fractions or all in percent."""

ASSET_CLASSES = ("equity", "fixedincome", "realestate", "altmisc", "privateequity", "hedgefund", "comd", "cash",
                 "other")
"""Asset classes of the allocation columns ``<class>allocationactual``."""

TOP_FUNDED = 10


def _both_finite(a: str, b: str) -> Column:
    return col(a).isNotNull() & col(b).isNotNull() & is_finite(col(a)) & is_finite(col(b))


def normalized_state(c: str = "stateabbrev") -> Column:
    """State abbreviation stripped of outer white space and upper-cased."""
    return F.upper(strip(c))


def plan_states(contributions: DataFrame) -> DataFrame:
    """One state per plan: the smallest normalized abbreviation among its contribution rows."""
    return contributions.where(F.col("equableid").isNotNull()).groupBy("equableid").agg(
        F.min(normalized_state()).alias("state"))


def plan_funding_by_year(current_finance: DataFrame, plan_names: DataFrame) -> DataFrame:
    """Per plan and year: summed assets and liabilities over lines reporting both, and their ratio."""
    both = _both_finite("ava", "aal")
    per_year = current_finance.groupBy("equableid", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(both, F.col("ava"))).alias("ava"),
        F.sum(F.when(both, F.col("aal"))).alias("aal"),
    )
    names = plan_names.select("equableid", "plan_fullname")
    return per_year.join(names, "equableid", "left").select(
        "equableid", "year", "plan_fullname", "rows", "ava", "aal",
        F.when(F.col("aal") != 0, F.col("ava") / F.col("aal")).alias("funded_ratio"),
    )


def funded_ratio_by_state_year(current_finance: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and year: plans, total assets and liabilities over lines reporting both, and the ratio."""
    both = _both_finite("ava", "aal")
    per_plan = current_finance.groupBy("equableid", "year").agg(
        F.sum(F.when(both, F.col("ava"))).alias("ava"),
        F.sum(F.when(both, F.col("aal"))).alias("aal"),
    )
    tagged = per_plan.join(states, "equableid", "left")
    return tagged.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sum("ava").alias("total_ava"),
        F.sum("aal").alias("total_aal"),
    ).select("state", "year", "plans", "total_ava", "total_aal",
             F.when(F.col("total_aal") != 0, F.col("total_ava") / F.col("total_aal")).alias("funded_ratio"))


def contribution_shortfall(current_contributions: DataFrame) -> DataFrame:
    """Per plan and year: required and paid employer contributions over lines reporting both."""
    both = _both_finite("requiredemployercontribution", "paidemployercontribution")
    agg = current_contributions.groupBy("equableid", "year").agg(
        F.count_if(both).alias("rows"),
        F.sum(F.when(both, F.col("requiredemployercontribution"))).alias("required"),
        F.sum(F.when(both, F.col("paidemployercontribution"))).alias("paid"),
    )
    return agg.select("equableid", "year", "rows", "required", "paid",
                      (F.col("required") - F.col("paid")).alias("shortfall"),
                      F.when(F.col("required") != 0, F.col("paid") / F.col("required")).alias("paid_ratio"))


def gain_loss_reconciliation(liabilities: DataFrame) -> DataFrame:
    """Each liability line's aggregate total against the sum of its aggregate sources (null if any is null)."""
    total = None
    for c in RECONCILED_SOURCES:
        total = col(c) if total is None else total + col(c)
    return liabilities.select(
        "equableid", "year", "file_id", total.alias("component_sum"), "aggtotal",
        (F.col("aggtotal") - total).alias("difference"))


def gain_loss_by_source_year(current_liabilities: DataFrame) -> DataFrame:
    """Per year and aggregate source: total over finite values and the plans reporting one."""
    cells = unpivot_columns(current_liabilities, ["equableid", "year"], list(AGG_SOURCES), "source", "value")
    value = finite_or_null("value")
    per_plan = cells.groupBy("year", "source", "equableid").agg(
        F.sum(value).alias("total"), F.count(value).alias("n"))
    return per_plan.groupBy("year", "source").agg(
        F.sum("total").alias("total"), F.count_if(F.col("n") > 0).alias("plans"))


def returns_vs_assumed(current_finance: DataFrame) -> DataFrame:
    """Per year: plans with a finite ten-year return and assumed return, and how many fell short."""
    rows = current_finance.where(_both_finite("returns_10year", "arr"))
    per_plan = rows.groupBy("year", "equableid").agg(
        F.max((F.col("returns_10year") < F.col("arr")).cast("int")).alias("below"))
    return per_plan.groupBy("year").agg(
        F.count(F.lit(1)).alias("plans"), F.sum("below").cast("bigint").alias("plans_below"),
    ).select("year", "plans", "plans_below", (F.col("plans_below") / F.col("plans")).alias("share_below"))


def allocation_total_check(allocations: DataFrame) -> DataFrame:
    """Each allocation line's nine asset shares summed (finite values) against its stated total."""
    shares = [f"{a}allocationactual" for a in ASSET_CLASSES]
    present = [s for s in shares if s in allocations.columns]
    finite = [finite_or_null(s) for s in present]
    total = F.aggregate(F.array(*finite), F.lit(None).cast("double"),
                        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))
    missing = sum((col(s).isNull().cast("int") for s in present), F.lit(len(shares) - len(present)))
    return allocations.select(
        "equableid", "year", "month", "file_id", total.alias("allocation_sum"),
        missing.cast("int").alias("missing_shares"), "assetallocationtotal",
        (F.col("assetallocationtotal") - total).alias("difference"))


def allocation_mix_by_year(current_allocations: DataFrame) -> DataFrame:
    """Mean allocation share per asset class and year over finite values, with their count."""
    shares = [f"{a}allocationactual" for a in ASSET_CLASSES]
    cells = unpivot_columns(current_allocations, ["year"], shares, "asset_class", "value",
                            label=lambda c: c[: -len("allocationactual")])
    value = finite_or_null("value")
    return cells.groupBy("year", "asset_class").agg(F.avg(value).alias("mean_share"), F.count(value).alias("rows"))


def cola_year_over_year(cola_2022: DataFrame, cola_2023: DataFrame) -> DataFrame:
    """Per tier: mean cost-of-living adjustment paid in each year, the change, and each table's row count.

    Both tables are stacked and aggregated once, so there is a single shuffle and no join.
    """
    def tagged(df: DataFrame, year: int) -> DataFrame:
        return df.select(F.col("equableclassid").cast("bigint").alias("equableclassid"),
                         finite_or_null("cola_actual").alias("cola"), F.lit(year).alias("y"))

    both = tagged(cola_2022, 2022).unionByName(tagged(cola_2023, 2023)).where(F.col("equableclassid").isNotNull())
    agg = both.groupBy("equableclassid").agg(
        F.avg(F.when(F.col("y") == 2022, F.col("cola"))).alias("cola_2022"),
        F.avg(F.when(F.col("y") == 2023, F.col("cola"))).alias("cola_2023"),
        F.count_if(F.col("y") == 2022).alias("rows_2022"),
        F.count_if(F.col("y") == 2023).alias("rows_2023"),
    )
    return agg.select("equableclassid", "cola_2022", "cola_2023",
                      (F.col("cola_2023") - F.col("cola_2022")).alias("change"), "rows_2022", "rows_2023")


def vesting_mix_by_plan_type(benefits: DataFrame) -> DataFrame:
    """Tiers and rows per normalized plan type and vesting band."""
    banded = benefits.select("equable_class_id", plan_type_normalized().alias("plan_type_normalized"),
                             vesting_category().alias("vesting_category"))
    per_tier = banded.groupBy("plan_type_normalized", "vesting_category", "equable_class_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_tier.groupBy("plan_type_normalized", "vesting_category").agg(
        F.count("equable_class_id").alias("tiers"), F.sum("rows").cast("bigint").alias("rows"))


def membership_yoy_change(current_finance: DataFrame) -> DataFrame:
    """Per plan and year: active members, the previous reported year's count, and the change.

    The window runs over one row per plan and year, so its partitions are bounded by the number of years.
    """
    active = current_finance.where(F.col("activemembertotal").isNotNull()).groupBy("equableid", "year").agg(
        F.max("activemembertotal").alias("active"))
    w = Window.partitionBy("equableid").orderBy("year")
    prev = active.select("equableid", "year", "active",
                         F.lag("year").over(w).alias("prev_year"), F.lag("active").over(w).alias("prev_active"))
    change = F.col("active") - F.col("prev_active")
    return prev.select("equableid", "year", "active", "prev_year", "prev_active", change.alias("change"),
                       F.when(F.col("prev_active") != 0, change / F.col("prev_active")).alias("pct_change"))


def top_funded_plans_by_year(current_finance: DataFrame, k: int = TOP_FUNDED) -> DataFrame:
    """The ``k`` plans with the highest actuarial funded ratio in each year (ties: smaller plan id).

    The row_number filter lets Spark keep only ``k`` rows per year in each task before the shuffle.
    """
    ratio = finite_or_null("fundedratio_actuarial")
    per_plan = current_finance.groupBy("year", "equableid").agg(F.max(ratio).alias("ratio")).where(
        F.col("ratio").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("ratio").desc(), F.col("equableid").asc())
    ranked = per_plan.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "equableid", "ratio")


def actuarial_firm_share(current_finance: DataFrame) -> DataFrame:
    """Per year and firm (as spelled): plans served and their share of the year's plans."""
    triples = current_finance.select("year", "actuarialfirm", "equableid").distinct()
    per_firm = triples.groupBy("year", "actuarialfirm").agg(F.count(F.lit(1)).alias("plans"))
    per_year = triples.select("year", "equableid").distinct().groupBy("year").agg(
        F.count(F.lit(1)).alias("year_plans"))
    return per_firm.join(per_year, "year").select(
        "year", "actuarialfirm", "plans", (F.col("plans") / F.col("year_plans")).alias("share"))


def plan_coverage(frames: dict[str, DataFrame]) -> DataFrame:
    """For every plan id: which datasets hold it, its first and last year, and how many datasets.

    Each dataset is first reduced to one row per plan (map-side combined), then the five are stacked and
    aggregated once.
    """
    parts = []
    for name, df in frames.items():
        parts.append(df.where(F.col("equableid").isNotNull()).groupBy("equableid").agg(
            F.min("year").alias("first_year"), F.max("year").alias("last_year")).withColumn("ds", F.lit(name)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    flags = [F.max(F.col("ds") == F.lit(n)).alias(f"in_{n}") for n in frames]
    agg = stacked.groupBy("equableid").agg(*flags, F.min("first_year").alias("first_year"),
                                           F.max("last_year").alias("last_year"))
    count = sum((F.col(f"in_{n}").cast("int") for n in frames), F.lit(0))
    return agg.select("equableid", *[f"in_{n}" for n in frames], "first_year", "last_year",
                      count.cast("int").alias("datasets"))


def restatement_changes(finance: DataFrame, listings: DataFrame) -> DataFrame:
    """Plan, year and month groups delivered in two or more files, and whether the asset value changed."""
    keyed = finance.where(F.col("equableid").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    files = keyed.select("equableid", "year", "month", "file_id").distinct().join(
        listings.select("file_id", "modified_at"), "file_id", "left")
    per_group = files.groupBy("equableid", "year", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(F.struct("modified_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.max(F.struct("modified_at", "file_id")).getField("file_id").alias("last_file_id"),
    ).where(F.col("files") > 1)
    values = keyed.where(F.col("ava").isNotNull()).select("equableid", "year", "month", "ava").distinct() \
        .groupBy("equableid", "year", "month").agg(F.count(F.lit(1)).alias("ava_values"))
    return per_group.join(values, ["equableid", "year", "month"], "left").select(
        "equableid", "year", "month", "files", "first_file_id", "last_file_id",
        F.coalesce(F.col("ava_values"), F.lit(0)).cast("bigint").alias("ava_values"),
        (F.coalesce(F.col("ava_values"), F.lit(0)) > 1).alias("ava_changed"))


def rate_unit_check(finance: DataFrame) -> DataFrame:
    """Plans with rates above 1 (percent units) in any line: their rows, such rows, and largest finite arr."""
    above = (is_finite(F.col("arr")) & (F.col("arr") > 1)) | (is_finite(F.col("discountrate")) & (F.col("discountrate") > 1))
    agg = finance.groupBy("equableid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("arr") > 1) | (F.col("discountrate") > 1)).alias("percent_rows"),
        F.max(finite_or_null("arr")).alias("max_arr"),
        F.max(F.coalesce(above, F.lit(False))).alias("flagged"),
    )
    return agg.where("flagged").select("equableid", "rows", "percent_rows", "max_arr")


def in_fractions(finance: DataFrame) -> DataFrame:
    """The panel with the rates of lines that report in percent divided by 100, and ``in_percent`` to tell those lines.

    A line is in percent if its ``arr`` or ``discountrate`` is above 1. A line with neither follows most of its plan's lines
    that have one; without a majority it counts as fractions. Rows, copies and all other columns stay.
    """
    known = F.coalesce(finite_or_null("arr"), finite_or_null("discountrate")).isNotNull()
    above = F.coalesce(finite_or_null("arr") > 1, F.lit(False)) | F.coalesce(finite_or_null("discountrate") > 1, F.lit(False))
    habits = finance.where(known).groupBy("equableid").agg((2 * F.count_if(above) > F.count("*")).alias("_mostly"))
    rows = finance.join(habits, "equableid", "left").withColumn(
        "in_percent", F.when(known, above).otherwise(F.coalesce("_mostly", F.lit(False))))
    scaled = lambda c: F.when(F.col("in_percent"), col(c) / 100).otherwise(col(c)).alias(c)
    return rows.select(*[scaled(c) if c in RATES else col(c) for c in finance.columns], "in_percent")


def uaal_identity_check(finance: DataFrame) -> DataFrame:
    """Each line's reported unfunded liability against liability minus assets."""
    expected = F.col("aal") - F.col("ava")
    return finance.select("equableid", "year", "file_id", "uaal", expected.alias("expected"),
                          (F.col("uaal") - expected).alias("difference"))


def discount_rate_quantiles(current_finance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: number of finite discount rates and approximate quartiles (mergeable sketches)."""
    rate = finite_or_null("discountrate")
    rows = current_finance.select("year", rate.alias("rate")).where(F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("year").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
    return agg.select("year", "values", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


def distinct_plans_by_state(contributions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct plans per normalized state (HyperLogLog++, relative error ``rsd``)."""
    return contributions.groupBy(normalized_state().alias("state")).agg(
        F.approx_count_distinct("equableid", rsd).alias("plans"))


def fund_return_summary(current_investments: DataFrame) -> DataFrame:
    """Per fund (as spelled) and year: rows, plans and mean finite one- and ten-year returns."""
    per_plan = current_investments.groupBy("investment_fund", "year", "equableid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(finite_or_null("returns_1year")).alias("s1"), F.count(finite_or_null("returns_1year")).alias("n1"),
        F.sum(finite_or_null("returns_10year")).alias("s10"), F.count(finite_or_null("returns_10year")).alias("n10"),
    )
    agg = per_plan.groupBy("investment_fund", "year").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("plans"),
        F.sum("s1").alias("s1"), F.sum("n1").alias("n1"), F.sum("s10").alias("s10"), F.sum("n10").alias("n10"))
    return agg.select("investment_fund", "year", "rows", "plans",
                      F.when(F.col("n1") > 0, F.col("s1") / F.col("n1")).alias("mean_1year"),
                      F.when(F.col("n10") > 0, F.col("s10") / F.col("n10")).alias("mean_10year"))


def plan_year_scorecard(finance: DataFrame, contributions: DataFrame, investments: DataFrame, allocations: DataFrame,
                        liabilities: DataFrame, names: DataFrame, states: DataFrame) -> DataFrame:
    """One line per plan and year that any of the five datasets' current rows holds; what a dataset lacks is null.

    Each dataset is first reduced to one row per plan and year, then the five are stacked and aggregated once.
    """
    key = ["equableid", "year"]
    active = F.max(finite_or_null(F.col("activemembertotal").cast("double"))).cast("bigint")
    both = _both_finite("ava", "aal")
    assets, debts = F.sum(F.when(both, F.col("ava"))), F.sum(F.when(both, F.col("aal")))
    parts = [
        finance.groupBy(*key).agg(F.when(debts != 0, assets / debts).alias("funded_ratio"), active.alias("active_members")),
        contribution_shortfall(contributions).select(*key, "paid_ratio"),
        investments.groupBy(*key).agg(F.avg(finite_or_null("returns_10year")).alias("return_10year")),
        allocations.groupBy(*key).agg(F.avg(finite_or_null("equityallocationactual")).alias("equity_share")),
        liabilities.groupBy(*key).agg(F.sum(finite_or_null("aggtotal")).alias("liability_change")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = ["funded_ratio", "paid_ratio", "active_members", "return_10year", "equity_share", "liability_change"]
    lines = stacked.groupBy(*key).agg(*[F.max(m).alias(m) for m in measures])
    return lines.join(names.select("equableid", "plan_fullname"), "equableid", "left").join(
        states, "equableid", "left").select(*key, "plan_fullname", "state", *measures)


def shared_measure_reconciliation(panel: DataFrame, others: dict[str, DataFrame], measures: dict[str, list[str]]) -> DataFrame:
    """Per other dataset, shared measure and year: plans whose values agree, conflict, or are on one side only.

    Values agree if the two sides have at least one in common. ``measures`` names the columns to compare with each of
    ``others``; a column that a side lacks has no values there. Equal values are merged before plans are counted, so
    repeated rows change nothing and no plan's lines meet in one task. The panel is read once for all the others, and
    numbers stand for datasets and measures until the counts are done.
    """
    key = ["equableid", "year"]
    compared = [(name, m) for name in others for m in measures[name]]

    def cells(df: DataFrame, name: str | None) -> DataFrame:
        """Finite values of the panel (no ``name``) or of one of the others."""
        own = [F.col(m).cast("double") if m in df.columns and name in (None, other) else F.lit(None).cast("double")
               for other, m in compared]
        return df.select(*key, F.posexplode(F.array(*own)).alias("measure", "value")).where(is_finite(F.col("value"))).select(
            "measure", *key, "value", F.lit(name is None).alias("in_panel"))

    values = reduce(DataFrame.unionByName, [cells(panel, None), *(cells(df, name) for name, df in others.items())])
    group = ["measure", *key]
    per_value = values.groupBy(*group, "value").agg(F.max("in_panel").alias("panel"), F.max(~F.col("in_panel")).alias("other"))
    per_plan = per_value.groupBy(*group).agg(
        F.max("panel").alias("panel"), F.max("other").alias("other"), F.max(F.col("panel") & F.col("other")).alias("common"))
    counts = per_plan.groupBy("measure", "year").agg(
        F.count_if("common").alias("agree"), F.count_if(F.col("panel") & F.col("other") & ~F.col("common")).alias("conflict"),
        F.count_if(~F.col("other")).alias("only_panel"), F.count_if(~F.col("panel")).alias("only_other"))
    named = [F.array(*[F.lit(pair[k]) for pair in compared])[F.col("measure")].alias(c) for k, c in enumerate(("dataset", "column_name"))]
    return counts.select(*named, "year", "agree", "conflict", "only_panel", "only_other")


def funded_ratio_yoy_change(current_finance: DataFrame) -> DataFrame:
    """Per plan and year with a funded ratio: the ratio, the previous reported year's ratio and the change.

    The ratio is summed assets over summed liabilities across the year's lines reporting both (null when
    liabilities sum to 0, and such years are skipped). The window runs over one row per plan and year.
    """
    both = _both_finite("ava", "aal")
    per_year = current_finance.groupBy("equableid", "year").agg(
        F.sum(F.when(both, F.col("ava"))).alias("ava"), F.sum(F.when(both, F.col("aal"))).alias("aal"))
    ratios = per_year.select("equableid", "year",
                             F.when(F.col("aal") != 0, F.col("ava") / F.col("aal")).alias("funded_ratio")) \
        .where(F.col("funded_ratio").isNotNull())
    w = Window.partitionBy("equableid").orderBy("year")
    prev = ratios.select("equableid", "year", "funded_ratio", F.lag("year").over(w).alias("prev_year"),
                         F.lag("funded_ratio").over(w).alias("prev_funded_ratio"))
    return prev.withColumn("change", F.col("funded_ratio") - F.col("prev_funded_ratio"))


def complete_years(funding: DataFrame) -> DataFrame:
    """Each plan's yearly funding from its first to its last reported year, with missing years on a straight line.

    ``funding`` has one row for each ``equableid`` and ``year`` with ``ava`` and ``aal``; a row that lacks either counts as
    missing. Years outside those that silver dates can have are left out.
    """
    plan = Window.partitionBy("equableid").orderBy("year")
    reported = funding.where("ava is not null and aal is not null and year between 1678 and 2261").select(
        "equableid", F.col("year").cast("bigint").alias("year"), "ava", "aal")
    following = reported.withColumn("next", F.lead(F.struct("year", "ava", "aal")).over(plan))
    years = following.withColumn("gap", F.coalesce(F.col("next.year") - F.col("year") - 1, F.lit(0))).withColumn(
        "step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("gap"))))
    filled = F.col("step") > 0
    between = lambda c: F.when(filled, F.col(c) + (F.col(f"next.{c}") - F.col(c)) * F.col("step") / (F.col("gap") + 1)).otherwise(F.col(c))
    return years.select("equableid", (F.col("year") + F.col("step")).alias("year"), between("ava").alias("ava"), between("aal").alias("aal"),
                        filled.alias("filled"), F.when(filled, F.col("gap")).otherwise(0).cast("bigint").alias("gap_years")).select(
        "equableid", "year", "ava", "aal", F.try_divide("ava", "aal").alias("funded_ratio"), "filled", "gap_years")
