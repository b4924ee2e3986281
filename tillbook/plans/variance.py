"""Why figures differ: from the year before, from the budget, and by return reason.

Two sides of a comparison are stacked and summed by their common keys, so NULL
keys meet each other and a key that only one side has stays in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import text
from tillbook.functions.money import count_ratio, ratio, sum_money
from tillbook.operators.dedupe import latest_per_key

#: Effects below half a cent are rounding.
LEAST_EFFECT = 0.005


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Each store region's revenue change from the year before, split into volume, price, discount and range.

    For a product sold in both years, volume is the change of its quantity at
    last year's revenue per unit, price that of its gross price, and discount the
    rest.  New and dropped products, and those without a positive quantity and
    gross revenue in both years, count as range.  The four add up to the change.
    """
    lines = fact.where("order_year IS NOT NULL AND revenue_net IS NOT NULL")
    yearly = lines.groupBy("order_year", "region", "product_id").agg(
        F.sum("quantity").alias("q"), F.sum("revenue_gross").alias("g"), F.sum("revenue_net").alias("n"))
    before = yearly.select((F.col("order_year") + 1).alias("order_year"), "region", "product_id", *(F.col(c).alias(f"{c}0") for c in "qgn"))
    both = yearly.unionByName(before, allowMissingColumns=True).groupBy("order_year", "region", "product_id").agg(
        *(F.sum(c).alias(c) for c in ("q", "g", "n", "q0", "g0", "n0")))
    q, g, q0, g0 = (F.col(c).cast("double") for c in ("q", "g", "q0", "g0"))
    n, n0 = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("n", "n0"))
    stayed = F.coalesce((q > 0) & (g > 0) & (q0 > 0) & (g0 > 0), F.lit(False))
    effects = {
        "volume_effect": F.when(stayed, n0 * (q / q0 - 1)),
        "price_effect": F.when(stayed, n0 * (g / g0 - q / q0)),
        "discount_effect": F.when(stayed, n - n0 * g / g0),
        "range_effect": F.when(~stayed, n - n0),
    }
    summed = both.groupBy("order_year", "region").agg(
        sum_money(F.col("n")).alias("revenue"), sum_money(F.col("n0")).alias("prior_revenue"),
        *(F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()))
    return summed.where("revenue IS NOT NULL AND prior_revenue IS NOT NULL").select(
        "order_year", "region", "revenue", "prior_revenue",
        *(F.when(F.abs(name) < LEAST_EFFECT, 0.0).otherwise(F.col(name)).alias(name) for name in effects))


def note_reasons(notes: DataFrame) -> DataFrame:
    """One reason per transaction: that of its latest note, on a tie the first in order; upper case and blanks don't count."""
    reason = F.nullif(F.lower(F.trim("Reason")), F.lit(""))
    return latest_per_key(notes.select(F.col("TransactionID").alias("transaction_id"), reason.alias("reason"), "loaded_at"), "transaction_id")


def returns_by_reason(fact: DataFrame, notes: DataFrame) -> DataFrame:
    """Returned lines and what they cost, by store region, product and reason.

    Every returned line counts once, however many notes it has; without one its
    reason is NULL.  ``return_rate`` is their share of all lines of the region and product.
    """
    keys = ["region", "product_id"]
    reasons = note_reasons(notes).select(F.col("transaction_id").alias("noted"), "reason")
    returned = fact.where("is_return").select("transaction_id", *keys, "revenue_net", "gross_profit")
    lost = returned.join(reasons, F.col("transaction_id") == F.col("noted"), "left").groupBy(*keys, "reason").agg(
        F.count("*").alias("returns"), sum_money(F.col("revenue_net")).alias("revenue_lost"),
        sum_money(F.col("gross_profit")).alias("profit_lost"))
    lines = fact.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.count("*").alias("_lines"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return lost.join(lines, same).select(
        *keys, "reason", "returns", "revenue_lost", "profit_lost", count_ratio(F.col("returns"), F.col("_lines")).alias("return_rate"))


def budget_variance(fact: DataFrame, budget: DataFrame) -> DataFrame:
    """Each month's net revenue against its budget, by store region and product category.

    Of plan lines with one id the latest counts.  Spelling variants of regions and
    categories are one; months with only sales or only a budget appear too.
    """
    keys = ["order_year", "order_month", "region", "category"]
    plan = latest_per_key(budget, "BudgetLineID").select(
        F.col("BudgetMonth").cast("date").alias("month"), F.col("Region").alias("region"), F.col("Category").alias("category"),
        F.col("BudgetRevenue").cast("decimal(18,2)").alias("budget"))
    planned = plan.where("month IS NOT NULL").select(
        F.year("month").alias("order_year"), F.month("month").alias("order_month"), "region", "category", "budget")
    sold = fact.where("order_date IS NOT NULL").groupBy(*keys).agg(F.sum("revenue_net").alias("revenue"))
    both = sold.unionByName(planned, allowMissingColumns=True).withColumns({
        "region": text.canonical(F.col("region"), text.REGIONS), "category": text.canonical(F.col("category"), text.CATEGORIES)})
    summed = both.groupBy(*keys).agg(sum_money(F.col("revenue")).alias("revenue"), sum_money(F.col("budget")).alias("budget"))
    variance = (F.col("revenue") - F.col("budget")).cast("decimal(18,2)")
    return summed.select(*keys, "revenue", "budget", variance.alias("variance"), ratio(variance, F.col("budget")).alias("variance_pct"))
