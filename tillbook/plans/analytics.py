"""Customer and product analytics over the revenue fact.

Every query aggregates the fact first (per customer, per store-day, per
product) and works on that smaller table.  Windows are partitioned by a key
whose groups are bounded by the aggregation (days of one store, products of
one region-year, months of one cohort).  Ranks against all customers use
:mod:`tillbook.operators.ranking`, which never puts all customers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import DEFAULT_AS_OF
from tillbook.functions.money import count_ratio, money, ratio
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import strictly_beyond_counts, with_beyond_count
from tillbook.session import ensure_checkpoint_dir

# Base-2 logarithm of the registers of a distinct-count sketch.
SKETCH_BITS = 14
# Accuracy of percentile_approx: rank error at most 1/accuracy of a group.
QUANTILE_ACCURACY = 100_000


def approx_distinct_customers_monthly(fact: DataFrame, log2_registers: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct buying customers per month and store region.

    One HyperLogLog sketch per group in a single pass; with 2**14 registers the
    standard error is below 1%, and small groups are counted almost exactly.
    """
    sketch = F.hll_sketch_agg("customer_id", F.lit(log2_registers))
    return fact.groupBy("order_year", "order_month", "region").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("customers_estimate"))


def order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Line count and approximate median and 90th percentile of line net revenue per category."""
    lines = fact.where(F.col("revenue_net").isNotNull())
    q = F.percentile_approx(F.col("revenue_net").cast("double"), [0.5, 0.9], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select(
        "category", "lines",
        F.col("_q")[0].cast("double").alias("median_net"),
        F.col("_q")[1].cast("double").alias("p90_net"),
    )


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit(dt.date(1970, 1, 1)))


def rolling_store_revenue(fact: DataFrame, short_days: int = 7, long_days: int = 28) -> DataFrame:
    """Daily net revenue per store with trailing calendar-day totals."""
    daily = (
        fact.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("store_id", "order_date")
        .agg(F.sum("revenue_net").alias("_net"))
        .withColumn("_day", _day_number(F.col("order_date")))
    )
    by_store = Window.partitionBy("store_id").orderBy("_day")
    return daily.select(
        "store_id", "order_date",
        money(F.col("_net")).alias("revenue"),
        money(F.sum("_net").over(by_store.rangeBetween(-(short_days - 1), 0))).alias("trailing_7d"),
        money(F.sum("_net").over(by_store.rangeBetween(-(long_days - 1), 0))).alias("trailing_28d"),
    )


def top_products_by_region(fact: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by net revenue within each year and store region (ties share a rank)."""
    per_product = (
        fact.where(F.col("product_id").isNotNull() & F.col("order_year").isNotNull())
        .groupBy("order_year", "region", "product_id")
        .agg(F.sum("revenue_net").alias("_net"))
    )
    rank = F.rank().over(Window.partitionBy("order_year", "region").orderBy(F.col("_net").desc_nulls_last()))
    ranked = per_product.withColumn("revenue_rank", rank)
    return ranked.where(F.col("revenue_rank") <= k).select(
        "order_year", "region", "product_id", money(F.col("_net")).alias("revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def _score(n_beyond: Column, n: Column, levels: int = 5) -> Column:
    return (F.lit(1) + F.floor(F.lit(levels) * n_beyond / n)).cast("int")


def customer_summary(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Last order, recency, frequency and monetary value per buying customer."""
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("transaction_id").alias("frequency"),
        F.coalesce(F.sum("revenue_net"), F.lit(0)).alias("_monetary"),
    )
    return per_customer.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        money(F.col("_monetary")).alias("monetary"),
    )


def rfm_scores(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, each scored 1-5.

    A score is 1 + floor(5 × share of customers beyond this one): strictly
    smaller frequency or monetary value, strictly larger recency (older).
    """
    # The summary feeds three rank counts and two totals: checkpoint it once.
    ensure_checkpoint_dir(fact.sparkSession)
    summary = customer_summary(fact, as_of).checkpoint(eager=True)
    scored = with_beyond_count(summary, "frequency", "_f_less", "less")
    scored = with_beyond_count(scored, "monetary", "_m_less", "less")
    scored = with_beyond_count(scored, "recency_days", "_r_more", "greater")
    # Two scalars: the number of customers and of customers with a dated line.
    totals = summary.agg(F.count(F.lit(1)).alias("n"), F.count("recency_days").alias("n_r")).first()
    joined = scored.withColumn("_n", F.lit(totals["n"])).withColumn("_n_r", F.lit(totals["n_r"]))
    return joined.select(
        "customer_id", "last_order_date", "recency_days", "frequency", "monetary",
        F.when(F.col("recency_days").isNotNull(), _score(F.col("_r_more"), F.col("_n_r"))).alias("r_score"),
        _score(F.col("_f_less"), F.col("_n")).alias("f_score"),
        _score(F.col("_m_less"), F.col("_n")).alias("m_score"),
    )


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month, zeros included."""
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = lines.select("customer_id", _month_index(F.col("order_date")).alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"), F.max("_m").alias("_last"))
    cohorts = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"), F.max("_last").alias("_last"))
    # Cohorts are calendar months, so a window over all of them is small.
    cohorts = cohorts.withColumn("_latest", F.max("_last").over(Window.partitionBy()))
    grid = cohorts.select(
        "_c", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.col("_latest") - F.col("_c"))).alias("month_offset"),
    )
    counts = active.join(first.select("customer_id", "_c"), "customer_id").groupBy(
        "_c", (F.col("_m") - F.col("_c")).alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    out = grid.join(counts, ["_c", "month_offset"], "left")
    cohort_month = F.make_date(
        F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1)
    )
    active_n = F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint")
    return out.select(
        cohort_month.alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        active_n.alias("active_customers"),
        count_ratio(active_n, F.col("cohort_size")).alias("retention"),
    )


def customer_pareto(fact: DataFrame, deciles: int = 10) -> DataFrame:
    """Customers and revenue per revenue decile (1 = top) with cumulative share."""
    ensure_checkpoint_dir(fact.sparkSession)
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue_net"), F.lit(0)).cast("decimal(18,2)").alias("_rev")
    ).checkpoint(eager=True)
    ranked = with_beyond_count(per_customer, "_rev", "_higher", "greater")
    ranked = ranked.withColumn("_n", F.lit(per_customer.count()))
    tagged = ranked.withColumn(
        "decile", (F.lit(1) + F.floor(F.lit(deciles) * F.col("_higher") / F.col("_n"))).cast("int")
    )
    per_decile = tagged.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev")
    )
    # At most ``deciles`` rows: windows over them are bounded.
    everything = Window.partitionBy()
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_rev").over(everything)
    exact_share = F.try_divide(F.col("_rev").cast("decimal(18,2)"), total.cast("decimal(18,2)"))
    return per_decile.select(
        "decile", "customers", money(F.col("_rev")).alias("revenue"),
        ratio(F.col("_rev"), total).alias("share"),
        F.round(F.sum(exact_share).over(running), 4).cast("decimal(18,4)").alias("cumulative_share"),
    )


# Cumulative revenue share limits of the A and B product classes.
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95


def product_abc(fact: DataFrame, a_share: float = CLASS_A_SHARE, b_share: float = CLASS_B_SHARE) -> DataFrame:
    """Products classed A, B or C by how much of all revenue the products above them carry.

    A product whose strictly higher-earning products carry less than
    ``a_share`` of total revenue is 'A', less than ``b_share`` 'B', else 'C';
    equal revenues share a class.  The revenue above each product is a
    distributed prefix sum (no single-partition window over products).
    """
    ensure_checkpoint_dir(fact.sparkSession)
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("revenue_net"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
        .checkpoint(eager=True)
    )
    above = with_beyond_count(per_product, "revenue", "_above", "greater")
    sums = strictly_beyond_counts(per_product, "revenue", "greater", weight="revenue").withColumnRenamed(
        "n_beyond", "_rev_above"
    )
    total = per_product.agg(F.sum("revenue")).first()[0]
    joined = above.join(sums, "revenue", "left")
    rev_above = F.coalesce(F.col("_rev_above"), F.lit(0)).cast("decimal(18,2)")
    total_col = F.lit(total).cast("decimal(18,2)")

    def below(share: float) -> Column:
        # Exact: revenue above < share x total, compared in decimals.
        return rev_above < total_col * F.lit(str(share)).cast("decimal(6,4)")

    return joined.select(
        "product_id", "revenue",
        (F.col("_above") + 1).cast("int").alias("revenue_rank"),
        ratio(rev_above, total_col).alias("share_above"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"),
    )
