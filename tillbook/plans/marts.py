"""Marts: the published star schema.

Every mart is a function of the enriched sale lines (and, for customers, the
customers with tenure).  Aggregations are plain ``groupBy().agg()`` so Spark
combines map-side before shuffling; distinct counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import (
    DISCOUNT_BANDS,
    GOLD_ABOVE,
    PLATINUM_ABOVE,
    SILVER_ABOVE,
    customer_value_tier,
)
from tillbook.functions.money import (
    count_ratio,
    money,
    money_per_count,
    one_minus_ratio,
    ratio,
    rounded,
    sum_money,
)
from tillbook.operators.aggregates import agg_with_distinct_counts
from tillbook.operators.joins import broadcast_if_small

REVENUE_FACT_COLUMNS = [
    "transaction_id", "order_date", "order_year", "order_month", "customer_id", "product_id",
    "store_id", "category", "sub_category", "tier", "region", "country", "store_type",
    "discount_band", "quantity", "revenue_gross", "revenue_net", "cogs", "gross_profit",
    "gross_profit_margin", "ship_cost", "revenue_lost_to_discount", "is_return", "days_to_return",
]

MONTHLY_KEYS = ["order_year", "order_month", "region", "category"]

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def revenue_fact(enriched: DataFrame) -> DataFrame:
    """One row per enriched sale line, returns and repeats included."""
    return enriched.select(REVENUE_FACT_COLUMNS)


MONTHLY_DISTINCT = {"total_transactions": "transaction_id", "total_customers": "customer_id"}


def monthly_measures() -> list[Column]:
    """The summed and counted measures of the monthly revenue mart, for any grain."""
    return [
        sum_money(F.col("revenue_gross")).alias("revenue_gross"),
        F.sum("revenue_net").alias("_net"),
        F.sum("cogs").alias("_cogs"),
        sum_money(F.col("gross_profit")).alias("gross_profit"),
        sum_money(F.col("ship_cost")).alias("total_ship_cost"),
        sum_money(F.col("revenue_lost_to_discount")).alias("revenue_lost_to_discount"),
        F.count_if(F.col("is_return")).alias("total_returns"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def finish_monthly(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Round and name the monthly measures, with margin and return rate."""
    return agg.select(
        *keys,
        "total_transactions",
        "total_customers",
        "revenue_gross",
        F.col("_net").cast("decimal(18,2)").alias("revenue_net"),
        F.col("_cogs").cast("decimal(18,2)").alias("total_cogs"),
        "gross_profit",
        one_minus_ratio(F.col("_cogs"), F.col("_net")).alias("gross_profit_margin"),
        "total_ship_cost",
        "revenue_lost_to_discount",
        F.col("total_returns").cast("bigint").alias("total_returns"),
        count_ratio(F.col("total_returns"), F.col("_rows")).alias("return_rate"),
    )


def revenue_monthly(enriched: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Revenue, cost, customers and returns by year, month, store region and category.

    ``gross_profit_margin`` is ``1 - sum(cogs)/sum(net)``; ``return_rate`` is
    returns over rows.  NULL keys form their own groups.  ``extra_keys``
    refines the grain (for example the customer's channel).
    """
    keys = MONTHLY_KEYS + list(extra_keys or [])
    agg = agg_with_distinct_counts(enriched, keys, monthly_measures(), MONTHLY_DISTINCT)
    return finish_monthly(agg, keys)


DISCOUNT_KEYS = MONTHLY_KEYS + ["discount_band"]


def discount_measures() -> list[Column]:
    """The summed measures of the discount mart."""
    return [
        sum_money(F.col("revenue_gross")).alias("revenue_gross"),
        F.sum("revenue_net").alias("_net"),
        sum_money(F.col("revenue_lost_to_discount")).alias("revenue_lost_to_discount"),
        sum_money(F.col("gross_profit")).alias("gross_profit"),
        F.sum("cogs").alias("_cogs"),
        F.sum("discount").alias("_disc_sum"),
        F.count("discount").alias("_disc_n"),
    ]


def finish_discount(agg: DataFrame) -> DataFrame:
    """Round and name the discount measures, with margin and mean discount."""
    avg_discount = F.try_divide(
        F.col("_disc_sum").cast("decimal(20,6)"), F.col("_disc_n").cast("decimal(20,0)")
    )
    return agg.select(
        *DISCOUNT_KEYS,
        "total_transactions",
        "revenue_gross",
        F.col("_net").cast("decimal(18,2)").alias("revenue_net"),
        "revenue_lost_to_discount",
        "gross_profit",
        one_minus_ratio(F.col("_cogs"), F.col("_net")).alias("gross_profit_margin"),
        rounded(avg_discount, 4).alias("avg_discount_pct"),
    )


def discount_impact(enriched: DataFrame) -> DataFrame:
    """Revenue, discount loss, profit and margin by month, region, category and band."""
    return finish_discount(agg_with_distinct_counts(
        enriched, DISCOUNT_KEYS, discount_measures(), {"total_transactions": "transaction_id"}))


def monthly_summary(enriched: DataFrame) -> DataFrame:
    """What :func:`revenue_monthly` and :func:`discount_impact` both need, by month, region, category and band.

    The lines are summed once, and each transaction id is shuffled once: it is
    noted in which discount bands a month's transaction occurs, which gives the
    number of transactions of every band (``_band_transactions``) and of the
    month (``total_transactions``, like ``total_customers`` on each of its rows).
    """
    sums = {m: F.sum(m).alias(m) for m in
            ("revenue_gross", "revenue_net", "cogs", "gross_profit", "ship_cost", "revenue_lost_to_discount", "discount")}
    by_band = enriched.groupBy(*DISCOUNT_KEYS).agg(
        *sums.values(), F.count("discount").alias("_disc_n"), F.count_if("is_return").alias("_returns"), F.count("*").alias("_rows"))
    in_band = {b: F.max(F.col("discount_band") == b).alias(f"_b{i}") for i, b in enumerate(DISCOUNT_BANDS)}
    transactions = enriched.where("transaction_id IS NOT NULL").groupBy(*MONTHLY_KEYS, "transaction_id").agg(*in_band.values())
    counts = transactions.groupBy(*MONTHLY_KEYS).agg(
        F.count("*").alias("total_transactions"), *(F.count_if(f"_b{i}").alias(f"_b{i}") for i in range(len(in_band))))
    customers = enriched.groupBy(*MONTHLY_KEYS).agg(F.count_distinct("customer_id").alias("total_customers"))
    out = by_band
    for side in (counts, customers):
        side = side.withColumnsRenamed({k: f"_k_{k}" for k in MONTHLY_KEYS})
        out = out.join(side, [out[k].eqNullSafe(side[f"_k_{k}"]) for k in MONTHLY_KEYS], "left").drop(*(f"_k_{k}" for k in MONTHLY_KEYS))
    band_transactions = F.coalesce(*(F.when(F.col("discount_band") == b, F.col(f"_b{i}")) for i, b in enumerate(DISCOUNT_BANDS)), F.lit(0))
    return out.select(
        *by_band.columns, F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"), "total_customers",
        band_transactions.alias("_band_transactions"))


def revenue_monthly_of(summary: DataFrame) -> DataFrame:
    """:func:`revenue_monthly` from the rows of :func:`monthly_summary`."""
    agg = summary.groupBy(*MONTHLY_KEYS).agg(
        F.max("total_transactions").alias("total_transactions"), F.max("total_customers").alias("total_customers"),
        sum_money(F.col("revenue_gross")).alias("revenue_gross"), F.sum("revenue_net").alias("_net"), F.sum("cogs").alias("_cogs"),
        sum_money(F.col("gross_profit")).alias("gross_profit"), sum_money(F.col("ship_cost")).alias("total_ship_cost"),
        sum_money(F.col("revenue_lost_to_discount")).alias("revenue_lost_to_discount"),
        F.sum("_returns").alias("total_returns"), F.sum("_rows").alias("_rows"))
    return finish_monthly(agg, MONTHLY_KEYS)


def revenue_monthly_by_customer_group(lines: DataFrame, groups: list[str]) -> DataFrame:
    """:func:`revenue_monthly` with ``groups`` added to the grain, which follow from the customer (their channel).

    Lines that were joined to their customers lie together by customer id, so
    noting a customer's first line of a group counts the customers without another shuffle.
    """
    keys = MONTHLY_KEYS + groups
    first = F.row_number().over(Window.partitionBy("customer_id", *keys).orderBy("order_year")) == 1
    agg = lines.withColumn("_first", first & F.col("customer_id").isNotNull()).groupBy(*keys).agg(
        *monthly_measures(), F.count_if("_first").alias("total_customers"))
    transactions = lines.groupBy(*keys).agg(F.count_distinct("transaction_id").alias("total_transactions"))
    counts = transactions.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    return finish_monthly(agg.join(counts, [agg[k].eqNullSafe(counts[f"_k_{k}"]) for k in keys]), keys)


def discount_impact_of(summary: DataFrame) -> DataFrame:
    """:func:`discount_impact` from the rows of :func:`monthly_summary`."""
    amounts = {c: money(F.col(c)) for c in ("revenue_gross", "revenue_lost_to_discount", "gross_profit")}
    return finish_discount(summary.withColumns(amounts | {
        "total_transactions": F.col("_band_transactions"), "_net": F.col("revenue_net"), "_cogs": F.col("cogs"), "_disc_sum": F.col("discount")}))


CUSTOMER_REVENUE_KEYS = [
    "customer_id", "customer_name", "segment", "tier", "region", "country", "channel",
    "tenure_band", "join_date",
]


def sales_per_customer(enriched: DataFrame) -> DataFrame:
    """Lifetime sale totals per customer id.

    Aggregating before the join to customers lets Spark combine a heavy
    customer's lines map-side, so no task receives all of its rows.
    """
    measures = [
        F.sum("revenue_gross").alias("_gross"),
        F.sum("revenue_net").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
        F.sum("ship_cost").alias("_ship"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_return")).alias("_returns"),
    ]
    buyers = enriched.where(F.col("customer_id").isNotNull())
    return agg_with_distinct_counts(buyers, ["customer_id"], measures, {"_tx": "transaction_id"})


def customer_revenue(
    customers_with_tenure: DataFrame,
    enriched: DataFrame,
    platinum_above: float = PLATINUM_ABOVE,
    gold_above: float = GOLD_ABOVE,
    silver_above: float = SILVER_ABOVE,
) -> DataFrame:
    """Lifetime metrics for every customer, with or without sales.

    Equivalent to customers left-joined to their sale lines and grouped by
    the customer attributes: each customer row brings all its lines, so an
    exactly repeated customer row doubles sums and counts, and a customer
    without sales has one joined row (return rate 0, NULL money, 'Bronze').
    """
    per_customer = sales_per_customer(enriched)
    joined = customers_with_tenure.join(per_customer, "customer_id", "left")
    agg = joined.groupBy(*CUSTOMER_REVENUE_KEYS).agg(
        F.coalesce(F.max("_tx"), F.lit(0)).alias("total_transactions"),
        F.sum("_gross").alias("_gross"),
        F.sum("_net").alias("_net"),
        F.sum("_profit").alias("_profit"),
        F.sum("_ship").alias("_ship"),
        F.sum(F.coalesce(F.col("_rows"), F.lit(1))).alias("_rows"),
        F.sum(F.coalesce(F.col("_returns"), F.lit(0))).alias("total_returns"),
    )
    return agg.select(
        *CUSTOMER_REVENUE_KEYS,
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        money(F.col("_gross")).alias("revenue_gross"),
        money(F.col("_net")).alias("revenue_net"),
        money(F.col("_profit")).alias("gross_profit"),
        money(F.col("_ship")).alias("total_ship_cost"),
        money_per_count(F.col("_net"), F.col("total_transactions")).alias("avg_order_value"),
        count_ratio(F.col("total_returns"), F.col("_rows")).alias("return_rate"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        F.col("total_returns").cast("bigint").alias("total_returns"),
        customer_value_tier(F.col("_net"), platinum_above, gold_above, silver_above).alias(
            "customer_value_tier"
        ),
    )


def value_tiers(customer_revenue_rows: DataFrame, **thresholds) -> DataFrame:
    """customer_id, lifetime revenue_net and its value tier."""
    return customer_revenue_rows.select(
        "customer_id",
        "revenue_net",
        customer_value_tier(F.col("revenue_net"), **thresholds).alias("customer_value_tier"),
    )


RETURNS_COLUMNS = [
    "transaction_id", "order_date", "return_date", "customer_id", "product_id", "store_id",
    "region", "category", "sub_category", "tier", "quantity", "unit_price", "discount",
    "revenue_gross", "revenue_net", "cogs", "gross_profit", "days_to_return",
    "return_window_status", "revenue_lost", "gross_profit_lost",
]


def returns_detail(enriched: DataFrame, tiered_products: DataFrame, window_days: int = 30) -> DataFrame:
    """Returned lines with lost revenue and profit and the return-window status.

    Product id, category, sub-category and tier come from a second left join
    to products, so an unknown product shows NULL there and a repeated
    product id multiplies rows again.
    """
    prod = broadcast_if_small(
        tiered_products.select(
            F.col("product_id").alias("r_product_id"),
            F.col("category").alias("r_category"),
            F.col("sub_category").alias("r_sub_category"),
            F.col("tier").alias("r_tier"),
        )
    )
    returned = enriched.where(F.col("return_flag") == 1)
    joined = returned.join(prod, returned["product_id"] == prod["r_product_id"], "left")
    status = F.when(F.col("days_to_return") <= window_days, "within_return_window").otherwise(
        "return_window_expired"
    )
    return joined.select(
        "transaction_id", "order_date", "return_date", "customer_id",
        F.col("r_product_id").alias("product_id"), "store_id", "region",
        F.col("r_category").alias("category"), F.col("r_sub_category").alias("sub_category"),
        F.col("r_tier").alias("tier"), "quantity", "unit_price", "discount", "revenue_gross",
        "revenue_net", "cogs", "gross_profit", "days_to_return",
        status.alias("return_window_status"),
        F.col("revenue_net").alias("revenue_lost"),
        F.col("gross_profit").alias("gross_profit_lost"),
    )


def customer_value_distribution(customer_revenue_rows: DataFrame) -> DataFrame:
    """Customers, revenue, means and shares per customer value tier.

    The means are plain means of the customers' rounded values; the shares
    divide by totals over all tiers (a window over at most a handful of rows).
    """
    agg = customer_revenue_rows.groupBy("customer_value_tier").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("revenue_net").alias("_rev"),
        F.count("revenue_net").alias("_rev_n"),
        F.sum("total_transactions").alias("_tx"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("avg_order_value").alias("_aov"),
        F.count("avg_order_value").alias("_aov_n"),
        F.sum("return_rate").alias("_rr"),
        F.count("return_rate").alias("_rr_n"),
    )
    everything = Window.partitionBy()

    def mean(total: str, n: str, places: int, operand: str) -> Column:
        return rounded(F.try_divide(F.col(total).cast(operand), F.col(n).cast("decimal(20,0)")), places)

    return agg.select(
        "customer_value_tier",
        "total_customers",
        money(F.col("_rev")).alias("total_revenue"),
        mean("_rev", "_rev_n", 2, "decimal(18,2)").alias("avg_revenue_per_customer"),
        mean("_tx", "_rows", 1, "decimal(20,0)").alias("avg_transactions"),
        mean("_aov", "_aov_n", 2, "decimal(18,2)").alias("avg_order_value"),
        mean("_rr", "_rr_n", 4, "decimal(18,4)").alias("avg_return_rate"),
        ratio(F.col("_rev"), F.sum("_rev").over(everything)).alias("pct_of_total_revenue"),
        count_ratio(F.col("total_customers"), F.sum("total_customers").over(everything)).alias(
            "pct_of_total_customers"
        ),
    )


DATE_COLUMNS = [
    "date_day", "year", "month", "day", "quarter", "month_name", "month_short", "day_name",
    "day_of_week", "week_of_year", "is_weekend", "first_day_of_month", "last_day_of_month",
    "first_day_of_year", "first_day_of_quarter", "date_key",
]


def calendar_columns(d: Column, pad_names: bool = True) -> list[Column]:
    """Calendar attributes of a date column (Sunday is day 0, ISO week numbers)."""
    month_name = F.date_format(d, "MMMM")
    day_name = F.date_format(d, "EEEE")
    if pad_names:
        month_name = F.rpad(month_name, 9, " ")
        day_name = F.rpad(day_name, 9, " ")
    dow = (F.dayofweek(d) - 1).cast("int")
    return [
        d.alias("date_day"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
        month_name.alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        day_name.alias("day_name"),
        dow.alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
    ]


def date_dimension(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    pad_names: bool = True,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d")
    )
    return days.select(calendar_columns(F.col("d"), pad_names))



def calendar_between(bounds: DataFrame, pad_names: bool = True) -> DataFrame:
    """Calendar rows for every day between the ``start`` and ``end`` of a one-row DataFrame."""
    days = bounds.where(F.col("start").isNotNull()).select(
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("interval 1 day"))).alias("d")
    )
    return days.select(calendar_columns(F.col("d"), pad_names))
