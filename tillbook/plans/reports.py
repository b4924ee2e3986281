"""Report queries over the revenue fact.

Revenue is the sum of ``revenue_net`` with returned lines included; margin is
profit over revenue; average order value is revenue over distinct
transactions; return rate is returned rows over rows.  Customer attributes
(channel, segment, loyalty tier, the customer's region) come from each
customer's current record.

Shape of the plans: the fact is aggregated first, at the finest grain the
report needs, and only then joined to customers or to the calendar.  A heavy
customer or store therefore collapses map-side before any shuffle, and the
join sees one row per customer instead of one per line.  Shares divide by a
total computed with a window over the already aggregated groups, which hold
at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    count_ratio,
    money,
    money_per_count,
    ratio,
    rounded,
)
from tillbook.operators.aggregates import agg_with_distinct_counts, one_row
from tillbook.operators.joins import broadcast_if_small, join_splitting_hot_keys

WIDE = "decimal(18,2)"


def _share(value: Column, *partition: str) -> Column:
    return ratio(value, F.sum(value).over(Window.partitionBy(*partition)))


def _exact_share(value: Column, *partition: str) -> Column:
    """Unrounded share (about 20 fractional digits), for differences of shares."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return F.try_divide(value.cast(WIDE), total.cast(WIDE))


def with_customer(df: DataFrame, customers: DataFrame, columns: list[str], how: str = "left",
                   per_customer: bool = True) -> DataFrame:
    """Join customer attributes onto rows keyed by ``customer_id``.

    ``per_customer`` says the rows are already aggregated per customer (and
    perhaps a few more keys), so no key can be hot; otherwise hot customers
    are split off.
    """
    attrs = customers.select(F.col("customer_id").alias("_c_id"), *columns)
    return join_splitting_hot_keys(df, attrs, "customer_id", "_c_id", how, find_hot=not per_customer).drop("_c_id")


def kpi_overview(fact: DataFrame, years=None) -> DataFrame:
    """One row of headline figures for the whole business."""
    fact = _keep_years(fact, years)
    measures = [
        F.sum("revenue_net").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
        F.count_if(F.col("is_return")).alias("_returns"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("is_return"), F.col("revenue_net"))).alias("_lost_returns"),
        F.sum("revenue_lost_to_discount").alias("_lost_discount"),
        F.sum("ship_cost").alias("_ship"),
    ]
    agg = agg_with_distinct_counts(fact, [], measures, {"transactions": "transaction_id"})
    return agg.select(
        money(F.col("_net")).alias("revenue"),
        money(F.col("_profit")).alias("gross_profit"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        "transactions",
        money_per_count(F.col("_net"), F.col("transactions")).alias("avg_order_value"),
        count_ratio(F.col("_returns"), F.col("_rows")).alias("return_rate"),
        money(F.col("_lost_returns")).alias("revenue_lost_to_returns"),
        money(F.col("_lost_discount")).alias("revenue_lost_to_discount"),
        money(F.col("_ship")).alias("total_ship_cost"),
    )


def monthly_trend(fact: DataFrame, years=None) -> DataFrame:
    """Revenue, distinct transactions and average order value per calendar month."""
    fact = _keep_years(fact, years)
    agg = agg_with_distinct_counts(
        fact, ["order_year", "order_month"], [F.sum("revenue_net").alias("_net")],
        {"transactions": "transaction_id"},
    )
    return agg.select(
        "order_year", "order_month",
        money(F.col("_net")).alias("revenue"),
        "transactions",
        money_per_count(F.col("_net"), F.col("transactions")).alias("avg_order_value"),
    )


def revenue_per_customer_id(fact: DataFrame, *keys: str) -> DataFrame:
    """Net revenue per customer id (and ``keys``), NULL ids kept as a group."""
    return fact.groupBy(*keys, "customer_id").agg(F.sum("revenue_net").alias("_net"))


def revenue_breakdown(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Revenue and share by store region, by product category and by customer channel."""
    fact = _keep_years(fact, years)
    region = fact.groupBy(F.col("region").alias("value")).agg(F.sum("revenue_net").alias("_net"))
    category = fact.groupBy(F.col("category").alias("value")).agg(F.sum("revenue_net").alias("_net"))
    per_customer = with_customer(revenue_per_customer_id(fact), current_customers, ["channel"])
    channel = per_customer.groupBy(F.col("channel").alias("value")).agg(F.sum("_net").alias("_net"))
    parts = [
        region.select(F.lit("region").alias("dimension"), "value", "_net"),
        category.select(F.lit("category").alias("dimension"), "value", "_net"),
        channel.select(F.lit("channel").alias("dimension"), "value", "_net"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "dimension", "value",
        money(F.col("_net")).alias("revenue"),
        _share(F.col("_net"), "dimension").alias("share"),
    )


def _performance(fact: DataFrame, key: str) -> DataFrame:
    measures = [
        F.sum("revenue_net").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
        F.count_if(F.col("is_return")).alias("_returns"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    return agg_with_distinct_counts(fact, [key], measures, {"transactions": "transaction_id"})


def category_performance(fact: DataFrame, years=None) -> DataFrame:
    """Revenue, profit, margin, transactions and return rate per product category."""
    fact = _keep_years(fact, years)
    agg = _performance(fact, "category")
    return agg.select(
        "category",
        money(F.col("_net")).alias("revenue"),
        money(F.col("_profit")).alias("gross_profit"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        "transactions",
        count_ratio(F.col("_returns"), F.col("_rows")).alias("return_rate"),
    )


def region_performance(fact: DataFrame, years=None) -> DataFrame:
    """Revenue, margin, transactions and return rate per store region."""
    fact = _keep_years(fact, years)
    agg = _performance(fact, "region")
    return agg.select(
        "region",
        money(F.col("_net")).alias("revenue"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        "transactions",
        count_ratio(F.col("_returns"), F.col("_rows")).alias("return_rate"),
    )


def weekday_weekend_split(fact: DataFrame, calendar: DataFrame, years=None) -> DataFrame:
    """Revenue and share on weekends (true), weekdays (false) and unknown dates (NULL)."""
    fact = _keep_years(fact, years)
    daily = fact.groupBy("order_date").agg(F.sum("revenue_net").alias("_net"))
    days = broadcast_if_small(calendar.select(F.col("date_day"), "is_weekend"))
    joined = daily.join(days, daily["order_date"] == days["date_day"], "left")
    agg = joined.groupBy("is_weekend").agg(F.sum("_net").alias("_net"))
    return agg.select("is_weekend", money(F.col("_net")).alias("revenue"), _share(F.col("_net")).alias("share"))


def channel_by_month(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Each customer channel's revenue and share within each month."""
    fact = _keep_years(fact, years)
    per_customer = with_customer(
        revenue_per_customer_id(fact, "order_year", "order_month"), current_customers, ["channel"]
    )
    agg = per_customer.groupBy("order_year", "order_month", "channel").agg(F.sum("_net").alias("_net"))
    return agg.select(
        "order_year", "order_month", "channel",
        money(F.col("_net")).alias("revenue"),
        _share(F.col("_net"), "order_year", "order_month").alias("share"),
    )


def channel_by_region(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Each customer channel's revenue and share within each store region."""
    fact = _keep_years(fact, years)
    per_customer = with_customer(revenue_per_customer_id(fact, "region"), current_customers, ["channel"])
    agg = per_customer.groupBy("region", "channel").agg(F.sum("_net").alias("_net"))
    return agg.select(
        "region", "channel",
        money(F.col("_net")).alias("revenue"),
        _share(F.col("_net"), "region").alias("share"),
    )


def _keep_years(df: DataFrame, years) -> DataFrame:
    """Rows of the chosen order years (all rows when ``years`` is None): the report's year slicer."""
    if years is None:
        return df
    if isinstance(years, int):
        years = [years]
    return df.where(F.col("order_year").isin(list(years)))


def category_mix_shift(fact: DataFrame, years=None) -> DataFrame:
    """Category share of each year's revenue and its change on the year before.

    The comparison runs on all years; ``years`` filters the output afterwards.
    """
    agg = (
        fact.where(F.col("order_year").isNotNull())
        .groupBy("order_year", "category")
        .agg(F.sum("revenue_net").alias("_net"))
        .select("*", _exact_share(F.col("_net"), "order_year").alias("_share"))
    )
    prev = agg.select(
        (F.col("order_year") + 1).alias("p_year"), F.col("category").alias("p_category"),
        F.col("_share").alias("_prev_share"),
    )
    joined = agg.join(
        prev,
        (agg["order_year"] == prev["p_year"]) & agg["category"].eqNullSafe(prev["p_category"]),
        "left",
    )
    out = joined.select(
        "order_year", "category",
        money(F.col("_net")).alias("revenue"),
        F.round(F.col("_share"), 4).cast("decimal(18,4)").alias("share"),
        F.round(F.col("_share") - F.col("_prev_share"), 4).cast("decimal(18,4)").alias("share_change"),
    )
    return _keep_years(out, years)


def repeat_customer_rate(fact: DataFrame, years=None) -> DataFrame:
    """Share of each store region's buyers who bought in two or more distinct months."""
    fact = _keep_years(fact, years)
    # Two distinct months exist exactly when the earliest and latest differ,
    # so min and max (combined map-side) replace a distinct count.
    month = F.col("order_year") * 12 + F.col("order_month")
    per_buyer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("region", "customer_id")
        .agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    )
    agg = per_buyer.groupBy("region").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_last") > F.col("_first")).alias("repeat_buyers"),
    )
    return agg.select(
        "region", "buyers", "repeat_buyers",
        count_ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"),
    )


def coverage_counts(fact: DataFrame, staged_customers: DataFrame, years=None) -> DataFrame:
    """Distinct transactions, categories, products, countries and regions sold, and
    registered, active customers with revenue per active customer."""
    fact = _keep_years(fact, years)
    # The combinations sold are few; counting on them spares a scan of the fact for each column.
    sold = fact.select("category", "product_id", "country", "region").distinct()
    reach = sold.agg(
        F.count_distinct("category").alias("categories"), F.count_distinct("product_id").alias("products"),
        F.count_distinct("country").alias("countries"), F.count_distinct("region").alias("regions"),
    )
    transactions = fact.agg(F.count_distinct("transaction_id").alias("transactions"))
    registered = staged_customers.select("customer_id").distinct().withColumn("_registered", F.lit(True))
    buyers = revenue_per_customer_id(fact.where(F.col("customer_id").isNotNull())).withColumn(
        "_active", F.lit(True)
    )
    people = registered.join(buyers, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("registered_customers"),
        F.count_if(F.col("_active")).alias("active_customers"),
        F.sum("_net").alias("_net"),
    )
    both = one_row(transactions, reach, people)
    return both.select(
        "transactions", "categories", "products", "countries", "regions",
        "registered_customers",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        money_per_count(F.col("_net"), F.col("active_customers")).alias("revenue_per_active_customer"),
    )


def segment_split(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Revenue, share, transactions and order value per customer segment."""
    fact = _keep_years(fact, years)
    per_tx = fact.groupBy("customer_id", "transaction_id").agg(F.sum("revenue_net").alias("_net"))
    lines = with_customer(per_tx, current_customers, ["segment"], per_customer=False)
    agg = lines.groupBy("segment").agg(
        F.sum("_net").alias("_net"), F.count_distinct("transaction_id").alias("transactions")
    )
    return agg.select(
        "segment",
        money(F.col("_net")).alias("revenue"),
        _share(F.col("_net")).alias("share"),
        "transactions",
        money_per_count(F.col("_net"), F.col("transactions")).alias("avg_order_value"),
    )


def customer_acquisition(current_customers: DataFrame) -> DataFrame:
    """New customers per join year, every year between the first and last shown."""
    joined = current_customers.where(F.col("join_date").isNotNull()).select(
        F.year("join_date").alias("join_year"), "customer_id"
    )
    counts = joined.groupBy("join_year").agg(F.count_distinct("customer_id").alias("_n"))
    years = counts.agg(F.min("join_year").alias("_lo"), F.max("join_year").alias("_hi")).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("join_year")
    )
    return years.join(counts, "join_year", "left").select(
        F.col("join_year").cast("int").alias("join_year"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("new_customers"),
    )


def revenue_per_customer(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Revenue per active customer by the customer's own region."""
    fact = _keep_years(fact, years)
    lines = with_customer(revenue_per_customer_id(fact), current_customers, ["region"], "inner")
    agg = lines.groupBy("region").agg(
        F.sum("_net").alias("_net"), F.count_distinct("customer_id").alias("active_customers")
    )
    return agg.select(
        "region",
        money(F.col("_net")).alias("revenue"),
        "active_customers",
        money_per_count(F.col("_net"), F.col("active_customers")).alias("revenue_per_customer"),
    )


def channel_by_loyalty(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Customers, revenue and channel share within each loyalty tier."""
    fact = _keep_years(fact, years)
    lines = with_customer(revenue_per_customer_id(fact), current_customers, ["tier", "channel"], "inner")
    agg = lines.groupBy("tier", "channel").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("_net").alias("_net")
    )
    return agg.select(
        "tier", "channel", "customers",
        money(F.col("_net")).alias("revenue"),
        _share(F.col("_net"), "tier").alias("share"),
    )


def yearly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per order year (lines with a year only)."""
    return (
        fact.where(F.col("order_year").isNotNull())
        .groupBy("order_year")
        .agg(F.sum("revenue_net").alias("_net"))
    )


def _growth(current: Column, prior: Column) -> Column:
    return ratio(current - prior, prior)


def yoy_growth(fact: DataFrame, years=None) -> DataFrame:
    """Each year's revenue against the year before (a gap is not bridged)."""
    yearly = yearly_revenue(fact)
    prev = yearly.select((F.col("order_year") + 1).alias("order_year"), F.col("_net").alias("_prior"))
    out = yearly.join(prev, "order_year", "left").select(
        "order_year",
        money(F.col("_net")).alias("revenue"),
        money(F.col("_prior")).alias("prior_revenue"),
        _growth(F.col("_net"), F.col("_prior")).alias("growth"),
    )
    return _keep_years(out, years)


def seasonality(fact: DataFrame, years=None) -> DataFrame:
    """Month revenue over its year's mean month, and growth on the same month a year before."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(F.sum("revenue_net").alias("_net"))
    )
    in_year = Window.partitionBy("order_year")
    # revenue / (year total / months) == revenue * months / year total, exactly;
    # months count those with a revenue, as a mean of monthly revenues does.
    scaled = (F.col("_net").cast(WIDE) * F.count("_net").over(in_year).cast("decimal(4,0)")).cast(
        "decimal(20,2)"
    )
    with_index = monthly.select(
        "*", ratio(scaled, F.sum("_net").over(in_year), operand="decimal(20,2)").alias("seasonal_index")
    )
    prev = monthly.select(
        (F.col("order_year") + 1).alias("order_year"), "order_month", F.col("_net").alias("_prior")
    )
    out = with_index.join(prev, ["order_year", "order_month"], "left").select(
        "order_year", "order_month",
        money(F.col("_net")).alias("revenue"),
        "seasonal_index",
        _growth(F.col("_net"), F.col("_prior")).alias("same_month_growth"),
    )
    return _keep_years(out, years)


def region_category_scorecard(fact: DataFrame, years=None) -> DataFrame:
    """Revenue, margin, return rate, growth and revenue rank per year, store region and category."""
    agg = (
        fact.where(F.col("order_year").isNotNull())
        .groupBy("order_year", "region", "category")
        .agg(
            F.sum("revenue_net").alias("_net"),
            F.sum("gross_profit").alias("_profit"),
            F.count_if(F.col("is_return")).alias("_returns"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    prev = agg.select(
        (F.col("order_year") + 1).alias("p_year"), F.col("region").alias("p_region"),
        F.col("category").alias("p_category"), F.col("_net").alias("_prior"),
    )
    joined = agg.join(
        prev,
        (agg["order_year"] == prev["p_year"])
        & agg["region"].eqNullSafe(prev["p_region"])
        & agg["category"].eqNullSafe(prev["p_category"]),
        "left",
    )
    rank = F.rank().over(Window.partitionBy("order_year").orderBy(F.col("_net").desc_nulls_last()))
    out = joined.select(
        "order_year", "region", "category",
        money(F.col("_net")).alias("revenue"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        count_ratio(F.col("_returns"), F.col("_rows")).alias("return_rate"),
        _growth(F.col("_net"), F.col("_prior")).alias("growth"),
        rank.cast("int").alias("revenue_rank"),
    )
    return _keep_years(out, years)


def customer_value_matrix(fact: DataFrame, current_customers: DataFrame, years=None) -> DataFrame:
    """Customers, revenue, revenue per customer and order value by segment, customer region and tier.

    Customers per group come from the customer records alone (buyers or
    not); revenue and transactions come from the fact, pre-aggregated per
    customer and transaction and joined to the records with hot customers
    split off.  The two per-group results are joined on the group keys.
    """
    fact = _keep_years(fact, years)
    keys = ["segment", "region", "tier"]
    people = current_customers.select("customer_id", *keys)
    per_tx = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_id").agg(
        F.sum("revenue_net").alias("_net")
    )
    attrs = people.select(F.col("customer_id").alias("_c_id"), *keys)
    lines = join_splitting_hot_keys(per_tx, attrs, "customer_id", "_c_id", "inner").drop("_c_id")
    money_part = agg_with_distinct_counts(lines, keys, [F.sum("_net").alias("_net")], {"_tx": "transaction_id"})
    counts = people.groupBy(*keys).agg(F.count_distinct("customer_id").alias("customers"))
    renamed = money_part.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "_net", "_tx")
    joined = counts.join(renamed, [counts[k].eqNullSafe(renamed[f"_m_{k}"]) for k in keys], "left")
    return joined.select(
        *keys, "customers",
        money(F.col("_net")).alias("revenue"),
        money_per_count(F.col("_net"), F.col("customers")).alias("revenue_per_customer"),
        money_per_count(F.col("_net"), F.col("_tx")).alias("avg_order_value"),
    )


def returns_concentration(fact: DataFrame, years=None) -> DataFrame:
    """Returns, return rate, lost revenue and profit, and share of all lost revenue
    by category and store region."""
    fact = _keep_years(fact, years)
    agg = fact.groupBy("category", "region").agg(
        F.count_if(F.col("is_return")).alias("returns"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("is_return"), F.col("revenue_net"))).alias("_lost"),
        F.sum(F.when(F.col("is_return"), F.col("gross_profit"))).alias("_profit_lost"),
    )
    return agg.select(
        "category", "region",
        F.col("returns").cast("bigint").alias("returns"),
        count_ratio(F.col("returns"), F.col("_rows")).alias("return_rate"),
        money(F.col("_lost")).alias("revenue_lost"),
        money(F.col("_profit_lost")).alias("profit_lost"),
        _share(F.col("_lost")).alias("share_of_loss"),
    )


def net_profit(fact: DataFrame) -> DataFrame:
    """Fact rows with ``net_profit`` = gross profit - shipping (NULL shipping is 0)."""
    np_ = money(F.col("gross_profit") - F.coalesce(F.col("ship_cost"), F.lit(0).cast("decimal(10,2)")))
    return fact.select("*", np_.alias("net_profit"))



def store_performance(fact: DataFrame, current_stores: DataFrame, years=None) -> DataFrame:
    """Revenue, margin, returns and revenue per square foot of every current store,
    with its revenue rank within its region.

    The fact is aggregated per store first; stores without lines show zero
    lines and NULL money.  The rank window is partitioned by region, whose
    size is bounded by the number of stores.
    """
    fact = _keep_years(fact, years)
    measures = [
        F.sum("revenue_net").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
        F.count_if(F.col("is_return")).alias("_returns"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    per_store = agg_with_distinct_counts(
        fact.where(F.col("store_id").isNotNull()), ["store_id"], measures, {"transactions": "transaction_id"}
    )
    joined = current_stores.join(per_store, "store_id", "left")
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("_net").desc_nulls_last()))
    return joined.select(
        "store_id", "store_name", "store_type", "region", "country", "city", "square_footage",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        money(F.col("_net")).alias("revenue"),
        ratio(F.col("_profit"), F.col("_net")).alias("gross_profit_margin"),
        count_ratio(F.col("_returns"), F.col("_rows")).alias("return_rate"),
        rounded(F.try_divide(F.col("_net").cast("decimal(18,2)"), F.col("square_footage")), 2).alias(
            "revenue_per_sqft"
        ),
        rank.cast("int").alias("region_rank"),
    )
