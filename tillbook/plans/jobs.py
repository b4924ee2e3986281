"""Runnable jobs: one function per published query, ``job(spark, tables_dir)``.

``tables_dir`` is the folder holding the raw tables as
``<name>.parquet`` (sales_txn, customer_master, product_catalog,
store_master, city_remap).  Each job returns a DataFrame; jobs whose purpose
is a side effect (writing a table) perform it and return the written result.
Reports take ``years``, the order years to show (all by default).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import labels, text
from tillbook.functions.money import money, ratio
from tillbook.operators import enrich, staging
from tillbook.plans import analytics, baskets, customer_value, marts, models, reports, restatement, variance
from tillbook.plans.model import RetailModel
from tillbook.session import join_path, shared_work_dir, stored

Years = Collection[int] | None


def _model(spark: SparkSession, tables_dir: str) -> RetailModel:
    return RetailModel.from_folder(spark, tables_dir)


# staging -----------------------------------------------------------------

def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sale lines: typed, renamed, NULL ids dropped, discounts normalized, return flag derived."""
    return _model(spark, tables_dir).sales


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customer records with the joined customer name and parsed join date."""
    return _model(spark, tables_dir).customers


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product records with cost price as money."""
    return _model(spark, tables_dir).products


def clean_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged store records with placeholder city names replaced."""
    return _model(spark, tables_dir).stores


def normalize_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line's raw discount next to its normalized fraction."""
    m = _model(spark, tables_dir)
    raw = m.raw.sales_txn.where(F.col("TransactionID").isNotNull())
    return raw.select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("DiscountPct").alias("raw_discount"),
        labels.normalize_discount(F.col("DiscountPct")).alias("discount"),
    )


def derive_return_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line's return flag, from the exact 'Y' flag or a return date."""
    return _model(spark, tables_dir).sales.select("transaction_id", "return_flag", "is_return")


def remap_store_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's raw city next to the city shown after remapping."""
    m = _model(spark, tables_dir)
    stores = staging.remap_city(m.raw.store_master.where(F.col("StoreID").isNotNull()), m.raw.city_remap)
    return stores.select(
        F.col("StoreID").alias("store_id"),
        F.col("City").alias("city_raw"),
        F.coalesce(F.col("mapped_city"), F.col("City")).alias("city"),
    )


# intermediate -------------------------------------------------------------

def customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers with their tenure band as of the reference date."""
    return _model(spark, tables_dir).customers_with_tenure


def product_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged products with tier rank and the premium flag."""
    return _model(spark, tables_dir).tiered_products


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines joined to products and stores with line economics and timing."""
    return _model(spark, tables_dir).enriched


def line_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net revenue, cost, profit, margin and discount loss per sale line."""
    m = _model(spark, tables_dir)
    return enrich.line_economics(m.sales, m.products)


def discount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale line's normalized discount and its band."""
    return _model(spark, tables_dir).sales.select(
        "transaction_id", "discount", labels.discount_band(F.col("discount")).alias("discount_band")
    )


def order_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return status, days to return, order year and month per sale line."""
    return enrich.order_timing(_model(spark, tables_dir).sales)


# marts --------------------------------------------------------------------

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` whole and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(df.columns)


def revenue_fact(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the revenue fact and write it as a table replaced whole (by order year)."""
    fact = _model(spark, tables_dir).fact
    path = target or join_path(shared_work_dir(spark, "marts"), "revenue_fact")
    return write_table(fact, path, ["order_year"])


def revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue mart by store region and category."""
    return marts.revenue_monthly(_model(spark, tables_dir).enriched)


def discount_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, discount loss, profit and margin by month, region, category and band."""
    return marts.discount_impact(_model(spark, tables_dir).enriched)


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime metrics and value tier for every customer, buyers or not."""
    return _model(spark, tables_dir).customer_revenue


def customer_value_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's lifetime net revenue and value tier."""
    return marts.value_tiers(_model(spark, tables_dir).customer_revenue)


def returns_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with lost revenue and profit and the return-window status."""
    m = _model(spark, tables_dir)
    return marts.returns_detail(m.enriched, m.tiered_products)


def customer_value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, revenue, means and shares per customer value tier."""
    return marts.customer_value_distribution(_model(spark, tables_dir).customer_revenue)


# reports ------------------------------------------------------------------

def kpi_overview(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Headline revenue, profit, margin, returns, discount loss and shipping for the business."""
    return reports.kpi_overview(_model(spark, tables_dir).fact, years=years)


def monthly_trend(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, transactions and order value per calendar month."""
    return reports.monthly_trend(_model(spark, tables_dir).fact, years=years)


def revenue_breakdown(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue and share by store region, product category and customer channel."""
    m = _model(spark, tables_dir)
    return reports.revenue_breakdown(m.fact, m.current_customers, years=years)


def category_performance(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, profit, margin, transactions and return rate per category."""
    return reports.category_performance(_model(spark, tables_dir).fact, years=years)


def region_performance(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, margin, transactions and return rate per store region."""
    return reports.region_performance(_model(spark, tables_dir).fact, years=years)


def weekday_weekend_split(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue and share on weekdays, weekends and unknown dates."""
    m = _model(spark, tables_dir)
    return reports.weekday_weekend_split(m.fact, m.calendar(), years=years)


def channel_by_month(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Each customer channel's revenue and share within each month."""
    m = _model(spark, tables_dir)
    return reports.channel_by_month(m.fact, m.current_customers, years=years)


def channel_by_region(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Each customer channel's revenue and share within each store region."""
    m = _model(spark, tables_dir)
    return reports.channel_by_region(m.fact, m.current_customers, years=years)


def category_mix_shift(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Category share of each year's revenue and its change on the year before."""
    return reports.category_mix_shift(_model(spark, tables_dir).fact, years=years)


def repeat_customer_rate(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Share of each region's buyers who bought in two or more months."""
    return reports.repeat_customer_rate(_model(spark, tables_dir).fact, years=years)


def coverage_counts(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """How much of the catalogue, geography and customer base is active."""
    m = _model(spark, tables_dir)
    return reports.coverage_counts(m.fact, m.customers, years=years)


def segment_split(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, share and order value of business and consumer customers."""
    m = _model(spark, tables_dir)
    return reports.segment_split(m.fact, m.current_customers, years=years)


def customer_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per join year, years without joiners shown as zero."""
    return reports.customer_acquisition(_model(spark, tables_dir).current_customers)


def revenue_per_customer(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue per active customer by the customer's own region."""
    m = _model(spark, tables_dir)
    return reports.revenue_per_customer(m.fact, m.current_customers, years=years)


def channel_by_loyalty(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Customers, revenue and channel share within each loyalty tier."""
    m = _model(spark, tables_dir)
    return reports.channel_by_loyalty(m.fact, m.current_customers, years=years)


def yoy_growth(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Each year's revenue against the year before."""
    return reports.yoy_growth(_model(spark, tables_dir).fact, years=years)


def seasonality(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Each month's revenue against its year's mean month and the same month a year earlier."""
    return reports.seasonality(_model(spark, tables_dir).fact, years=years)


def region_category_scorecard(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, margin, return rate, growth and rank per year, region and category."""
    return reports.region_category_scorecard(_model(spark, tables_dir).fact, years=years)


def customer_value_matrix(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Customers, revenue and order value by segment, customer region and loyalty tier."""
    m = _model(spark, tables_dir)
    return reports.customer_value_matrix(m.fact, m.current_customers, years=years)


def returns_concentration(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Returns, lost revenue and profit and share of the loss by category and region."""
    return reports.returns_concentration(_model(spark, tables_dir).fact, years=years)


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each customer: the latest loaded version."""
    return _model(spark, tables_dir).current_customers


def net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row's gross profit, shipping cost and profit after shipping."""
    return reports.net_profit(_model(spark, tables_dir).fact).select(
        "transaction_id", "gross_profit", "ship_cost", "net_profit"
    )


def revenue_monthly_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly mart with the customer's current channel added to the grain."""
    m = _model(spark, tables_dir)
    channels = stored(m.current_customers.select("customer_id", "channel"), "channels")
    # Staged lines are narrower than enriched ones, so they are the ones to be shuffled to their customers.
    sales = reports.with_customer(m.sales, channels, ["channel"], per_customer=False)
    lines = enrich.enrich_sales(sales, m.tiered_products, m.stores, keep=("channel",))
    return marts.revenue_monthly_by_customer_group(lines, ["channel"])


# analytics ----------------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per month and store region."""
    return analytics.approx_distinct_customers_monthly(_model(spark, tables_dir).fact)


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and approximate median and 90th percentile net revenue per category."""
    return analytics.order_value_quantiles(_model(spark, tables_dir).fact)


def rolling_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net revenue per store with trailing 7- and 28-day totals."""
    return analytics.rolling_store_revenue(_model(spark, tables_dir).fact)


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling products of each store region and year."""
    return analytics.top_products_by_region(_model(spark, tables_dir).fact)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer, each scored 1 to 5."""
    return analytics.rfm_scores(_model(spark, tables_dir).fact)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase-month cohort buying again in later months."""
    return analytics.cohort_retention(_model(spark, tables_dir).fact)


def customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue per customer revenue decile with cumulative share."""
    return analytics.customer_pareto(_model(spark, tables_dir).fact)


# standardization -----------------------------------------------------------

def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and standardized email, region, category and store type values."""
    m = _model(spark, tables_dir)
    def labels_of(canonical_list):
        return lambda c: text.canonical(c, canonical_list)

    customers, products, stores = m.raw.customer_master, m.raw.product_catalog, m.raw.store_master
    specs = [
        (customers, "customer_master", "CustomerID", "Email", text.standard_email),
        (customers, "customer_master", "CustomerID", "Region", labels_of(text.REGIONS)),
        (products, "product_catalog", "ProductID", "Category", labels_of(text.CATEGORIES)),
        (stores, "store_master", "StoreID", "Region", labels_of(text.REGIONS)),
        (stores, "store_master", "StoreID", "StoreType", labels_of(text.STORE_TYPES)),
    ]
    parts = [
        df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(key).alias("record_id"), F.col(col).alias("raw_value"),
            rule(F.col(col)).alias("standard_value"),
        )
        for df, table, key, col, rule in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def channel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's channel grouped as online or in-store."""
    return _model(spark, tables_dir).customers.select(
        "customer_id", "channel", labels.channel_type(F.col("channel")).alias("channel_type")
    )


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List price minus cost per product, in money and as a fraction of list price."""
    raw = _model(spark, tables_dir).raw.product_catalog.where(F.col("ProductID").isNotNull())
    priced = raw.select(
        F.col("ProductID").alias("product_id"),
        F.col("UnitPrice").cast("decimal(10,2)").alias("list_price"),
        F.col("CostPrice").cast("decimal(10,2)").alias("cost_price"),
    )
    margin = F.col("list_price") - F.col("cost_price")
    return priced.select(
        "product_id", "list_price", "cost_price",
        money(margin).alias("list_margin"),
        ratio(margin, F.col("list_price")).alias("list_margin_pct"),
    )


# models -------------------------------------------------------------------

def return_risk_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the return model on earlier lines, save it, and score the later lines."""
    m = _model(spark, tables_dir)
    model_dir = model_dir or shared_work_dir(spark, "models", "return_risk")
    scored, _ = models.return_risk(m.enriched, m.current_customers, model_dir)
    return scored


def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of buying customers from recency, frequency and value."""
    return models.customer_segments(_model(spark, tables_dir).fact)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue forecast for the twelve months after the last month with sales."""
    return models.monthly_forecast(_model(spark, tables_dir).fact)


def customer_value_prediction(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict each customer's revenue of the coming half-year; the model and its measured quality are saved."""
    model_dir = model_dir or shared_work_dir(spark, "models", "customer_value")
    fact = _model(spark, tables_dir).fact
    predicted = customer_value.predict_value(fact, model_dir)
    customer_value.save_quality(fact, customer_value.prediction_quality(predicted, fact), model_dir)
    return predicted


# comparisons ----------------------------------------------------------------

def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue and returns as known at every later month-end."""
    raw = _model(spark, tables_dir).raw.sales_txn
    last_load = raw.agg(F.max("loaded_at")).first()[0]
    return restatement.revenue_restatement(staging.clean_sales(raw, keep_loaded_at=True), F.lit(last_load))


def cross_sell_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with their lift."""
    return baskets.cross_sell(_model(spark, tables_dir).fact)


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's revenue change by volume, price, discount and product range."""
    return variance.revenue_bridge(_model(spark, tables_dir).fact)


def returns_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns and what they cost by region, product and reason."""
    m = _model(spark, tables_dir)
    return variance.returns_by_reason(m.fact, m.raw.return_notes)


def budget_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue against budget by month, region and category."""
    m = _model(spark, tables_dir)
    return variance.budget_variance(m.fact, m.raw.revenue_budget)


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar mart over the span of the sales: first to last order date."""
    sales = _model(spark, tables_dir).sales
    return marts.calendar_between(sales.agg(F.min("order_date").alias("start"), F.max("order_date").alias("end")))


def store_performance(spark: SparkSession, tables_dir: str, years: Years = None) -> DataFrame:
    """Revenue, margin, returns, revenue per square foot and regional rank per store."""
    m = _model(spark, tables_dir)
    return reports.store_performance(m.fact, m.current_stores, years=years)


def product_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed A, B or C by the revenue share carried by the products above them."""
    return analytics.product_abc(_model(spark, tables_dir).fact)
