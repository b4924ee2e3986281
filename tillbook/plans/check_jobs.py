"""Data-check jobs, ``job(spark, tables_dir)``, over the raw tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import quality
from tillbook.plans import marts
from tillbook.plans.model import RetailModel
from tillbook.session import ensure_checkpoint_dir
from tillbook.sources.raw import RAW_KEYS, RAW_TABLES


def _model(spark: SparkSession, tables_dir: str) -> RetailModel:
    return RetailModel.from_folder(spark, tables_dir)


def raw_tables(m: RetailModel) -> dict[str, DataFrame]:
    """The four raw tables of a model by name."""
    return {name: m.raw.table(name) for name in RAW_TABLES}


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the raw tables that occur in more than one row."""
    m = _model(spark, tables_dir)
    return quality._union([
        quality.unique_violations(m.raw.table(t), t, key) for t, key in RAW_KEYS.items()
    ])


# Columns of the raw tables that must never be NULL.
NOT_NULL_COLUMNS = {
    "sales_txn": ["TransactionID", "ProductID", "CustomerID", "StoreID"],
    "customer_master": ["CustomerID"],
    "product_catalog": ["ProductID"],
    "store_master": ["StoreID"],
}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the declared not-null raw columns, one row per column."""
    m = _model(spark, tables_dir)
    return quality._union([
        quality.not_null_counts(m.raw.table(t), t, cols) for t, cols in NOT_NULL_COLUMNS.items()
    ])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted lists of the published marts."""
    m = _model(spark, tables_dir)
    months = quality.MONTHS
    bands = quality.DISCOUNT_BANDS
    checks = [
        (m.fact, "revenue_fact", [("order_month", months), ("discount_band", bands), ("is_return", [True, False])]),
        (marts.revenue_monthly(m.enriched), "revenue_monthly", [("order_month", months)]),
        (marts.discount_impact(m.enriched), "discount_impact", [("order_month", months), ("discount_band", bands)]),
        (m.customer_revenue, "customer_revenue", [("customer_value_tier", quality.VALUE_TIERS)]),
        (m.calendar(), "date_dimension", [("month", months), ("quarter", [1, 2, 3, 4]),
                                          ("day_of_week", list(range(7))), ("is_weekend", [True, False])]),
    ]
    return quality._union([quality.accepted_value_violations(df, t, rules) for df, t, rules in checks])


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sale lines whose product, customer or store key has no staged record."""
    m = _model(spark, tables_dir)
    parents = {"product_id": m.products, "customer_id": m.customers, "store_id": m.stores}
    parts = []
    for key, parent in parents.items():
        orphans = quality.orphan_rows(m.sales, key, parent, key)
        parts.append(orphans.select(
            "transaction_id", F.lit(key).alias("column_name"), F.col(key).alias("key_value")
        ))
    return quality._union(parts)


def check_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Staleness of each raw table at ``now`` (default: the current time)."""
    m = _model(spark, tables_dir)
    clock = F.current_timestamp() if now is None else now
    return quality.freshness(raw_tables(m), clock)


def check_discount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sale lines whose normalized discount lies outside 0 to 1."""
    s = _model(spark, tables_dir).sales
    return s.where((F.col("discount") < 0) | (F.col("discount") > 1)).select("transaction_id", "discount")


def check_negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue fact rows with negative net revenue."""
    f = _model(spark, tables_dir).fact
    return f.where(F.col("revenue_net") < 0).select("transaction_id", "revenue_net")


def check_cost_below_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold at least once at a unit price no higher than their cost."""
    e = _model(spark, tables_dir).enriched
    return (
        e.where(F.col("product_id").isNotNull() & (F.col("cost_price") >= F.col("unit_price")))
        .select("product_id")
        .distinct()
    )


def check_transaction_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue fact rows without a transaction id (none when staging works)."""
    f = _model(spark, tables_dir).fact
    return f.where(F.col("transaction_id").isNull()).select(
        "transaction_id", "customer_id", "product_id", "order_date"
    )


def check_customers_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered customers with no fact line (returned sales count as sales)."""
    m = _model(spark, tables_dir)
    buyers = m.fact.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    registered = m.customers.select("customer_id").distinct()
    return registered.join(buyers, "customer_id", "left_anti")


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table, repeats and NULL keys included."""
    return quality.row_counts(raw_tables(_model(spark, tables_dir)))


def layer_tables(m: RetailModel, enriched: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every table the declared rules name, from raw to marts."""
    e = m.enriched if enriched is None else enriched
    customer_revenue = marts.customer_revenue(m.customers_with_tenure, e)
    return {
        **{f"raw.{name}": m.raw.table(name) for name in RAW_TABLES},
        "staging_sales": m.sales,
        "staging_customers": m.customers,
        "staging_products": m.products,
        "staging_stores": m.stores,
        "intermediate_customers": m.customers_with_tenure,
        "intermediate_products": m.tiered_products,
        "intermediate_sales": e,
        "revenue_fact": marts.revenue_fact(e),
        "revenue_monthly": marts.revenue_monthly(e),
        "discount_impact": marts.discount_impact(e),
        "customer_revenue": customer_revenue,
        "returns_detail": marts.returns_detail(e, m.tiered_products),
        "date_dimension": m.calendar(),
    }


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks on the raw, staged, intermediate and mart tables.

    The enriched sale lines feed most marts; they are checkpointed once to the
    shared folder so the rule evaluations do not recompute the joins.
    """
    m = _model(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    enriched = m.enriched.checkpoint(eager=True)
    return quality.run_suite(layer_tables(m, enriched))
