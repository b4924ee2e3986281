"""Intermediate layer: customers with tenure, products with tiers, enriched sales.

``enrich_sales`` is the one wide join of the model: sale lines left-joined to
products and stores.  Both dimensions are small and fixed, so they are
broadcast after a size check and the sale lines stream through a single
map-only stage; no shuffle touches the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import (
    DEFAULT_AS_OF,
    discount_band,
    is_premium,
    tenure_band,
    tier_rank,
)
from tillbook.functions.money import RATIO, money, one
from tillbook.operators.joins import broadcast_if_small

ENRICHED_COLUMNS = [
    "transaction_id", "order_date", "return_date", "customer_id", "product_id", "store_id",
    "category", "sub_category", "brand", "tier", "cost_price", "store_type", "country", "region",
    "quantity", "unit_price", "discount", "ship_cost", "return_flag", "revenue_gross",
    "revenue_net", "cogs", "gross_profit", "gross_profit_margin", "discount_band",
    "revenue_lost_to_discount", "is_return", "days_to_return", "order_year", "order_month",
]

TENURE_COLUMNS = [
    "customer_id", "customer_name", "segment", "tier", "region", "country", "join_date",
    "channel", "tenure_band",
]

MEASURE_COLUMNS = [
    "revenue_gross", "revenue_net", "cogs", "gross_profit", "gross_profit_margin",
    "revenue_lost_to_discount",
]


def customer_tenure(customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Staged customers with ``tenure_band`` (region placed before country)."""
    return customers.select(
        "customer_id", "customer_name", "segment", "tier", "region", "country", "join_date",
        "channel", tenure_band(F.col("join_date"), as_of).alias("tenure_band"),
    )


def product_tiers(products: DataFrame) -> DataFrame:
    """Staged products with ``tier_rank`` and ``is_premium``."""
    return products.select(
        "*",
        tier_rank(F.col("tier")).alias("tier_rank"),
        is_premium(F.col("tier")).alias("is_premium"),
    )


def line_measures(p: Column, q: Column, d: Column, c: Column) -> dict[str, Column]:
    """The six line measures from price, quantity, discount and cost.

    Each comes from the unrounded inputs and is rounded once: net plus lost
    may differ from gross by a cent.  Operand types keep every product exact
    (``pq(1-d)`` is ``decimal(34,11)``).  The margin cancels q, which is exact
    for q != 0, and is NULL when ``pq(1-d)`` is 0 or NULL.
    """
    kept = one() - d
    net_unit = p * kept
    gross = p * q
    net = gross * kept
    margin_q = F.try_divide(c, net_unit)
    margin = F.when(q != 0, F.round(one() - margin_q, 4))
    return {
        "revenue_gross": money(gross),
        "revenue_net": money(net),
        "cogs": money(c * q),
        "gross_profit": money((net_unit - c) * q),
        "gross_profit_margin": margin.cast(RATIO),
        "revenue_lost_to_discount": money(gross - net),
    }


def order_timing_columns() -> dict[str, Column]:
    """Return status, days to return (returns with both dates only), order year and month."""
    return {
        "is_return": F.col("return_flag") == 1,
        "days_to_return": F.when(
            F.col("return_flag") == 1, F.datediff(F.col("return_date"), F.col("order_date"))
        ).cast("int"),
        "order_year": F.year("order_date").cast("int"),
        "order_month": F.month("order_date").cast("int"),
    }


def enrich_sales(sales: DataFrame, products: DataFrame, stores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale lines left-joined to tiered products and stores, with line economics.

    ``sales`` is staged sales, ``products`` the output of :func:`product_tiers`
    (or staged products) and ``stores`` staged stores.  A sale without a match
    keeps one row with NULL dimension columns; a repeated dimension key
    multiplies rows.  Row order is not defined.  ``keep`` names further columns
    of ``sales`` to hand on.
    """
    prod = broadcast_if_small(
        products.select(
            F.col("product_id").alias("p_product_id"), "category", "sub_category", "brand",
            "tier", "cost_price",
        )
    )
    store = broadcast_if_small(
        stores.select(F.col("store_id").alias("s_store_id"), "store_type", "country", "region")
    )
    joined = sales.join(prod, sales["product_id"] == prod["p_product_id"], "left").join(
        store, sales["store_id"] == store["s_store_id"], "left"
    )
    measures = line_measures(
        F.col("unit_price"), F.col("quantity"), F.col("discount"), F.col("cost_price")
    )
    timing = order_timing_columns()
    named = {
        **{c: F.col(c) for c in ENRICHED_COLUMNS},
        **measures,
        **timing,
        "discount_band": discount_band(F.col("discount")),
    }
    return joined.select([named[c].alias(c) for c in ENRICHED_COLUMNS] + [sales[c] for c in keep])


def line_economics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines with the six line measures (cost from a left join to products)."""
    prod = broadcast_if_small(
        products.select(F.col("product_id").alias("p_product_id"), "cost_price")
    )
    joined = sales.join(prod, sales["product_id"] == prod["p_product_id"], "left")
    m = line_measures(F.col("unit_price"), F.col("quantity"), F.col("discount"), F.col("cost_price"))
    return joined.select("transaction_id", "product_id", *[m[c].alias(c) for c in MEASURE_COLUMNS])


def order_timing(sales: DataFrame) -> DataFrame:
    t = order_timing_columns()
    return sales.select("transaction_id", *[t[c].alias(c) for c in t])

