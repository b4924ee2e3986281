"""Staging: cast, rename and clean the raw tables.

Each function takes a raw DataFrame and returns the staging shape.  Rows with
a NULL key are dropped; every other row is kept as it is, repeats included,
and text is copied byte for byte.  Dates are parsed strictly (a malformed
date fails the job, like a database cast would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.labels import is_returned, normalize_discount
from tillbook.operators.joins import broadcast_if_small

QUANTITY = T.DecimalType(12, 3)
PRICE = T.DecimalType(10, 2)
AREA = T.DecimalType(12, 3)

SALES_COLUMNS = [
    "transaction_id", "order_date", "product_id", "customer_id", "store_id", "quantity",
    "unit_price", "discount", "return_date", "return_flag", "is_return", "ship_cost",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "tier", "country", "region", "join_date", "channel",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand", "cost_price", "tier",
]
STORE_COLUMNS = [
    "store_id", "store_name", "store_type", "country", "city", "region", "open_date",
    "square_footage", "store_manager",
]


def iso_date(c) -> F.Column:
    """An ISO ``yyyy-MM-dd`` text as a date (a plain cast: strict under ANSI mode)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date")


def sales_columns(raw: DataFrame, keep_loaded_at: bool = False) -> list:
    returned = is_returned(F.col("ReturnFlag"), F.col("ReturnDate"))
    cols = [
        F.col("TransactionID").alias("transaction_id"),
        iso_date("OrderDate").alias("order_date"),
        F.col("ProductID").alias("product_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("StoreID").alias("store_id"),
        F.col("Quantity").cast(QUANTITY).alias("quantity"),
        F.col("UnitPrice").cast(PRICE).alias("unit_price"),
        normalize_discount(F.col("DiscountPct")).alias("discount"),
        iso_date("ReturnDate").alias("return_date"),
        returned.cast("int").alias("return_flag"),
        returned.alias("is_return"),
        F.col("ShipCost").cast(PRICE).alias("ship_cost"),
    ]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return cols


def clean_sales(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Raw sale lines to the 12 staging columns (``loaded_at`` kept on request)."""
    return raw.where(F.col("TransactionID").isNotNull()).select(sales_columns(raw, keep_loaded_at))


def customer_name(first, last) -> F.Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def clean_customers(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Raw customer records to the 8 staging columns."""
    cols = [
        F.col("CustomerID").alias("customer_id"),
        customer_name(F.col("FirstName"), F.col("LastName")).alias("customer_name"),
        F.col("Segment").alias("segment"),
        F.col("LoyaltyTier").alias("tier"),
        F.col("Country").alias("country"),
        F.col("Region").alias("region"),
        iso_date("JoinDate").alias("join_date"),
        F.col("Channel").alias("channel"),
    ]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return raw.where(F.col("CustomerID").isNotNull()).select(cols)


def clean_products(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Raw product records to the 7 staging columns (list price dropped)."""
    extra = [F.col("loaded_at")] if keep_loaded_at else []
    return raw.where(F.col("ProductID").isNotNull()).select(
        F.col("ProductID").alias("product_id"),
        F.col("ProductName").alias("product_name"),
        F.col("Category").alias("category"),
        F.col("SubCategory").alias("sub_category"),
        F.col("Brand").alias("brand"),
        F.col("CostPrice").cast(PRICE).alias("cost_price"),
        F.col("Tier").alias("tier"),
        *extra,
    )


def city_mapping(mapping: DataFrame) -> DataFrame:
    """One row per placeholder (the smallest name if a placeholder repeats)."""
    return (
        mapping.where(F.col("placeholder").isNotNull())
        .groupBy("placeholder")
        .agg(F.min("city").alias("mapped_city"))
    )


def remap_city(stores: DataFrame, mapping: DataFrame, city_col: str = "City") -> DataFrame:
    """Add ``mapped_city``: the mapping's name for an exact placeholder match, else NULL.

    The match uses the city text alone, case- and blank-sensitive.  The mapping
    is broadcast after a size check, so the store side is never shuffled.
    """
    m = broadcast_if_small(city_mapping(mapping))
    return stores.join(m, stores[city_col] == m["placeholder"], "left").drop("placeholder")


def clean_stores(raw: DataFrame, mapping: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Raw store records to the 9 staging columns, placeholder cities replaced."""
    stores = remap_city(raw.where(F.col("StoreID").isNotNull()), mapping)
    extra = [F.col("loaded_at")] if keep_loaded_at else []
    return stores.select(
        F.col("StoreID").alias("store_id"),
        F.col("StoreName").alias("store_name"),
        F.col("StoreType").alias("store_type"),
        F.col("Country").alias("country"),
        F.coalesce(F.col("mapped_city"), F.col("City")).alias("city"),
        F.col("Region").alias("region"),
        iso_date("OpenDate").alias("open_date"),
        F.col("SquareFootage").cast(AREA).alias("square_footage"),
        F.col("StoreManager").alias("store_manager"),
        *extra,
    )
