"""The retail model over one set of raw tables.

:class:`RetailModel` builds the staging, intermediate and fact DataFrames
lazily from the raw tables and hands the same plan to every mart and report,
so a job that needs several of them still reads each raw table once per
action.  Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import DEFAULT_AS_OF
from tillbook.operators import enrich, staging
from tillbook.operators.dedupe import current_customers, latest_per_key
from tillbook.plans import marts
from tillbook.sources.raw import RawTables


class RetailModel:
    """Staged, intermediate and mart DataFrames over the raw tables of a folder."""

    def __init__(self, spark: SparkSession, raw: RawTables, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "RetailModel":
        return cls(spark, RawTables(spark, folder), **kwargs)

    # staging
    @cached_property
    def sales(self) -> DataFrame:
        return staging.clean_sales(self.raw.sales_txn)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.clean_customers(self.raw.customer_master)

    @cached_property
    def products(self) -> DataFrame:
        return staging.clean_products(self.raw.product_catalog)

    @cached_property
    def stores(self) -> DataFrame:
        return staging.clean_stores(self.raw.store_master, self.raw.city_remap)

    # intermediate
    @cached_property
    def customers_with_tenure(self) -> DataFrame:
        return enrich.customer_tenure(self.customers, self.as_of)

    @cached_property
    def tiered_products(self) -> DataFrame:
        return enrich.product_tiers(self.products)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_sales(self.sales, self.tiered_products, self.stores)

    @cached_property
    def current_products(self) -> DataFrame:
        """One record per product id: the latest loaded one."""
        return latest_per_key(staging.clean_products(self.raw.product_catalog, keep_loaded_at=True), "product_id").drop("loaded_at")

    @cached_property
    def current_stores(self) -> DataFrame:
        """One record per store id: the latest loaded one."""
        stamped = staging.clean_stores(self.raw.store_master, self.raw.city_remap, keep_loaded_at=True)
        return latest_per_key(stamped, "store_id").drop("loaded_at")

    @cached_property
    def current_customers(self) -> DataFrame:
        return current_customers(staging.clean_customers(self.raw.customer_master, keep_loaded_at=True))

    # marts
    @cached_property
    def fact(self) -> DataFrame:
        return marts.revenue_fact(self.enriched)

    @cached_property
    def customer_revenue(self) -> DataFrame:
        return marts.customer_revenue(self.customers_with_tenure, self.enriched)

    def calendar(self) -> DataFrame:
        return marts.date_dimension(self.spark)
