"""The monthly revenue mart over current sale lines, rebuilt month by month.

The mart remembers which version of each month's lines it was computed from, and
which product and store attributes.  A refresh compares these with what is there
now and recomputes just the months that differ, so it does not matter how many
merges, or stopped runs, lie in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import enrich
from tillbook.operators.aggregates import agg_with_distinct_counts
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.months import MONTH, MonthlyTable, month_of
from tillbook.plans import marts
from tillbook.session import join_path

SCHEMA = (
    "order_year int, order_month int, region string, category string, total_transactions bigint, total_customers bigint, "
    "revenue_gross decimal(18,2), revenue_net decimal(18,2), total_cogs decimal(18,2), gross_profit decimal(18,2), "
    "gross_profit_margin decimal(18,4), total_ship_cost decimal(18,2), revenue_lost_to_discount decimal(18,2), "
    "total_returns bigint, return_rate decimal(18,4)")


def monthly_of_current_lines(enriched: DataFrame) -> DataFrame:
    """The monthly mart of lines with one row per transaction.

    The transactions of a group are then its rows, and only the customers need
    to be told apart.
    """
    keys = marts.MONTHLY_KEYS
    agg = agg_with_distinct_counts(enriched, keys, marts.monthly_measures(), {"total_customers": "customer_id"})
    return marts.finish_monthly(agg.withColumn("total_transactions", F.col("_rows")), keys)


def _attributes(products: DataFrame, stores: DataFrame) -> DataFrame:
    """What the mart takes from products and stores: (kind, id, value)."""
    product = F.to_json(F.struct("category", "cost_price"))
    return products.select(F.lit("product_id").alias("kind"), F.col("product_id").alias("id"), product.alias("value")).union(
        stores.select(F.lit("store_id"), "store_id", F.to_json(F.struct("region"))))


class MonthlyMart:
    """The published mart, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = MonthlyTable(spark, folder, SCHEMA)

    def rows(self) -> DataFrame:
        return self.table.read().drop(MONTH)

    def _months_with_changed_attributes(self, lines: MonthlyTable, attributes: DataFrame, known: DataFrame) -> set[int]:
        changed = attributes.exceptAll(known).union(known.exceptAll(attributes)).select("kind", "id").distinct()
        out = set()
        for kind in ("product_id", "store_id"):
            ids = broadcast_if_small(changed.where(F.col("kind") == kind).select(F.col("id").alias(kind)))
            out |= {r[0] for r in lines.read().join(ids, kind, "left_semi").select(MONTH).distinct().collect()}
        return out

    def refresh(self, lines: MonthlyTable, products: DataFrame, stores: DataFrame) -> set[int]:
        """Recompute the months whose lines or attributes changed; returns them.

        ``lines`` holds one current version per transaction, ``products`` and
        ``stores`` one record per id.
        """
        commit = self.table.last_commit() or {"lines": {}, "attributes": None}
        seen, held = {int(m): v for m, v in commit["lines"].items()}, lines.months()
        stale = {m for m in seen.keys() | held.keys() if seen.get(m) != held.get(m)}
        attributes = _attributes(products, stores)
        if commit["attributes"] is not None:
            stale |= self._months_with_changed_attributes(lines, attributes, self.spark.read.parquet(commit["attributes"]))
        if stale:
            path = join_path(self.table.folder, "attributes", f"v={self.table.next_version()}")
            attributes.write.mode("overwrite").parquet(path)
            sales = lines.read(stale).drop(MONTH, "loaded_at")
            monthly = monthly_of_current_lines(enrich.enrich_sales(sales, enrich.product_tiers(products), stores))
            first_day = F.make_date("order_year", "order_month", F.lit(1))
            self.table.replace(monthly.withColumn(MONTH, month_of(first_day)), stale, lines=held, attributes=path)
        return stale
