"""Split raw sale lines into clean rows and quarantined rows with the rules they fail.

Every raw row gets the list of rule names it fails in one pass: the parent
keys are attached with left joins against distinct key sets (products and
stores broadcast after a size check; customers by a shuffle join in which
hot keys are joined separately through a broadcast).  Rows with an empty list are clean; the others are
quarantined unchanged.  Each raw row lands in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import normalize_discount
from tillbook.operators.joins import join_splitting_hot_keys

# Rule names in the order they are reported.
RULES = [
    "null_transaction_id", "null_product_id", "null_customer_id", "null_store_id",
    "unknown_product_id", "unknown_customer_id", "unknown_store_id", "discount_out_of_range",
]


def _known(df: DataFrame, raw_key: str, keys: DataFrame, flag: str) -> DataFrame:
    present = keys.select(F.col(keys.columns[0]).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
    return join_splitting_hot_keys(df, present, raw_key, f"_{flag}_key", "left").drop(f"_{flag}_key")


def rule_failures(raw_sales: DataFrame, product_keys: DataFrame, customer_keys: DataFrame,
                  store_keys: DataFrame) -> DataFrame:
    """Raw sale lines with ``failed_rules``: the names of the rules each row fails."""
    flagged = _known(raw_sales, "ProductID", product_keys, "_has_product")
    flagged = _known(flagged, "CustomerID", customer_keys, "_has_customer")
    flagged = _known(flagged, "StoreID", store_keys, "_has_store")
    d = normalize_discount(F.col("DiscountPct"))
    checks: dict[str, Column] = {
        "null_transaction_id": F.col("TransactionID").isNull(),
        "null_product_id": F.col("ProductID").isNull(),
        "null_customer_id": F.col("CustomerID").isNull(),
        "null_store_id": F.col("StoreID").isNull(),
        "unknown_product_id": F.col("ProductID").isNotNull() & F.col("_has_product").isNull(),
        "unknown_customer_id": F.col("CustomerID").isNotNull() & F.col("_has_customer").isNull(),
        "unknown_store_id": F.col("StoreID").isNotNull() & F.col("_has_store").isNull(),
        "discount_out_of_range": F.coalesce((d < 0) | (d > 1), F.lit(False)),
    }
    failed = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in RULES]))
    return flagged.select(*raw_sales.columns, failed.alias("failed_rules"))


def split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean raw rows, quarantined raw rows with their rule names)."""
    clean = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = flagged.where(F.size("failed_rules") > 0)
    return clean, quarantined


def per_rule(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined raw row and rule it fails."""
    return quarantined.select("TransactionID", F.explode("failed_rules").alias("rule"))


def rule_counts(quarantined: DataFrame) -> DataFrame:
    return per_rule(quarantined).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
