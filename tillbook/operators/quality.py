"""Data checks: a check returns the rows or values that violate it.

Single checks (:func:`unique_violations`, :func:`not_null_counts`, ...) return
DataFrames of offenders.  :func:`run_suite` evaluates a whole rule set and
reports one row per rule.  Row rules of one table (not null, accepted values,
custom predicates) share a single aggregation pass over that table; unique
rules are one aggregation per column (combined map-side, so a hot value
sends one partial count per task); relationship rules are anti joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.labels import DISCOUNT_BANDS
from tillbook.operators.joins import join_splitting_hot_keys

# Hours after the newest load at which a table warns and errors.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

MONTHS = list(range(1, 13))
VALUE_TIERS = ["Platinum", "Gold", "Silver", "Bronze", "Prospect"]


@dataclass(frozen=True)
class Rule:
    """One declared check on one column of one table.

    ``check`` is 'unique', 'not_null', 'accepted_values', 'relationships' or
    'expression'.  For 'expression', ``violation`` is a SQL predicate that is
    true for offending rows.
    """

    table: str
    column: str
    check: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    violation: str | None = None
    name: str = field(default="")

    @property
    def label(self) -> str:
        return self.name or self.check


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- single checks -----------------------------------------------------------

def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "occurrences",
    )


def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: the number of NULL rows and pass/fail (one pass over ``df``)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = agg.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"))
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.when(F.col("null_rows") == 0, "pass").otherwise("fail").alias("status"),
    )


def accepted_value_violations(df: DataFrame, table: str, rules: list[tuple[str, list]]) -> DataFrame:
    """Values outside each column's accepted list with their row counts (NULL passes).

    All rules of the table are evaluated in one pass: each row emits the
    (column, value) pairs it violates, which are then counted.
    """
    hits = [
        F.when(
            F.col(c).isNotNull() & ~F.col(c).isin(list(values)),
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
        )
        for c, values in rules
    ]
    exploded = df.select(F.explode(F.array(*hits)).alias("hit")).where(F.col("hit").isNotNull())
    return exploded.groupBy("hit.column_name", "hit.value").agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit(table).alias("table_name"), "column_name", "value", "violations")


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no ``parent_key`` (exact comparison)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    present = child.where(F.col(key).isNotNull())
    return join_splitting_hot_keys(present, keys, key, "_parent_key", "left_anti")


def freshness(tables: dict[str, DataFrame], now, warn_hours: float = FRESHNESS_WARN_HOURS,
              error_hours: float = FRESHNESS_ERROR_HOURS, column: str = "loaded_at") -> DataFrame:
    """Newest load time, age in hours at ``now`` and pass/warn/error per table.

    An empty table has no newest load and is an error.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    parts = [
        df.agg(F.max(column).alias("newest_loaded_at")).select(F.lit(name).alias("table_name"), "newest_loaded_at")
        for name, df in tables.items()
    ]
    out = _union(parts)
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("newest_loaded_at"))) / F.lit(3_600_000_000.0)
    status = (
        F.when(F.col("newest_loaded_at").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass")
    )
    return out.withColumn("age_hours", age.cast("double")).withColumn("status", status)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows and NULL keys included."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ])


# --- rule sets -----------------------------------------------------------------

def _keys(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, "unique"), Rule(table, column, "not_null")]


def _not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in columns]


# The declared checks of the published model: keys of the raw, staged and
# intermediate tables, foreign keys of the staged sales, the column rules
# of the marts, and four custom checks.
DECLARED_RULES: list[Rule] = [
    *_keys("raw.customer_master", "CustomerID"),
    *_keys("raw.product_catalog", "ProductID"),
    *_keys("raw.sales_txn", "TransactionID"),
    *_keys("raw.store_master", "StoreID"),
    *_keys("staging_customers", "customer_id"),
    *_keys("staging_products", "product_id"),
    *_keys("staging_sales", "transaction_id"),
    Rule("staging_sales", "customer_id", "not_null"),
    Rule("staging_sales", "customer_id", "relationships", parent="staging_customers", parent_column="customer_id"),
    Rule("staging_sales", "product_id", "not_null"),
    Rule("staging_sales", "product_id", "relationships", parent="staging_products", parent_column="product_id"),
    Rule("staging_sales", "store_id", "not_null"),
    Rule("staging_sales", "store_id", "relationships", parent="staging_stores", parent_column="store_id"),
    *_keys("staging_stores", "store_id"),
    *_keys("intermediate_customers", "customer_id"),
    *_keys("intermediate_products", "product_id"),
    *_keys("intermediate_sales", "transaction_id"),
    *_keys("date_dimension", "date_key"),
    *_keys("date_dimension", "date_day"),
    *_not_null("date_dimension", "year", "month", "day", "quarter", "month_name", "month_short",
               "day_name", "day_of_week", "week_of_year", "is_weekend", "first_day_of_month",
               "last_day_of_month", "first_day_of_year", "first_day_of_quarter"),
    Rule("date_dimension", "month", "accepted_values", values=tuple(MONTHS)),
    Rule("date_dimension", "quarter", "accepted_values", values=(1, 2, 3, 4)),
    Rule("date_dimension", "day_of_week", "accepted_values", values=tuple(range(7))),
    Rule("date_dimension", "is_weekend", "accepted_values", values=(True, False)),
    *_keys("customer_revenue", "customer_id"),
    *_not_null("customer_revenue", "customer_name", "segment", "tenure_band", "total_transactions",
               "total_returns", "customer_value_tier"),
    Rule("customer_revenue", "customer_value_tier", "accepted_values", values=tuple(VALUE_TIERS)),
    *_not_null("discount_impact", "order_year", "order_month", "region", "category", "discount_band",
               "total_transactions", "revenue_gross", "revenue_net", "revenue_lost_to_discount",
               "gross_profit"),
    Rule("discount_impact", "order_month", "accepted_values", values=tuple(MONTHS)),
    Rule("discount_impact", "discount_band", "accepted_values", values=tuple(DISCOUNT_BANDS)),
    *_keys("returns_detail", "transaction_id"),
    *_not_null("returns_detail", "order_date", "return_date", "customer_id", "product_id", "store_id",
               "quantity", "unit_price", "revenue_gross", "revenue_net", "cogs", "revenue_lost"),
    *_keys("revenue_fact", "transaction_id"),
    *_not_null("revenue_fact", "order_date", "order_year", "order_month", "customer_id", "product_id",
               "store_id", "discount_band", "quantity", "revenue_gross", "revenue_net", "cogs",
               "ship_cost", "revenue_lost_to_discount", "is_return"),
    Rule("revenue_fact", "order_month", "accepted_values", values=tuple(MONTHS)),
    Rule("revenue_fact", "discount_band", "accepted_values", values=tuple(DISCOUNT_BANDS)),
    Rule("revenue_fact", "is_return", "accepted_values", values=(True, False)),
    *_not_null("revenue_monthly", "order_year", "order_month", "region", "category",
               "total_transactions", "total_customers", "revenue_gross", "revenue_net", "total_cogs",
               "gross_profit", "total_ship_cost", "revenue_lost_to_discount", "total_returns"),
    Rule("revenue_monthly", "order_month", "accepted_values", values=tuple(MONTHS)),
    Rule("staging_sales", "discount", "expression", violation="discount < 0 OR discount > 1",
         name="discount_range"),
    Rule("revenue_fact", "revenue_net", "expression", violation="revenue_net < 0",
         name="no_negative_revenue"),
    Rule("intermediate_sales", "cost_price", "expression", violation="cost_price >= unit_price",
         name="cost_below_price"),
    Rule("revenue_fact", "transaction_id", "expression", violation="transaction_id IS NULL",
         name="transaction_id_present"),
]


def _row_rule_failures(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Failure counts of the row rules of one table, in one aggregation."""
    counts = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        if r.check == "not_null":
            bad = c.isNull()
        elif r.check == "accepted_values":
            bad = c.isNotNull() & ~c.isin(list(r.values))
        else:
            bad = F.coalesce(F.expr(r.violation), F.lit(False))
        counts.append(F.count_if(bad).alias(f"r{i}"))
    agg = df.agg(*counts)
    pairs = ", ".join(
        f"'{r.column}', '{r.label}', CAST(r{i} AS BIGINT)" for i, r in enumerate(rules)
    )
    return agg.select(
        F.expr(f"stack({len(rules)}, {pairs}) AS (column_name, check_name, failures)")
    ).select(F.lit(table).alias("table_name"), "column_name", "check_name", "failures")


def _unique_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """Number of values that occur more than once (NULL ignored)."""
    dup = unique_violations(df, table, column)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"), "failures",
    )


def _relationship_failures(tables: dict[str, DataFrame], r: Rule) -> DataFrame:
    orphans = orphan_rows(tables[r.table], r.column, tables[r.parent], r.parent_column)
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
        F.lit("relationships").alias("check_name"), "failures",
    )


def run_suite(tables: dict[str, DataFrame], rules: list[Rule] = DECLARED_RULES,
              only: list[str] | None = None) -> DataFrame:
    """Evaluate ``rules`` on ``tables``: one row per rule with its failure count and status.

    ``only`` restricts the run to rules of the named tables.  A rule whose
    table is not given is skipped.
    """
    chosen = [r for r in rules if r.table in tables and (only is None or r.table in only)]
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in chosen:
        if r.check in ("not_null", "accepted_values", "expression"):
            by_table.setdefault(r.table, []).append(r)
        elif r.check == "unique":
            parts.append(_unique_failures(tables[r.table], r.table, r.column))
        elif r.check == "relationships" and r.parent in tables:
            parts.append(_relationship_failures(tables, r))
    for table, table_rules in by_table.items():
        parts.append(_row_rule_failures(tables[table], table, table_rules))
    out = _union(parts)
    return out.select(
        "table_name", "column_name", "check_name", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
