"""Jobs that keep tables current as raw data changes: quarantine, upserts, history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import history, quarantine, staging
from tillbook.operators.merge import MergeTarget, day_batches, latest_versions
from tillbook.plans.model import RetailModel
from tillbook.plans.monthly_mart import MonthlyMart
from tillbook.session import ensure_checkpoint_dir, join_path, shared_work_dir


def sales_quarantine(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write clean sale lines to a staging table and failing raw rows to a quarantine table.

    Returns one row per quarantined raw row and rule it fails.
    """
    location = location or shared_work_dir(spark, "quarantine")
    m = RetailModel.from_folder(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    flagged = quarantine.rule_failures(
        m.raw.sales_txn, m.products.select("product_id"), m.customers.select("customer_id"),
        m.stores.select("store_id"),
    ).checkpoint(eager=True)
    clean, held = quarantine.split(flagged)
    staging.clean_sales(clean, keep_loaded_at=True).write.mode("overwrite").parquet(
        join_path(location, "staging_sales")
    )
    held.write.mode("overwrite").parquet(join_path(location, "quarantine"))
    written = spark.read.parquet(join_path(location, "quarantine"))
    quarantine.rule_counts(written).write.mode("overwrite").parquet(join_path(location, "rule_counts"))
    return quarantine.per_rule(written)


def last_day(target: MergeTarget) -> dt.date | None:
    """The last load day that was merged; more of it may have been loaded since."""
    commit = target.last_commit()
    return None if commit is None else dt.date.fromisoformat(commit["last_batch"])


def incremental_sales_merge(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Upsert the sale lines of all load days since the last run into a current-state table.

    The last day applied is read again, since more of it may have been loaded meanwhile.
    """
    target = MergeTarget(spark, location or shared_work_dir(spark, "merge"))
    m = RetailModel.from_folder(spark, tables_dir)
    staged = staging.clean_sales(m.raw.sales_txn, keep_loaded_at=True)
    merged = target.run(day_batches(staged, since=last_day(target)))
    return latest_versions(staged) if merged is None else merged


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, location: str | None = None,
                             days_per_step: int | None = None) -> DataFrame:
    """Keep the monthly revenue mart correct as new, corrected and late sale lines arrive.

    All load days since the last run are applied at once, or ``days_per_step``
    at a time; after each step the mart is complete, and only months with
    changed lines were rewritten.
    """
    location = location or shared_work_dir(spark, "monthly-mart")
    m = RetailModel.from_folder(spark, tables_dir)
    target = MergeTarget(spark, join_path(location, "sales"))
    mart = MonthlyMart(spark, join_path(location, "revenue_monthly"))
    # An earlier run may have stopped between its merge and its mart.
    mart.refresh(target.lines, m.current_products, m.current_stores)
    for batch in day_batches(staging.clean_sales(m.raw.sales_txn, keep_loaded_at=True), days_per_step, since=last_day(target)):
        target.apply(*batch)
        mart.refresh(target.lines, m.current_products, m.current_stores)
    return mart.rows()


def customer_history_snapshot(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Build the customer history by merging each month of loads into a history table.

    A month's records meet only the current versions.  Versions that they close
    are added to the table for good, in a partition named by the month; the
    versions still current at the end are the partition without one.
    """
    location = location or shared_work_dir(spark, "history")
    m = RetailModel.from_folder(spark, tables_dir)
    records = staging.clean_customers(m.raw.customer_master, keep_loaded_at=True)
    month = F.date_trunc("month", F.col("loaded_at"))
    months = sorted(r[0] for r in records.select(month).distinct().collect() if r[0] is not None)
    table = join_path(location, "customer_history")
    current = history.build_history(records.limit(0))
    for start in months:
        step = join_path(location, "steps", f"{start:%Y-%m}")
        history.merge_history(current, records.where(month == F.lit(start))).write.mode("overwrite").parquet(step)
        merged = spark.read.parquet(step)
        merged.where("NOT is_current").write.mode("overwrite").parquet(f"{table}/closed_in={start:%Y-%m}")
        current = merged.where("is_current")
    current.write.mode("overwrite").parquet(f"{table}/closed_in=__HIVE_DEFAULT_PARTITION__")
    return spark.read.parquet(table).select(history.HISTORY_COLUMNS)
