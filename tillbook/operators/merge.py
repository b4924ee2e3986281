"""Incremental upsert of sale lines into a current-state table keyed by transaction id.

Batches are applied oldest first.  Applying a batch keeps, per transaction
id, the version with the greatest ``loaded_at`` (ties broken by the other
columns, smallest first with NULL last), so the result is the same however
the rows are split into batches, and re-applying a batch changes nothing.

The state is stored by order month (:mod:`tillbook.operators.months`), and a
batch rewrites only the months that it touches: those that its lines belong to,
and those that a corrected line leaves.  Each commit records the last batch it
includes, and a restarted run resumes after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.dedupe import latest_per_key, latest_rank
from tillbook.operators.months import MONTH, MonthlyTable, month_of
from tillbook.session import join_path

MERGED_COLUMNS = [
    "transaction_id", "order_date", "product_id", "customer_id", "store_id", "quantity",
    "unit_price", "discount", "return_date", "return_flag", "is_return", "ship_cost", "loaded_at",
]

MERGED_SCHEMA = (
    "transaction_id string, order_date date, product_id string, customer_id string, store_id string, quantity decimal(12,3), "
    "unit_price decimal(10,2), discount decimal(9,6), return_date date, return_flag int, is_return boolean, "
    "ship_cost decimal(10,2), loaded_at timestamp")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the latest loaded version (ties: smallest other columns)."""
    return latest_per_key(rows.select(MERGED_COLUMNS), "transaction_id", "loaded_at")


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day (UTC) of an instant, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


class MergeTarget:
    """A current-state table with a commit log, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self.lines = MonthlyTable(spark, join_path(self.folder, "lines"), MERGED_SCHEMA)

    def last_commit(self) -> dict | None:
        return self.lines.last_commit()

    def current(self) -> DataFrame | None:
        return None if self.last_commit() is None else self.lines.read().select(MERGED_COLUMNS)

    def _changes(self, batch: DataFrame) -> DataFrame:
        """The batch's lines that are new or later than the version held, with the month that each leaves.

        They are written once: finding them is the only step that looks at all
        transaction ids.
        """
        held = self.lines.read()
        rank = latest_rank(MERGED_COLUMNS, "transaction_id", "loaded_at")
        former = held.select(F.col("transaction_id").alias("_id"), rank.alias("_held"), F.col(MONTH).alias("left_month"))
        incoming = latest_versions(batch)
        found = incoming.join(former, incoming["transaction_id"] == former["_id"], "left").where(
            F.col("_id").isNull() | (rank < F.col("_held")))
        path = join_path(self.folder, "changes", f"v={self.lines.next_version()}")
        found.select(*MERGED_COLUMNS, month_of(F.col("order_date")).alias(MONTH), "left_month").write.mode("overwrite").parquet(path)
        return batch.sparkSession.read.parquet(path)

    def apply(self, batch_id: str, batch: DataFrame) -> None:
        """Merge one batch and commit it; months without changes keep their files."""
        changes = self._changes(batch)
        pairs = changes.select(MONTH, "left_month").distinct().collect()
        touched = {m for pair in pairs for m in pair if m is not None}
        lines = changes.drop("left_month")
        if touched & self.lines.months().keys():
            kept = self.lines.read(touched).join(changes.select("transaction_id"), "transaction_id", "left_anti")
            lines = kept.unionByName(lines)
        self.lines.replace(lines, touched, last_batch=batch_id)

    def run(self, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
        """Apply the batches from the last committed one on, in order.

        The last one is applied again, since more of its rows may have been loaded
        meanwhile; that changes nothing for the rows it already had.
        """
        commit = self.last_commit()
        done = None if commit is None else commit["last_batch"]
        for batch_id, batch in batches:
            if done is not None and batch_id < done:
                continue
            self.apply(batch_id, batch)
        return self.current()


def _midnight(day: dt.date) -> F.Column:
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def day_batches(staged: DataFrame, days_per_step: int | None = None,
                since: dt.date | None = None) -> list[tuple[str, DataFrame]]:
    """Split staged rows (with ``loaded_at``) into batches of whole UTC load days, from ``since`` on.

    The list of distinct load days (a calendar, not data) is read on the
    driver.  All pending days form one batch, so the state is rewritten once
    however many there are; ``days_per_step`` splits them into smaller ones.
    Each batch is named by its last day.
    """
    if since is not None:
        staged = staged.where(F.col("loaded_at") >= _midnight(since))
    days = sorted(r[0] for r in staged.select(utc_day(F.col("loaded_at"))).distinct().collect() if r[0] is not None)
    step = days_per_step or max(len(days), 1)
    batches = []
    for i in range(0, len(days), step):
        first, last = days[i], days[min(i + step, len(days)) - 1]
        part = staged.where(
            (F.col("loaded_at") >= _midnight(first)) & (F.col("loaded_at") < _midnight(last + dt.timedelta(days=1))))
        batches.append((last.isoformat(), part))
    return batches
