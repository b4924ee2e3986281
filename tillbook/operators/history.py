"""Customer history as dated versions with validity intervals.

Rows of one customer are ordered by ``loaded_at``; among rows loaded at the
same instant the current record (as :func:`latest_per_key` picks it) comes
last.  Consecutive rows with equal attributes (NULL equal to NULL) form one
version, which is valid from its first row's load until the next version
starts.  Exact repeats are removed first with an aggregate, so a customer
with many identical reloads costs one row per distinct record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import hot_keys
from tillbook.operators.ranking import consecutive_index
from tillbook.session import ensure_checkpoint_dir

ATTRIBUTES = ["customer_name", "segment", "tier", "country", "region", "join_date", "channel"]

HISTORY_COLUMNS = ["customer_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def _same_as_previous(window: Window) -> F.Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(window)) for c in ATTRIBUTES],
    )


def build_history(records: DataFrame, split_hot: bool | None = None) -> DataFrame:
    """Versions from staged customer rows with ``loaded_at`` (NULL ids are ignored).

    When a customer holds more than a million distinct records (or with
    ``split_hot=True``), the rows are ordered by a global sort instead of a
    window per customer, so no customer lands in a single task.
    """
    distinct = records.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *ATTRIBUTES, "loaded_at"
    ).distinct()
    if split_hot is None:
        split_hot = bool(hot_keys(distinct, "customer_id"))
    if split_hot:
        return _history_by_global_sort(distinct)
    # Within one load instant the row with the smallest attributes (NULL
    # last) is the current record, so it is placed last.
    tie_order = [F.col(c).desc_nulls_first() for c in ATTRIBUTES]
    ordered = Window.partitionBy("customer_id").orderBy(F.col("loaded_at").asc(), *tie_order)
    starts = distinct.withColumn(
        "_new", F.coalesce(~_same_as_previous(ordered), F.lit(True))
    ).where(F.col("_new"))
    by_start = Window.partitionBy("customer_id").orderBy(F.col("loaded_at").asc(), *tie_order)
    versions = starts.select(
        "customer_id", *ATTRIBUTES,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_start).alias("valid_to"),
    )
    return versions.select(*HISTORY_COLUMNS[:-1], F.col("valid_to").isNull().alias("is_current"))


def merge_history(history: DataFrame, new_records: DataFrame) -> DataFrame:
    """Merge newly loaded records into an existing history.

    Each existing version is its first row again (its attributes at
    ``valid_from``); rebuilding from those rows plus the new ones closes the
    previous current version when attributes change and adds no version when
    they do not.
    """
    starts = history.select("customer_id", *ATTRIBUTES, F.col("valid_from").alias("loaded_at"))
    return build_history(starts.unionByName(new_records.select("customer_id", *ATTRIBUTES, "loaded_at")))


def _order() -> list:
    return [F.col("customer_id"), F.col("loaded_at").asc()] + [F.col(c).desc_nulls_first() for c in ATTRIBUTES]


def _history_by_global_sort(distinct: DataFrame) -> DataFrame:
    """The same versions computed with a global sort and equi-joins on row positions."""
    ensure_checkpoint_dir(distinct.sparkSession)
    rows = consecutive_index(distinct, _order(), "_idx")
    previous = rows.select(
        F.col("customer_id").alias("_p_id"), (F.col("_idx") + 1).alias("_p_idx"),
        *[F.col(c).alias(f"_p_{c}") for c in ATTRIBUTES],
    )
    joined = rows.join(
        previous, (rows["customer_id"] == previous["_p_id"]) & (rows["_idx"] == previous["_p_idx"]), "left"
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in ATTRIBUTES])
    starts = joined.where(F.col("_p_id").isNull() | ~same).select("customer_id", *ATTRIBUTES, "loaded_at")
    numbered = consecutive_index(starts, _order(), "_s")
    following = numbered.select(
        F.col("customer_id").alias("_n_id"), (F.col("_s") - 1).alias("_n_s"), F.col("loaded_at").alias("valid_to")
    )
    versions = numbered.join(
        following, (numbered["customer_id"] == following["_n_id"]) & (numbered["_s"] == following["_n_s"]), "left"
    )
    return versions.select(
        "customer_id", *ATTRIBUTES, F.col("loaded_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
