"""Keep one record per key: the latest loaded version, ties broken by content.

The winner of each key is found with a ``min`` over a struct whose fields
encode the order (newest ``loaded_at`` first, then the other columns in
ascending order with NULL last).  ``min`` is an aggregate, so Spark reduces
each key map-side before the shuffle: a key holding a third of the table sends
one row per task, not all of its rows, to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rank(columns: list[str], key: str, order_col: str = "loaded_at") -> Column:
    """A value that is smaller for the record that :func:`latest_per_key` prefers."""
    return _order_struct(columns, key, order_col, [c for c in columns if c not in (key, order_col)])


def _order_struct(columns: list[str], key: str, order_col: str, tie_cols: list[str]) -> Column:
    fields: list[Column] = [
        F.col(order_col).isNull().alias("_o_null"),
        # Newest first: negate the instant in microseconds.
        (-F.unix_micros(F.col(order_col))).alias("_o_value"),
    ]
    for i, c in enumerate(tie_cols):
        fields.append(F.col(c).isNull().alias(f"_t{i}_null"))
        fields.append(F.col(c).alias(f"_t{i}"))
    # The tie columns are in it already, so only the others follow.
    return F.struct(*fields, *[F.col(c).alias(c) for c in columns if c != key and c not in tie_cols])


def latest_per_key(
    df: DataFrame,
    key: str,
    order_col: str = "loaded_at",
    tie_cols: list[str] | None = None,
) -> DataFrame:
    """One row per non-NULL ``key``: the greatest ``order_col``; on a tie the row whose
    ``tie_cols`` (default: all other columns in order) are smallest, NULL last.

    Values are copied unchanged and the column order is kept, so applying the
    function to its own output changes nothing.
    """
    if tie_cols is None:
        tie_cols = [c for c in df.columns if c not in (key, order_col)]
    best = F.min(_order_struct(df.columns, key, order_col, tie_cols)).alias("_best")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    held = {c: f"_t{i}" for i, c in enumerate(tie_cols) if c != key}
    return picked.select(*[F.col(key) if c == key else F.col(f"_best.{held.get(c, c)}").alias(c) for c in df.columns])


CURRENT_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "tier", "country", "region", "join_date",
    "channel", "loaded_at",
]


def current_customers(staged_customers_with_loaded_at: DataFrame) -> DataFrame:
    """The current record of each customer (staged columns plus ``loaded_at``)."""
    return latest_per_key(staged_customers_with_loaded_at.select(CURRENT_CUSTOMER_COLUMNS), "customer_id")
