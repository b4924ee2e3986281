"""Global rank counts without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  For
scores that compare each row with all others ("how many customers have a
strictly smaller value") the count is computed in three bounded steps:

1. collapse the input to its distinct values with their multiplicities (an
   aggregate, so a value repeated by a third of the rows is one row); when a
   probe proves there are few of them, one window over them finishes the job;
2. cut the value range into buckets at approximate quantiles of the distinct
   values, enough of them that each holds about 200k values (the boundaries,
   one per bucket, reach the driver), and total the
   multiplicities per bucket, giving exact offsets with a window over the
   bucket totals;
3. within each bucket, a window partitioned by bucket adds the smaller
   values' multiplicities.

The result has one row per distinct value with the exact number of rows
whose value is strictly smaller (or strictly larger).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import is_small

BUCKETS = 256
# Up to this many distinct values are ranked with a single window.
FEW_VALUES = 200_000


def _bucket_of(value: Column, bounds: list) -> Column:
    """Index of the bucket holding ``value``: the number of bounds <= value."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= value))


def strictly_beyond_counts(df: DataFrame, value: str, direction: str = "less",
                           buckets: int = BUCKETS, weight: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``value`` with ``n_beyond``: the number of rows of
    ``df`` whose value is strictly smaller (``direction='less'``) or strictly
    larger (``'greater'``).  With ``weight``, the sum of that column over those
    rows instead of their number."""
    if direction not in ("less", "greater"):
        raise ValueError(direction)
    mass = F.count(F.lit(1)) if weight is None else F.sum(weight)
    distinct = df.where(F.col(value).isNotNull()).groupBy(value).agg(mass.alias("_m"))
    order = F.col(value).asc() if direction == "less" else F.col(value).desc()
    if is_small(distinct, FEW_VALUES):
        # Few distinct values (a proven bound): one window over them is cheap.
        before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        total = F.coalesce(F.sum("_m").over(before), F.lit(0))
        return distinct.select(value, (total.cast("bigint") if weight is None else total).alias("n_beyond"))
    sortable = F.col(value).cast("double")
    # Enough buckets that each holds about FEW_VALUES distinct values.
    buckets = max(buckets, -(-distinct.count() // FEW_VALUES))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(distinct.select(sortable.alias("_v")).approxQuantile("_v", probs, 0.001)))
    tagged = distinct.withColumn("_b", _bucket_of(sortable, bounds))
    totals = tagged.groupBy("_b").agg(F.sum("_m").alias("_bt"))
    # Buckets are few: a window over all of them is bounded by ``buckets``.
    if direction == "less":
        before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        inside = Window.partitionBy("_b").orderBy(F.col(value).asc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
    else:
        before = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
        inside = Window.partitionBy("_b").orderBy(F.col(value).desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = totals.select("_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    local = tagged.select(value, "_b", F.coalesce(F.sum("_m").over(inside), F.lit(0)).alias("_in"))
    joined = local.join(F.broadcast(offsets), "_b")
    total = F.col("_off") + F.col("_in")
    return joined.select(value, (total.cast("bigint") if weight is None else total).alias("n_beyond"))


def with_beyond_count(df: DataFrame, value: str, out: str, direction: str = "less") -> DataFrame:
    """``df`` with column ``out`` = rows of ``df`` with a strictly smaller/larger value
    (NULL for a NULL value)."""
    counts = strictly_beyond_counts(df, value, direction).withColumnRenamed("n_beyond", out)
    return df.join(counts, df[value].eqNullSafe(counts[value]), "left").drop(counts[value])


def consecutive_index(df: DataFrame, order: list, name: str = "_idx") -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` = 0, 1, 2, ... in that order.

    The sort is Spark's range-partitioned sort, so a key holding a third of
    the rows is spread over many tasks.  Each row takes a per-partition
    position from ``monotonically_increasing_id``; the partition row counts
    (one row per partition) give exact offsets.  The sorted rows are
    checkpointed first so the positions never change between uses.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window over them is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    tagged = sorted_rows.withColumn("_part", part).withColumn("_local", local)
    indexed = tagged.join(F.broadcast(offsets), "_part")
    return indexed.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))
