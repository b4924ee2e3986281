"""How figures of past months changed as late lines and corrections were loaded.

Two time axes: the month of the order, and the month-end at which the figure is
looked up.  A version of a sale line holds from the month it was loaded until
the month of the next one, so it adds its values at the first month-end and
takes them back at the later one.  Running totals of these changes give every
month-end at once, without repeating a line for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.dedupe import latest_per_key
from tillbook.operators.enrich import line_measures
from tillbook.operators.merge import MERGED_COLUMNS, utc_day


def load_month(loaded_at: F.Column) -> F.Column:
    """The first day of the month (UTC) in which a row was loaded."""
    return F.trunc(utc_day(loaded_at), "month")


def month_versions(staged: DataFrame) -> DataFrame:
    """The version of each line known at the end of each month that brought one, with ``known_from`` and ``known_until``.

    ``known_until`` is the month of the next version, NULL for the current one.
    """
    values = [c for c in MERGED_COLUMNS if c != "transaction_id"]
    version = F.struct("transaction_id", load_month(F.col("loaded_at")).alias("known_from")).alias("version")
    known = latest_per_key(staged.where("loaded_at IS NOT NULL").select(version, *values), "version")
    known = known.select("version.*", *values)
    later = Window.partitionBy("transaction_id").orderBy("known_from")
    return known.withColumn("known_until", F.lead("known_from").over(later))


def revenue_restatement(staged: DataFrame, last_load: F.Column) -> DataFrame:
    """Lines, revenue and returned revenue of each order month as known at each month-end up to ``last_load``.

    ``staged`` is staged sales with ``loaded_at``.  A month appears from the first
    month-end on at which one of its lines was known.  ``revenue_change`` compares
    with the month-end before.
    """
    net = line_measures(F.col("unit_price"), F.col("quantity"), F.col("discount"), F.lit(None).cast("decimal(10,2)"))["revenue_net"]
    versions = month_versions(staged).where("order_date IS NOT NULL").select(
        F.trunc("order_date", "month").alias("order_month"), net.alias("net"), F.when(F.col("is_return"), net).alias("returned"),
        F.explode(F.array(F.struct(F.col("known_from").alias("month"), F.lit(1).alias("sign")),
                          F.struct(F.col("known_until").alias("month"), F.lit(-1).alias("sign")))).alias("change"))
    sign = F.col("change.sign")
    changes = versions.where("change.month IS NOT NULL").groupBy("order_month", F.col("change.month").alias("month")).agg(
        F.sum(sign).alias("lines"), *(F.sum(sign * F.col(c)).alias(c) for c in ("net", "returned")),
        *(F.sum(F.when(F.col(c).isNotNull(), sign)).alias(f"n_{c}") for c in ("net", "returned")))
    # From here on there is one row for each order month and month-end.
    months = changes.groupBy("order_month").agg(F.min("month").alias("first")).select(
        "order_month", F.explode(F.sequence("first", load_month(last_load), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    month = Window.partitionBy("order_month").orderBy("month")
    so_far = month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = months.join(changes, ["order_month", "month"], "left").select(
        "order_month", "month", F.sum("lines").over(so_far).alias("lines"),
        *(F.when(F.sum(f"n_{c}").over(so_far) > 0, F.sum(c).over(so_far)).cast("decimal(18,2)").alias(name)
          for c, name in (("net", "revenue_net"), ("returned", "revenue_returned"))))
    change = (F.col("revenue_net") - F.lag("revenue_net").over(month)).cast("decimal(18,2)")
    return known.withColumn("revenue_change", change).where("lines > 0").select(
        "order_month", F.last_day("month").alias("as_of"), "lines", "revenue_net", "revenue_returned", "revenue_change")
