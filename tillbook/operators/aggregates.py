"""Aggregations that mix exact distinct counts with ordinary measures.

Spark evaluates several ``count(DISTINCT ...)`` in one aggregation by
expanding every input row once per distinct column plus once for the other
measures, then hashing all copies.  When the other measures are expensive
(exact decimal sums of computed line values), it is cheaper to run
them as three kinds of aggregation over the same input:

* one aggregation of the ordinary measures (combined map-side);
* one aggregation per distinct column, which reads only the grouping keys
  and that column, so the expensive measures are never computed for it;

and to join the per-group results on the grouping keys (NULL keys match
NULL keys).  Each side has one row per group, so the joins are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_with_distinct_counts(df: DataFrame, keys: list[str], measures: list[Column],
                             distinct: dict[str, str]) -> DataFrame:
    """``df.groupBy(keys).agg(measures, count_distinct(col) AS name ...)`` computed as
    separate aggregations joined on ``keys``.

    ``distinct`` maps an output name to the column whose distinct non-NULL
    values are counted.
    """
    if not keys:
        parts = ([df.agg(*measures)] if measures else []) + [
            df.agg(F.count_distinct(column).alias(name)) for name, column in distinct.items()
        ]
        return one_row(*parts)
    items = list(distinct.items())
    if measures:
        out = df.groupBy(*keys).agg(*measures)
    else:
        name, column = items.pop(0)
        out = df.groupBy(*keys).agg(F.count_distinct(column).alias(name))
    for name, column in items:
        counts = df.groupBy(*keys).agg(F.count_distinct(column).alias(name))
        renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
        condition = [out[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
        out = out.join(renamed, condition, "inner").drop(*[f"_k_{k}" for k in keys])
    return out


def one_row(*single_rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row DataFrames side by side in one row.

    The rows are stacked (each filling only its own columns) and folded with
    ``max``, which avoids a Cartesian join.
    """
    stacked = single_rows[0]
    for other in single_rows[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    columns = [c for df in single_rows for c in df.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
