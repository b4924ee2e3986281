"""Join helpers.

Dimension tables (products, stores, the city mapping, a calendar) are small
and fixed in size; joining them by broadcast avoids shuffling the fact table,
which keeps a hot key such as the online store from landing in one task.  The
broadcast is only requested after the table's size has been checked, with a
row-count probe that reads at most ``max_rows + 1`` rows.  Above the bound the
hint is dropped and Spark plans a shuffle join (with AQE splitting skewed
partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.landing import filesystem_for

# Largest dimension broadcast to every task (rows).
BROADCAST_MAX_ROWS = 200_000


# Probe results of this process: (plan, input files with size and time, bound) -> small.
_PROBED: dict[tuple, bool] = {}


def _input_fingerprint(df: DataFrame) -> tuple:
    """The input files of ``df`` with their size and modification time (metadata only)."""
    out = []
    for uri in sorted(df.inputFiles()):
        filesystem, path = filesystem_for(uri)
        info = filesystem.get_file_info(path)
        out.append((uri, info.size, info.mtime_ns))
    return tuple(out)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1).

    The answer is remembered for the same plan over the same unchanged input
    files, so a dimension is probed once per process, not once per query; a
    rewritten file (new size or time) is probed again.
    """
    try:
        key = (df.semanticHash(), _input_fingerprint(df), max_rows)
    except Exception:
        key = None
    if key is not None and key in _PROBED:
        return _PROBED[key]
    small = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _PROBED[key] = small
    return small


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is within the bound, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


# A key with more rows than this on the large side is joined separately.
HOT_KEY_ROWS = 1_000_000
# Most hot keys handled by the split; their dimension rows are broadcast.
MAX_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Values of ``key`` held by more than ``min_rows`` rows (at most MAX_HOT_KEYS of them).

    Counting is an aggregate over one column, combined map-side; only the few
    hot values reach the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > min_rows).orderBy(F.col("_n").desc()).limit(MAX_HOT_KEYS)
    return [r[0] for r in hot.select(key).collect()]


def join_splitting_hot_keys(large: DataFrame, small: DataFrame, large_key: str, small_key: str,
                            how: str = "left", min_rows: int = HOT_KEY_ROWS,
                            max_rows: int = BROADCAST_MAX_ROWS, find_hot: bool = True) -> DataFrame:
    """Join a large table to a keyed dimension without sending a hot key to one task.

    A small dimension is broadcast.  Otherwise the keys holding more than
    ``min_rows`` large-side rows are found; their rows join a broadcast of
    just those dimension rows, and the remaining rows join by shuffle.  The
    union equals ``large.join(small, large_key == small_key, how)`` for
    'inner', 'left', 'left_semi' and 'left_anti'.  ``find_hot=False`` skips the
    search when the large side is already aggregated per key.
    """
    def condition(left: DataFrame, right: DataFrame):
        return left[large_key] == right[small_key]

    if is_small(small, max_rows):
        right = F.broadcast(small)
        return large.join(right, condition(large, right), how)
    hot = hot_keys(large, large_key, min_rows) if find_hot else []
    if not hot:
        return large.join(small, condition(large, small), how)
    is_hot = F.col(large_key).isin(hot)
    hot_rows = large.where(is_hot)
    cold_rows = large.where(F.coalesce(~is_hot, F.lit(True)))
    hot_dim = F.broadcast(small.where(F.col(small_key).isin(hot)))
    return hot_rows.join(hot_dim, condition(hot_rows, hot_dim), how).unionByName(
        cold_rows.join(small, condition(cold_rows, small), how)
    )
