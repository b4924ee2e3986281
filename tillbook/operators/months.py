"""A table stored by month, of which an update rewrites only the months it touches.

Each written month lies in ``data/v=<version>/month=<yyyymm>``; rows without a
month are month 0.  A commit file names the version that holds each month, so
readers see either the table before an update or the table after it, and a run
that stops part-way leaves at most an uncommitted version, which the next run
overwrites.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.session import join_path
from tillbook.sources.landing import filesystem_for

MONTH = "month"


def month_of(date: Column) -> Column:
    """The month of a date as yyyymm; 0 for NULL."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0)).cast("int")


class MonthlyTable:
    """A table with the columns of ``schema`` (as in CREATE TABLE) in one folder per month and version, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = T.StructType.fromDDL(schema)
        self._made: set[int] = set()

    def last_commit(self) -> dict | None:
        """The newest commit: version, months (each with the version that holds it), and what the writer noted."""
        from pyarrow import fs

        filesystem, base = filesystem_for(join_path(self.folder, "commits"))
        if filesystem.get_file_info(base).type == fs.FileType.NotFound:
            return None
        names = [e.base_name for e in filesystem.get_file_info(fs.FileSelector(base))]
        versions = [int(n[:-len(".json")]) for n in names if n.endswith(".json") and not n.startswith(".")]
        if not versions:
            return None
        with filesystem.open_input_stream(f"{base}/{max(versions)}.json") as stream:
            return json.loads(stream.read().decode("utf-8"))

    def months(self) -> dict[int, int]:
        """The version that holds each month."""
        return {int(m): v for m, v in (self.last_commit() or {"months": {}})["months"].items()}

    def _path(self, month: int, version: int) -> str:
        return join_path(self.folder, "data", f"v={version}", f"{MONTH}={month}")

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The committed rows with their ``month``; ``only`` some months, whose files alone are then read."""
        held = {m: v for m, v in self.months().items() if only is None or m in only}
        schema = T.StructType([*self.schema.fields, T.StructField(MONTH, T.IntegerType())])
        if not held:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", join_path(self.folder, "data"))
        return reader.parquet(*(self._path(m, v) for m, v in sorted(held.items()))).select(schema.names)

    def next_version(self) -> int:
        commit = self.last_commit()
        return 0 if commit is None else commit["version"] + 1

    def replace(self, rows: DataFrame, months: Collection[int], **notes) -> None:
        """Commit ``rows`` (with ``month``) as the whole content of ``months``; a month left without rows disappears.

        ``notes`` are kept in the commit.  Months that this run wrote before and
        now replaced are removed.
        """
        before, version = self.months(), self.next_version()
        after = {m: v for m, v in before.items() if m not in months}
        if months:
            path = join_path(self.folder, "data", f"v={version}")
            # Rebalancing gives a month as many files as its size needs, and splits a large one.
            rows.hint("rebalance", F.col(MONTH)).write.mode("overwrite").partitionBy(MONTH).parquet(path)
            after |= {m: version for m in self._written(path)}
        filesystem, base = filesystem_for(join_path(self.folder, "commits"))
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/.{version}.json.tmp") as stream:
            stream.write(json.dumps({"version": version, "months": after, **notes}).encode("utf-8"))
        filesystem.move(f"{base}/.{version}.json.tmp", f"{base}/{version}.json")
        self._made.add(version)
        for month, old in before.items():
            if old in self._made and after.get(month) != old:
                filesystem.delete_dir(filesystem_for(self._path(month, old))[1])

    @staticmethod
    def _written(path: str) -> list[int]:
        from pyarrow import fs

        filesystem, base = filesystem_for(path)
        names = [e.base_name for e in filesystem.get_file_info(fs.FileSelector(base))]
        return [int(n.removeprefix(f"{MONTH}=")) for n in names if n.startswith(f"{MONTH}=")]
