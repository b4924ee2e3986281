"""Stream sale-line CSV files from a landing folder as they arrive.

Spark's built-in file stream sources skip names starting with '_' or '.',
and partial exports use such names, so the folder is read through a small
streaming data source (Spark's Python data source API).  A log names every
file when it is first seen and whenever its time stamp has changed since, and the
offset counts the log's entries; so a file is taken however old its time stamp
is.  Each micro-batch covers the entries since the last one, one input partition per file.  Each file is decoded
(UTF-8, else latin-1) and parsed in the task; a file that is not a sale-line
export yields no records, and one that cannot be read yields a failure row
with its reason instead of stopping the stream.

The sink writes each micro-batch under ``batch=<id>`` with overwrite, so a
batch replayed after a restart replaces its own output.  It also notes the files
of the batch, and of a file that was read again (touched, or still being written
at first) only the latest reading counts: no record is there twice and none is lost.
"""

from __future__ import annotations

import json
import posixpath
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.landing import filesystem_for, decode, header_of, parse_csv, read_bytes
from tillbook.sources.raw import SALE_LINE_COLUMNS

# The source runs in Python workers (planning and reading); pickling this
# module by value means they need nothing of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC = {"Quantity", "UnitPrice", "DiscountPct", "ShipCost"}
STREAM_SCHEMA = (
    "kind string, file_path string, reason string, "
    + ", ".join(f"{c} string" for c in SALE_LINE_COLUMNS)
)


class _FilePartition(InputPartition):
    def __init__(self, rel: str, uri: str):
        super().__init__(json.dumps([rel, uri]))
        self.rel = rel
        self.uri = uri


def _listing(root: str) -> list[tuple[int, str, str]]:
    """(modification time in ns, relative path, uri) of every file below ``root``, in order."""
    from pyarrow import fs

    filesystem, base = filesystem_for(root)
    if filesystem.get_file_info(base).type == fs.FileType.NotFound:
        return []
    base = base.rstrip("/")
    out = []
    for entry in filesystem.get_file_info(fs.FileSelector(base, recursive=True)):
        if entry.type == fs.FileType.File:
            rel = posixpath.relpath(entry.path, base)
            out.append((int(entry.mtime_ns or 0), rel, root.rstrip("/") + "/" + rel))
    return sorted(out)


class _LandingReader(DataSourceStreamReader):
    """Hands out every file once, and again when it has changed, whatever its time or name.

    The files found at each look are written to a log before they are read, one
    numbered entry each; the stream's offset is the number of the last entry.
    """

    def __init__(self, root: str, log: str):
        self.root = root
        self.log = log
        self._read: dict[int, list] = {}  # entries never change, so each is opened once

    def _entries(self) -> dict[int, list]:
        from pyarrow import fs

        filesystem, base = filesystem_for(self.log)
        filesystem.create_dir(base, recursive=True)
        for entry in filesystem.get_file_info(fs.FileSelector(base)):
            if entry.base_name.endswith(".json") and int(entry.base_name[:-5]) not in self._read:
                with filesystem.open_input_stream(entry.path) as stream:
                    self._read[int(entry.base_name[:-5])] = json.loads(stream.read())
        return self._read

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        entries = self._entries()
        known = {(mtime, rel) for files in entries.values() for mtime, rel, _ in files}
        new = [list(file) for file in _listing(self.root) if file[:2] not in known]
        last = max(entries, default=0)
        if new:
            last += 1
            filesystem, base = filesystem_for(self.log)
            with filesystem.open_output_stream(f"{base}/{last}.tmp") as stream:
                stream.write(json.dumps(new).encode())
            filesystem.move(f"{base}/{last}.tmp", f"{base}/{last}.json")
        return {"entry": last}

    def partitions(self, start: dict, end: dict):
        entries = self._entries()
        files = {rel: uri for number in range(start["entry"] + 1, end["entry"] + 1) for _, rel, uri in entries[number]}
        return [_FilePartition(rel, uri) for rel, uri in files.items()]

    def read(self, partition: _FilePartition):
        if not partition.rel.endswith(".csv"):
            return
        yield ("file", partition.rel, None, *([None] * len(SALE_LINE_COLUMNS)))
        try:
            text, _ = decode(read_bytes(partition.uri))
            if not text:
                yield ("failed", partition.rel, "empty file", *([None] * len(SALE_LINE_COLUMNS)))
                return
            if header_of(text) != SALE_LINE_COLUMNS:
                return
            table = parse_csv(text)
        except Exception as exc:  # a bad file is recorded; the stream goes on
            yield ("failed", partition.rel, f"{type(exc).__name__}: {exc}", *([None] * len(SALE_LINE_COLUMNS)))
            return
        columns = [table.column(c).to_pylist() for c in SALE_LINE_COLUMNS]
        for values in zip(*columns):
            yield ("record", partition.rel, None, *values)

    def commit(self, end: dict) -> None:
        return None


class LandingCsvSource(DataSource):
    """``spark.readStream.format("landing_csv").load(root)``: sale-line CSV files as they land."""

    @classmethod
    def name(cls) -> str:
        return "landing_csv"

    def schema(self) -> str:
        return STREAM_SCHEMA

    def streamReader(self, schema):
        return _LandingReader(self.options["path"], self.options["log"])


def landing_stream(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Records of the CSV files below ``root``; the folder ``log`` remembers the files handed out."""
    spark.dataSource.register(LandingCsvSource)
    return spark.readStream.format("landing_csv").option("log", log).load(root)


def typed_records(batch: DataFrame) -> DataFrame:
    """Records of a batch with the four numeric columns parsed as doubles."""
    cols = [F.col(c).try_cast("double").alias(c) if c in NUMERIC else F.col(c) for c in SALE_LINE_COLUMNS]
    return batch.where(F.col("kind") == "record").select("file_path", *cols)


def start_landing_ingest(spark: SparkSession, root: str, target_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append the records of new and changed files to ``<target>/records``, failures to
    ``<target>/failures`` and the names of the files to ``<target>/files``."""
    target = target_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("kind") == "file").select("file_path").write.mode("overwrite").parquet(f"{target}/files/batch={batch_id}")
        typed_records(batch).write.mode("overwrite").parquet(f"{target}/records/batch={batch_id}")
        batch.where(F.col("kind") == "failed").select("file_path", "reason").write.mode("overwrite").parquet(
            f"{target}/failures/batch={batch_id}"
        )
        batch.unpersist()

    log = checkpoint_dir.rstrip("/") + "-files"
    writer = landing_stream(spark, root, log).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_records(spark: SparkSession, target_dir: str) -> DataFrame:
    """The records of every landed file, from its latest reading (the batch folders are partitions of one table)."""
    return _latest_reading(spark, target_dir, "records")


def landing_failures(spark: SparkSession, target_dir: str) -> DataFrame:
    """The files that cannot be read as they are now, with the reason."""
    return _latest_reading(spark, target_dir, "failures")


def _latest_reading(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    folder = target_dir.rstrip("/")
    latest = spark.read.parquet(f"{folder}/files").groupBy("file_path").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{folder}/{table}").join(latest, ["file_path", "batch"], "left_semi").drop("batch")
