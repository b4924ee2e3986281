"""The landing folder: discover CSV exports, decode, parse and land them as Parquet.

Spark's file readers skip names that start with '_' or '.', but partial
exports such as ``_partial_00000.csv`` must be ingested too.  So files are
listed with ``pyarrow.fs`` (metadata only: path, size, time), the listing
becomes a DataFrame, and Spark spreads the files over tasks.  Each task reads
its files' bytes, decides UTF-8 or latin-1 for the whole file, and parses
with Arrow's CSV reader (quoted commas, doubled quotes and quoted newlines
kept; empty fields and the exact text ``NA`` are NULL).  No file content
passes through the driver.

Landed tables are written as ``<stem>.parquet/part-00000.parquet`` so that
Spark reads them by path like any table it wrote itself; a task writes to a
hidden temporary name and renames it, so a retried task never leaves a
partial file behind.
"""

from __future__ import annotations

import csv
import io
import logging
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.sources.raw import SALE_LINE_COLUMNS

# The functions below run inside Python tasks; pickling them by value means
# executors need nothing of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC_SALE_COLUMNS = ["Quantity", "UnitPrice", "DiscountPct", "ShipCost"]
NULL_TEXTS = ["", "NA"]

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), True),
])


def filesystem_for(uri: str):
    """A pyarrow filesystem and the path inside it for a folder or file URI."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = uri[len("file:"):]
        while uri.startswith("//"):
            uri = uri[1:]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Every file below ``root`` with its path relative to the root ('/' separators).

    A missing root is an error; an empty one gives no rows.  Only metadata is
    listed, as Spark does for its own file sources.
    """
    from pyarrow import fs

    filesystem, base = filesystem_for(root)
    info = filesystem.get_file_info(base)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    base = base.rstrip("/")
    prefix = root.rstrip("/")
    rows = []
    for entry in filesystem.get_file_info(fs.FileSelector(base, recursive=recursive)):
        if entry.type != fs.FileType.File:
            continue
        rel = posixpath.relpath(entry.path, base)
        rows.append((rel, prefix + "/" + rel, int(entry.size or 0), entry.mtime))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def discover_csv(spark: SparkSession, root: str) -> DataFrame:
    """Files whose name ends in '.csv' (case-sensitive) at any depth, '_' and '.' names included."""
    return list_files(spark, root).where(F.col("file_path").endswith(".csv"))


def with_stems(files: DataFrame) -> DataFrame:
    """Add ``stem`` (name without '.csv'), ``table_name`` (stem lower-cased, spaces to '_')
    and ``collision`` (another discovered file has the same stem)."""
    name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    stem = F.regexp_replace(name, r"\.csv$", "")
    shared = F.count(F.lit(1)).over(Window.partitionBy("stem")) > 1
    return (
        files.withColumn("stem", stem)
        .withColumn("table_name", F.regexp_replace(F.lower(F.col("stem")), " ", "_"))
        .withColumn("collision", shared)
    )


# --- work done inside tasks ---------------------------------------------------

def read_bytes(uri: str) -> bytes:
    filesystem, path = filesystem_for(uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()


def decode(content: bytes) -> tuple[str, str]:
    """The text of a whole file and its encoding: UTF-8 if valid, else latin-1."""
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def header_of(text: str) -> list[str]:
    for record in csv.reader(io.StringIO(text)):
        return record
    return []


def parse_csv(text: str):
    """Parse CSV text with a header into an Arrow table of strings (NULL for '' and 'NA')."""
    from pyarrow import csv as pacsv

    names = header_of(text)
    if not names:
        raise ValueError("empty file")
    return pacsv.read_csv(
        io.BytesIO(text.encode("utf-8")),
        read_options=pacsv.ReadOptions(encoding="utf8"),
        parse_options=pacsv.ParseOptions(newlines_in_values=True, double_quote=True),
        convert_options=pacsv.ConvertOptions(
            column_types={n: "string" for n in names},
            null_values=NULL_TEXTS,
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        ),
    )


def _first_line(text: str) -> str:
    line = text.split("\n", 1)[0]
    return line[:-1] if line.endswith("\r") else line


ENCODING_SCHEMA = "file_path string, encoding string, n_chars bigint, first_line string"


def _encoding_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for rel, uri in zip(batch["file_path"], batch["path"]):
            text, encoding = decode(read_bytes(uri))
            out.append((rel, encoding, len(text), _first_line(text)))
        yield pd.DataFrame(out, columns=["file_path", "encoding", "n_chars", "first_line"])


def spread(files: DataFrame, key: str = "file_path") -> DataFrame:
    """Hash the files over the task slots: files are independent units of work."""
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(n, key)


def encoding_report(files: DataFrame) -> DataFrame:
    """Per file: chosen encoding, decoded length in characters and first line."""
    return spread(files.select("file_path", "path")).mapInPandas(_encoding_batches, ENCODING_SCHEMA)


SALE_LINE_TEXT_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SALE_LINE_COLUMNS]
)


def _sale_line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rel, uri in zip(batch["file_path"], batch["path"]):
            text, _ = decode(read_bytes(uri))
            if header_of(text) != SALE_LINE_COLUMNS:
                continue
            try:
                frame = parse_csv(text).to_pandas()
            except pa.ArrowInvalid as exc:  # the conversion reports such a file as failed
                logging.getLogger(__name__).warning("%s is not readable as CSV: %s", rel, exc)
                continue
            frame.insert(0, "file_path", rel)
            yield frame[["file_path"] + SALE_LINE_COLUMNS]


def sale_lines(files: DataFrame) -> DataFrame:
    """Records of every file whose header is exactly the sale-line header.

    Text columns stay as written; the four numeric columns are parsed as
    doubles (text that is not a number becomes NULL).
    """
    text = spread(files.select("file_path", "path")).mapInPandas(_sale_line_batches, SALE_LINE_TEXT_SCHEMA)
    typed = [
        F.col(c).try_cast("double").alias(c) if c in NUMERIC_SALE_COLUMNS else F.col(c)
        for c in SALE_LINE_COLUMNS
    ]
    return text.select("file_path", *typed)


CONVERT_SCHEMA = "file_path string, rows bigint, status string, reason string"


def _typed(table):
    """Sale-line exports get numeric columns as doubles; other files stay text."""
    import pyarrow as pa

    if table.column_names != SALE_LINE_COLUMNS:
        return table
    for name in NUMERIC_SALE_COLUMNS:
        i = table.column_names.index(name)
        values = pd.to_numeric(table.column(i).to_pandas(), errors="coerce")
        table = table.set_column(i, name, pa.array(values, type=pa.float64(), from_pandas=True))
    return table


def write_table_file(table, folder_uri: str) -> None:
    """Write an Arrow table as ``<folder>/part-00000.parquet`` via a hidden temporary file."""
    import pyarrow.parquet as pq

    filesystem, folder = filesystem_for(folder_uri)
    filesystem.create_dir(folder, recursive=True)
    final = folder.rstrip("/") + "/part-00000.parquet"
    # One temporary name per attempt, so a speculative or retried attempt of
    # the same task never writes into another attempt's file.
    temporary = folder.rstrip("/") + f"/.part-00000.parquet.{uuid.uuid4().hex}.tmp"
    pq.write_table(table, temporary, filesystem=filesystem)
    filesystem.move(temporary, final)


def _convert_batches(out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rel, uri, stem in zip(batch["file_path"], batch["path"], batch["stem"]):
                try:
                    text, _ = decode(read_bytes(uri))
                    table = _typed(parse_csv(text))
                    write_table_file(table, f"{out_dir.rstrip('/')}/{stem}.parquet")
                    out.append((rel, table.num_rows, "ok", None))
                except Exception as exc:  # a bad file is reported, the others go on
                    out.append((rel, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["file_path", "rows", "status", "reason"])

    return run


def convert_to_parquet(spark: SparkSession, source_root: str, out_dir: str) -> DataFrame:
    """Convert every discovered CSV to ``<out_dir>/<stem>.parquet``; one status row per file.

    Empty files and files whose stem another discovered file shares fail
    without writing anything; a file that does not parse fails alone.
    """
    files = with_stems(discover_csv(spark, source_root))
    blocked = (F.col("size") == 0) | F.col("collision")
    reason = F.when(F.col("size") == 0, "empty file").otherwise("stem shared with another file")
    failed = files.where(blocked).select(
        "file_path", "stem", F.lit(None).cast("bigint").alias("rows"), F.lit("failed").alias("status"),
        reason.alias("reason"),
    )
    todo = spread(files.where(~blocked).select("file_path", "path", "stem"))
    done = todo.mapInPandas(_convert_batches(out_dir), CONVERT_SCHEMA)
    done = done.join(files.select("file_path", "stem"), "file_path")
    result = failed.unionByName(done)
    return result.select(
        "file_path", F.concat(F.col("stem"), F.lit(".parquet")).alias("output_name"), "rows", "status", "reason"
    )


PARQUET_SCAN_SCHEMA = "table_name string, rows bigint, columns int"


def _parquet_meta_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.dataset as ds

    for batch in batches:
        out = []
        for name, uri in zip(batch["table_name"], batch["path"]):
            filesystem, path = filesystem_for(uri)
            dataset = ds.dataset(path, filesystem=filesystem, format="parquet")
            out.append((name, dataset.count_rows(), len(dataset.schema.names)))
        yield pd.DataFrame(out, columns=["table_name", "rows", "columns"])


def parquet_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level ``*.parquet`` entry of ``folder`` as a table named by its stem.

    The name is the stem lower-cased with spaces as '_'; two entries with the
    same name are an error.  Rows and columns come from the Parquet footers.
    """
    from pyarrow import fs

    filesystem, base = filesystem_for(folder)
    if filesystem.get_file_info(base).type == fs.FileType.NotFound:
        raise FileNotFoundError(folder)
    entries = [
        e for e in filesystem.get_file_info(fs.FileSelector(base, recursive=False))
        if e.base_name.endswith(".parquet")
    ]
    names = [e.base_name[: -len(".parquet")].lower().replace(" ", "_") for e in entries]
    if len(set(names)) != len(names):
        raise ValueError("two Parquet entries map to the same table name")
    prefix = folder.rstrip("/")
    rows = [(n, prefix + "/" + e.base_name) for n, e in zip(names, entries)]
    listing = spark.createDataFrame(rows, "table_name string, path string")
    return spread(listing, "table_name").mapInPandas(_parquet_meta_batches, PARQUET_SCAN_SCHEMA)
