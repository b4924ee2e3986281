"""Web archives (WARC 1.1) as a Spark data source: ``spark.read.format("warc")``.

Archives are folders of ``.warc.gz`` files with one gzip member a record.  The
writer notes each member's length in its gzip header, so a reader can step over
records.  It parses a record's headers first; a record that the pushed-down
filters reject, or whose payload the chosen columns don't need, is skipped
without inflating the rest.  Archives by other writers lack the note and are
inflated to find where a record ends.

Register it once in a session with ``register(spark)``.
"""

from __future__ import annotations

import hashlib
import struct
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import SparkSession, types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Column of a record and the header that holds it; the rest of the columns are computed.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length bigint, payload binary"
#: Files are shared out to read tasks until a task has about this many bytes.
TASK_BYTES = 64 << 20
#: A writer goes on to its next file beyond this size, so that reading stays parallel.
FILE_BYTES = 64 << 20
_HEAD = 2048
_BATCH_BYTES = 8 << 20


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _member(content: bytes, level: int) -> bytes:
    """A gzip member whose header says how long it is (extra field "sl": compressed and plain length)."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length & 0xFFFFFFFF, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _noted_length(head: bytes) -> int:
    """The member's length if its header notes one, else 0."""
    if len(head) >= 24 and head[3] & 4 and head[12:14] == b"sl":
        return struct.unpack("<I", head[16:20])[0]
    return 0


def _parse(head: bytes) -> tuple[dict[str, str], int]:
    """The WARC headers by lower-case name, and where the record's block begins."""
    end = head.index(b"\r\n\r\n")
    lines = head[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def _payload_start(block: bytes) -> tuple[int, int]:
    """Where the payload begins behind the HTTP headers, and the length that they give (-1 if none)."""
    if not block.startswith(b"HTTP/"):
        return 0, -1
    end = block.index(b"\r\n\r\n")
    for line in block[:end].split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length":
            return end + 4, int(value)
    return end + 4, -1


class _Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class WarcSource(DataSource):
    """Options: ``path``; for writing also ``level`` (gzip level, 6)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"], int(self.options.get("level", "6")))


class WarcReader(DataSourceReader):
    """Reads the columns asked for; equality filters on header columns are applied before a payload is touched."""

    def __init__(self, path: str, names: list[str]) -> None:
        self.path, self.names, self.wanted = path, names, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if name in HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        files = [f for f in fs.get_file_info(pafs.FileSelector(root, recursive=True)) if f.base_name.endswith(".warc.gz")]
        tasks, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if tasks[-1] and size + f.size > TASK_BYTES:
                tasks.append([])
                size = 0
            tasks[-1].append(f.path)
            size += f.size
        return [_Files(paths) for paths in tasks]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        types = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.names])
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as f:
                for row in self._records(f):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def _records(self, f: pa.NativeFile) -> Iterator[dict]:
        at, end = 0, f.size()
        while at < end:
            f.seek(at)
            packed = f.read(_HEAD)
            length = _noted_length(packed)
            unpacker = zlib.decompressobj(31)
            head = unpacker.decompress(packed)
            while b"\r\n\r\n" not in head and not unpacker.eof:
                head += unpacker.decompress(f.read(_HEAD))
            headers, start = _parse(head)
            row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
            accepted = all(row[name] in values for name, values in self.wanted.items())
            if length and not accepted:
                at += length
                continue
            block = [head[start:]]
            enough = length and "payload" not in self.names and b"\r\n\r\n" in block[0]
            while not unpacker.eof and not enough:
                block.append(unpacker.decompress(f.read(1 << 16)))
            at = at + length if length else f.tell() - len(unpacker.unused_data)
            if accepted:
                yield self._row(row, headers, b"".join(block), bool(enough))

    def _row(self, row: dict, headers: dict[str, str], block: bytes, cut: bool) -> dict:
        size = int(headers["content-length"])
        start, length = _payload_start(block)
        row["payload_length"] = length if length >= 0 else size - start
        if not cut:
            row["payload"] = None if row["record_type"] == "revisit" else block[start:size]
            digest = (row["payload_digest"] or "").partition(":")
            if digest[0] == "sha256" and row["payload"] is not None and hashlib.sha256(row["payload"]).hexdigest() != digest[2]:
                raise ValueError(f"payload of {row['record_id']} does not match its digest")
        return {name: row.get(name) for name in self.names}


class _Done(WriterCommitMessage):
    pass


class WarcWriter(DataSourceArrowWriter):
    """Writes a record for each row; a revisit keeps the HTTP headers and leaves the payload out.

    A task writes files under names of its own and gives them their final name
    when it is done, so a repeated task replaces its files.
    """

    def __init__(self, path: str, level: int) -> None:
        self.path, self.level = path, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, root = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(root, recursive=True)
        context, done, out = TaskContext.get(), [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{root}/part-{context.partitionId():05d}-{len(done):03d}.warc.gz"
                    done.append((f"{name}.{context.taskAttemptId()}.tmp", name))
                    out = fs.open_output_stream(done[-1][0], compression=None)
                out.write(_member(_record(row), self.level))
        if out is not None:
            out.close()
        for draft, name in done:
            fs.move(draft, name)
        return _Done()


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (
        row["payload_length"] if row.get("payload_length") is not None else len(payload))
    block = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1", *(f"{header}: {' '.join(row[name].split())}" for name, header in HEADERS.items() if row.get(name))]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"
