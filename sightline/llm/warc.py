"""WARC archives as a Spark data source.

Reading plans whole files into partitions of a bounded size. Filters on the
record type and the other header columns are pushed down: headers are parsed
first, and the payload of a record that no filter wants is skipped without
being decoded. Writing makes one or more files per task, each record in a gzip
member of its own with its size in the member's header, so a reader can jump
over it. Only files of tasks that succeeded are listed in the folder's index,
and readers of such a folder read those alone.

    register_warc(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Options for reading: ``payload`` (``false``: headers only). The folder may
also hold archives from elsewhere, ``.warc`` or ``.warc.gz``.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringContains, StringStartsWith, WriterCommitMessage)

#: Columns of a record that stand in its header, with the header's name.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
INDEX = "_index.json"
#: A partition of small files, and a batch of rows, end at about so many bytes.
PARTITION_BYTES, BATCH_BYTES = 128 << 20, 16 << 20
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(records: DataFrame, order: str, payload: str = "payload", min_bytes: int = 0) -> DataFrame:
    """The table with record_type and first: the smallest ``order`` among rows with the same payload.

    That row is a response and the others revisit it. Rows with payloads below
    ``min_bytes`` are all responses. A null payload counts as an empty one. Only digests are grouped. The join with
    them has the payload's size as a further key, so rows are dealt out anew
    for it, and a payload that many rows share is split between tasks.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    sized = records.withColumns({"payload_sha1": F.sha1(body), "payload_size": F.octet_length(body)})
    first = sized.groupBy("payload_sha1").agg(F.min(order).alias("first"), F.first("payload_size").alias("payload_size"))
    rows = sized.join(first, ["payload_sha1", "payload_size"])
    again = (F.col("first") < F.col(order)) & (F.col("payload_size") >= min_bytes)
    return rows.withColumns({"record_type": F.when(again, "revisit").otherwise("response"),
                             "first": F.when(again, F.col("first"))})


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(self.options["path"])


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, StringContains)) and f.attribute[0] in HEADERS \
                    and f.attribute[0] != "payload_length":
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        system, folder = fs.FileSystem.from_uri(self.path)
        found = [system.get_file_info(folder)]
        if found[0].type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(folder, recursive=True))
            listed = set()
            indexes = [f for f in found if f.base_name.endswith(INDEX)]
            for index in indexes:
                with system.open_input_stream(index.path) as source:
                    listed.update(json.loads(source.read()))
            found = [f for f in found if f.base_name.endswith((".warc", ".warc.gz"))
                     and (not indexes or f.base_name in listed)]
        planned, size = [], PARTITION_BYTES
        for f in sorted(found, key=lambda f: f.path):
            if size + f.size > PARTITION_BYTES:
                planned.append(Files([]))
                size = 0
            planned[-1].paths.append(f.path)
            size += f.size
        return planned or [Files([])]

    def accepts(self, headers: dict[str, str | None]) -> bool:
        for f in self.wanted:
            value = headers[f.attribute[0]]
            if value is None or not (
                    value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In)
                    else value.startswith(f.value) if isinstance(f, StringStartsWith) else f.value in value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as source:
                for row in read_records(source, self.accepts, self.with_payload):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)


_ARROW = pa.schema([(c, pa.string()) for c in list(HEADERS)[:-1]] + [("payload_length", pa.int64()),
                                                                      ("payload", pa.binary())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def _columns(head: bytes) -> tuple[dict[str, str | None], int]:
    """Header columns and the length of the record's block."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    found = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    if found["payload_digest"]:
        found["payload_digest"] = found["payload_digest"].rpartition(":")[2]
    if found["payload_length"] is not None:
        found["payload_length"] = int(found["payload_length"])
    return found, int(fields.get("content-length", 0))


class _Plain:
    """Bytes of an archive without compression."""

    def __init__(self, source):
        self.source = source

    def read(self, size: int) -> bytes:
        return self.source.read(size)

    def leave(self, unread: int) -> None:
        self.source.seek(self.source.tell() + unread)


class _Member:
    """Bytes of one gzip member; leave() goes to the next, by the size in the header if it has one."""

    def __init__(self, source):
        self.source, start = source, source.tell() - 2
        flags = source.read(8)[1]
        self.end = None
        if flags & 4:
            extra = source.read(struct.unpack("<H", source.read(2))[0])
            while len(extra) >= 4:
                size = struct.unpack("<H", extra[2:4])[0]
                if extra[:2] == b"sl":
                    self.end = start + struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + size:]
        for bit in (8, 16):  # a file name, a comment: up to a zero byte
            while flags & bit and source.read(1) not in (b"\0", b""):
                pass
        if flags & 2:
            source.read(2)
        self.unpack = zlib.decompressobj(-zlib.MAX_WBITS)

    def read(self, size: int) -> bytes:
        parts = []
        while size and not self.unpack.eof:
            packed = self.unpack.unconsumed_tail or self.source.read(1 << 16)
            if not packed:
                raise EOFError("the archive ends within a record")
            parts.append(self.unpack.decompress(packed, size))
            size -= len(parts[-1])
        return b"".join(parts)

    def leave(self, unread: int) -> None:
        if self.end is None:
            while self.read(1 << 20):
                pass
            self.end = self.source.tell() - len(self.unpack.unused_data) + 8
        self.source.seek(self.end)


def read_records(source, accepts, with_payload: bool) -> Iterator[dict]:
    """The accepted records of one open archive."""
    while first := source.read(2):
        if first in (b"\r\n", b"\n\r", b"\n\n"):
            continue
        if first == b"\x1f\x8b":
            record, head = _Member(source), b""
        else:
            record, head = _Plain(source), first
        while b"\r\n\r\n" not in head:
            more = record.read(1024)
            if not more:
                raise EOFError("the archive ends within a header")
            head += more
        head, _, block = head.partition(b"\r\n\r\n")
        columns, length = _columns(head)
        wanted = accepts(columns)
        columns["payload"] = None
        if wanted and with_payload and columns["record_type"] != "revisit":
            block += record.read(max(0, length - len(block)))
            unread = length - len(block)  # below zero if part of what follows was read
            block = block[:length]
            is_http = block.startswith(b"HTTP/")
            columns["payload"] = block.partition(b"\r\n\r\n")[2] if is_http else block
            record.leave(unread)
        else:
            record.leave(length - len(block))
        if wanted:
            yield columns


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes records with the columns of SCHEMA, of which any may be missing.

    Digest and length are taken from the payload where the columns are missing.
    """

    def __init__(self, path: str):
        self.path, self.job = path, uuid.uuid4().hex[:12]

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if out is None or size >= FILE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{self.job}-{uuid.uuid4().hex[:12]}.warc.gz")
                        out, size = system.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                    member = gzip_member(record_bytes(row))
                    out.write(member)
                    size += len(member)
        finally:
            if out:
                out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        names = [name for message in messages if message for name in message.names]
        with system.open_output_stream(f"{folder}/{self.job}{INDEX}") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed job stay unlisted; those whose names are known are deleted."""
        system, folder = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.names if message else ():
                system.delete_file(f"{folder}/{name}")


def record_bytes(row: dict) -> bytes:
    """One record in WARC 1.1 form; a revisit has no payload of its own."""
    payload, kind = row.get("payload") or b"", row.get("record_type") or "response"
    fields = {c: row.get(c) for c in HEADERS}
    fields["record_type"] = kind
    fields["record_id"] = fields["record_id"] or f"<urn:uuid:{uuid.uuid4()}>"
    fields["date"] = fields["date"] or "1970-01-01T00:00:00Z"
    fields["payload_digest"] = f"sha1:{fields['payload_digest'] or payload_digest(payload)}"
    if fields["payload_length"] is None:
        fields["payload_length"] = len(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if kind != "revisit":
        block += payload
    lines = ["WARC/1.1", *(f"{HEADERS[c]}: {' '.join(str(v).split())}" for c, v in fields.items() if v is not None)]
    if kind == "revisit":
        lines.append(f"WARC-Profile: {REVISIT}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member that has its own packed and unpacked size in an extra field."""
    pack = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = pack.compress(data) + pack.flush()
    sizes = struct.pack("<II", 24 + len(body) + 8, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8) + sizes
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))
