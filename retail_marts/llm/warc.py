"""WARC archives as a Spark data source, with copied payloads stored once.

``write`` deduplicates payloads in Spark and writes one compressed member per
record; each member says how long it is, so a reader can step over it.
``read`` plans a partition per file, takes filters on a record's type, id and
address down to the parser, reads headers first, and inflates a payload only if
the record passes and the payload is asked for.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

#: Payloads shorter than this are stored each time.
LEAST_SHARED = 100
#: Compressed bytes after which a task begins another file.
FILE_BYTES = 256 << 20
#: Bytes inflated to look for a record's headers, and more if they don't suffice.
HEADER_BYTES = 4096

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "Payload-Length",
}
SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Lists the files of finished writes, so that those of failed tasks are never read.
MANIFEST = "manifest-"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


def one_line(value: object) -> str:
    return " ".join(str(value).split())


def member(record: dict) -> bytes:
    """One record as a gzip member whose extra field holds its own length."""
    payload = record["payload"] or b""
    http = b"" if record["record_type"] == "revisit" else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = [f"{name}: {one_line(record[key])}" for key, name in HEADERS.items() if record[key] is not None]
    fields += [f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if record["record_type"] == "revisit":
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    data = ("WARC/1.1\r\n" + "\r\n".join(fields) + "\r\n\r\n").encode() + http + payload + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, 32 + len(body), len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = FileSystem.from_uri(self.folder)
        system.create_dir(root)
        files, out = [], None
        for batch in iterator:
            for row in range(batch.num_rows):
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{root}/{files[-1]}", compression=None)
                out.write(member({name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = FileSystem.from_uri(self.folder)
        system.create_dir(root)
        with system.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay out of any manifest and are never read."""


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            key = one.attribute[0] if isinstance(one, EqualTo | In) and len(one.attribute) == 1 else None
            if key in ("record_type", "record_id", "target_uri"):
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.wanted[key] = self.wanted.get(key, values) & values
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        system, root = FileSystem.from_uri(self.folder)
        found = system.get_file_info(FileSelector(root))
        manifests = [f.path for f in found if f.base_name.startswith(MANIFEST)]
        if not manifests:  # archives that others made
            return [ArchiveFile(f.path) for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
        return [ArchiveFile(f"{root}/{name}") for path in manifests for name in json.loads(system.open_input_stream(path, compression=None).read())]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:
            return
        system, _ = FileSystem.from_uri(self.folder)
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as file:
            for headers, payload in records(file, self.wanted, "payload" in self.columns):
                row = {key: headers.get(name.lower()) for key, name in HEADERS.items()}
                row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                yield tuple(payload if c == "payload" else row[c] for c in self.columns)


class WarcSource(DataSource):
    """Format ``warc``: ``path`` is a folder of archives; leave ``payload`` out of the schema to read headers alone."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def parsed(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def records(file: io.BufferedReader, wanted: dict[str, set], payloads: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The records of an archive whose headers pass; what else they hold is stepped over."""

    def passes(headers: dict[str, str]) -> bool:
        return all(headers.get(HEADERS[key].lower()) in values for key, values in wanted.items())

    def content(block: bytes) -> bytes:
        return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block

    while start := file.peek(4)[:4]:
        if start[:2] == b"\x1f\x8b":
            at = file.tell()
            head = file.read(24)
            if head[3] == 4 and head[12:14] == b"sl":
                size = struct.unpack("<I", head[16:20])[0]
                unpacker, body = zlib.decompressobj(-15), file.read(min(size - 24, HEADER_BYTES))
            else:
                file.seek(at)
                size, unpacker, body = None, zlib.decompressobj(31), file.read(HEADER_BYTES)
            data = unpacker.decompress(body, HEADER_BYTES)
            while b"\r\n\r\n" not in data and not unpacker.eof and (more := unpacker.unconsumed_tail or file.read(HEADER_BYTES)):
                data += unpacker.decompress(more, HEADER_BYTES)
            headers = parsed(data.partition(b"\r\n\r\n")[0])
            good = passes(headers)
            if size is None or good and payloads:
                parts, more = [data], unpacker.unconsumed_tail
                while not unpacker.eof and (more := more or file.read(1 << 16)):
                    parts.append(unpacker.decompress(more))
                    more = b""
                data = b"".join(parts)
            file.seek(at + size if size else file.tell() - len(unpacker.unused_data))
            if good:
                block = data.partition(b"\r\n\r\n")[2][: int(headers["content-length"])]
                yield headers, content(block) if payloads else None
        elif start == b"WARC":
            lines = []
            while (line := file.readline()) not in (b"\r\n", b""):
                lines.append(line)
            headers = parsed(b"".join(lines))
            length = int(headers["content-length"])
            if passes(headers):
                after = file.tell() + length
                yield headers, content(file.read(length)) if payloads else None
                file.seek(after)
            else:
                file.seek(length, io.SEEK_CUR)
        else:
            file.read(1)  # line ends between records


def read(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of a folder of archives. Turns on the session's filter pushdown for Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(folder)


def write(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of (page_id, url, html) into a folder of archives.

    Of equal payloads of at least LEAST_SHARED bytes, only that with the
    smallest page_id is stored; the others become revisits that refer to it.
    Rows that repeat that page_id are stored again. A null page is an empty
    payload; a null page_id never is the smallest.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    typed = rows.join(shared, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    typed.write.format("warc").mode("append").save(folder)


def page_id(urn: str) -> Column:
    return F.expr(f"try_cast(nullif(substr({urn}, 10), '') AS bigint)")


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of archived pages holds: stored payloads are read and digested, revisits only by their headers."""
    stored = read(spark, folder, "record_type string, record_id string, refers_to string, payload binary").where("record_type = 'response'")
    again = read(spark, folder, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long").where("record_type = 'revisit'")
    columns = [page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to")]
    digested = stored.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    return digested.select(columns).union(again.withColumn("payload_digest", F.substring_index("payload_digest", ":", -1)).select(columns))
