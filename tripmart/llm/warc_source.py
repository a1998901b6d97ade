"""WARC archives as a Spark data source, written in Python.

Writing: one archive per task, each record compressed as a gzip member of its
own. The member's "sl" extra field states its compressed and full length, so that
a reader can go to the next record without decoding this one. Files count only once
the job's manifest lists them; what failed or repeated tasks leave behind is ignored.

Reading: one partition per archive. Record headers are decoded first; filters on
``record_type``, ``page_id``, ``url`` and ``payload_digest`` decide on them, and a
payload is decoded only for records that pass and only if it is asked for.

Options: ``path`` (anything that Arrow's file systems open) and, for reading,
``payload``: ``read`` (default), ``skip`` (null payloads) or ``verify`` (read and
compare with the record's digest).
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tripmart.llm.batches import store

READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")
WRITE_SCHEMA = "page_id long, url string, payload binary, refers_to long"
FILTERED = ("record_type", "page_id", "url", "payload_digest")
HEAD_BYTES = 4096
BATCH_BYTES = 8 << 20
_ID = "<urn:page:%s>"
_GZIP = struct.Struct("<4sIBBH2sHII")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: list[tuple[str, object]]) -> bytes:
    clean = (f"{k}: {re.sub('[\r\n]+', ' ', str(v))}\r\n" for k, v in lines if v is not None)
    return "".join(clean).encode() + b"\r\n"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the full length, but no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"),
                                              ("Content-Length", len(payload))])
    body = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    return b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _ID % ("" if page_id is None else page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", _ID % refers_to if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(body)),
    ]) + body + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member whose extra field holds both of its lengths."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    size = _GZIP.size + len(data) + 8
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else
                                  re.sub("^file:/*", "/", path))


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, folder = open_path(self.path)
        files.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    page_id, url, payload, refers_to = row
                    out.write(gzip_member(format_record(page_id, url, payload or b"", refers_to)))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        files, folder = open_path(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/manifest-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        files, folder = open_path(self.path)
        for message in messages:
            if message:
                files.delete_file(f"{folder}/{message.name}")


@dataclass
class _Archive(InputPartition):
    path: str


class _Member:
    """A record at a file's position: decodes as much as is asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        head = file.read(_GZIP.size)
        self.found = bool(head)
        self.packed = head[:2] == b"\x1f\x8b"
        self.length = None
        if self.packed and len(head) == _GZIP.size and head[3] == 4 and head[12:14] == b"sl":
            self.length = struct.unpack_from("<I", head, 16)[0]
        file.seek(self.start)
        self.unpack = zlib.decompressobj(31) if self.packed else None
        self.data = bytearray()

    def have(self, size: int) -> bytearray:
        """The record's first bytes, at least ``size`` if it has as many."""
        while len(self.data) < size:
            if not self.packed:
                more = self.file.read(size - len(self.data))
            elif self.unpack.eof:
                break
            else:
                tail = self.unpack.unconsumed_tail or self.file.read(max(HEAD_BYTES, size // 8))
                more = self.unpack.decompress(tail, max(HEAD_BYTES, size - len(self.data)))
                if not more and not tail:
                    raise ValueError("an archive ends within a record")
            if not more and not self.packed:
                break
            self.data += more
        return self.data

    def headers(self) -> tuple[dict[str, str], int]:
        """The record's header fields by lower-case name, and where its block begins."""
        size = HEAD_BYTES
        while (end := self.have(size).find(b"\r\n\r\n")) < 0:
            if len(self.data) < size:
                raise ValueError("a record without a complete header")
            size *= 2
        return parse_header(self.data[:end]), end + 4

    def http_end(self, begin: int, full: int) -> int | None:
        """Where the HTTP header of the block from ``begin`` to ``full`` ends; None if it has none."""
        size = begin + HEAD_BYTES
        while (end := self.have(min(full, size)).find(b"\r\n\r\n", begin, full)) < 0:
            if size >= full:
                return None
            size *= 2
        return end + 4

    def skip(self, full: int) -> None:
        """Go to the next record; ``full`` is this one's decoded length."""
        if self.length is not None:
            self.file.seek(self.start + self.length)
        elif self.packed:
            while not self.unpack.eof:
                self.unpack.decompress(self.unpack.unconsumed_tail or self.file.read(HEAD_BYTES), 1 << 20)
            self.file.seek(self.file.tell() - len(self.unpack.unused_data))
        else:
            self.file.seek(self.start + full)


def parse_header(data: bytes | bytearray) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _page(urn: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(digits[1]) if digits else None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str, schema: StructType):
        if payload not in ("read", "skip", "verify"):
            raise ValueError("payload must be read, skip or verify")
        self.path, self.payload = path, payload
        self.names = schema.names
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            if isinstance(item, (EqualTo, In)) and item.attribute[0] in FILTERED:
                values = item.value if isinstance(item, In) else [item.value]
                self.wanted.append((item.attribute[0], frozenset(values) - {None}))
            else:
                yield item

    def partitions(self) -> list[_Archive]:
        files, folder = open_path(self.path)
        found = files.get_file_info(fs.FileSelector(folder)) if files.get_file_info(folder).type == \
            fs.FileType.Directory else [files.get_file_info(folder)]
        lists = [x for x in found if x.base_name.startswith("manifest-")]
        if lists:
            names = {n for x in lists for n in json.loads(files.open_input_stream(x.path).readall())}
            found = [x for x in found if x.base_name in names]
        return [_Archive(x.path) for x in found if re.search(r"\.warc(\.gz)?$", x.base_name)]

    def read(self, partition: _Archive) -> Iterator[pa.RecordBatch]:
        files, _ = open_path(self.path)
        rows: list[tuple] = []
        size = 0
        with io.BufferedReader(files.open_input_file(partition.path), 1 << 20) as file:
            while (member := _Member(file)).found:
                row, full = self._row(member)
                member.skip(full)
                if row:
                    rows.append(row)
                    size += 200 + len(row[-1] or b"")
                if size >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        yield self._batch(rows)

    def _row(self, member: _Member) -> tuple[tuple | None, int]:
        head, begin = member.headers()
        full = begin + int(head["content-length"])
        values = {"record_type": head.get("warc-type"), "page_id": _page(head.get("warc-record-id")),
                  "url": head.get("warc-target-uri"),
                  "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        if any(values[name] not in allowed for name, allowed in self.wanted):
            return None, full + 4
        is_http = head.get("content-type", "").startswith("application/http")
        http_end = member.http_end(begin, full) if is_http else None
        length = int(parse_header(member.data[begin : http_end - 4]).get("content-length", full - http_end)) \
            if http_end else full - begin
        payload = None
        if self.payload != "skip" and values["record_type"] != "revisit":
            payload = bytes(member.have(full)[http_end or begin : full])
            if self.payload == "verify" and values["payload_digest"] not in (None, payload_digest(payload)):
                raise ValueError(f"the payload of {head.get('warc-record-id')} differs from its digest")
        return (values["page_id"], values["url"], values["record_type"], _page(head.get("warc-refers-to")),
                length, values["payload_digest"], payload), full + 4

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                          self.names)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "read"), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make format "warc" known to the session, with filters handed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write page_id, url and html as records; repeated payloads are revisits.

    Of records with equal payloads of ``least_bytes`` or more, those with the largest
    page_id hold the payload and the others refer to it. Null html is an empty payload.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    repeated = store(
        rows.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("digest").alias("repeated"), "first_id"), "repeated-payloads")
    refers = F.when((F.col("page_id") < F.col("first_id")) | F.col("page_id").isNull(), F.col("first_id"))
    rows.join(repeated, F.col("digest") == F.col("repeated"), "left").select(
        "page_id", "url", "payload", refers.alias("refers_to")) \
        .write.format("warc").mode("append").save(path)


def read_records(spark: SparkSession, path: str, payload: str = "read") -> DataFrame:
    """The archives' records; see the module's notes on ``payload``."""
    register(spark)
    return spark.read.format("warc").option("payload", payload).load(path)
