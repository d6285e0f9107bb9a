"""Web archives (WARC 1.1) as a Spark data source.

Writing: every task writes compressed archive files of a bounded size, one gzip
member per record.  Each member tells its own length in the header's extra
field, so a reader can step over it.  Files get their final names when the
whole write commits; what failed or repeated attempts leave behind has names
that readers skip.

Reading: each file is a partition.  A record's headers are parsed first;
conditions on them (record type and the other header columns) are pushed down,
and the payload of a record that fails them is neither inflated nor decoded.
Archives from other tools, compressed or not, can be read too.

Paths may be of any file system that pyarrow opens (local, HDFS, S3, ...).
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    StringStartsWith, WriterCommitMessage)

from tillwise.llm.graphs import small_side
from tillwise.session import fresh_location, materialize
from tillwise.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes")
FILE_BYTES = 256 << 20
#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16
#: gzip header with an extra field "sl": lengths of the member and of its content.
_MEMBER = struct.Struct("<4sIBBH2sHII")


def record(row: dict, date: str) -> bytes:
    """One record: WARC headers, HTTP headers, payload (none for a revisit)."""
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + " ".join(row["target_uri"].split()))
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def member(content: bytes) -> bytes:
    """``content`` as a gzip member that tells its own length."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    size = _MEMBER.size + len(body) + 8
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def headers(head: bytes) -> dict:
    """The header columns of a record from its header lines."""
    found = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    digest = found.get("warc-payload-digest", "")
    if digest.lower().startswith("sha1:"):
        digest = digest[5:]
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    bare = lambda key: found[key].strip("<>") if key in found else None
    return {"record_id": bare("warc-record-id"), "record_type": found.get("warc-type"),
            "target_uri": bare("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_digest": digest or None, "length": int(found.get("content-length", 0)),
            "http": found.get("content-type", "").startswith("application/http")}


def records(file, accepts) -> Iterator[dict]:
    """The records of an open archive whose headers ``accepts`` takes."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        data = file.read(_READ)
        packed = data[:2] == b"\x1f\x8b"
        known = 0
        if packed and len(data) > _MEMBER.size and data[3] == 4 and data[12:14] == b"sl":
            known = _MEMBER.unpack_from(data)[7]
        inflate = zlib.decompressobj(31) if packed else None
        read = len(data)

        def more(amount: int = _READ) -> bytes:
            nonlocal read
            raw = file.read(amount)
            read += len(raw)
            return raw

        content = inflate.decompress(data, _READ) if packed else data
        while b"\r\n\r\n" not in content:
            raw = (inflate.unconsumed_tail or more()) if packed else more()
            if not raw:
                return
            content += inflate.decompress(raw, _READ) if packed else raw
        head, _, content = content.partition(b"\r\n\r\n")
        row = headers(head.lstrip(b"\r\n"))
        wanted = accepts(row)
        length = row.pop("length")
        if not packed:
            if wanted and len(content) < length:
                content += more(length - len(content))
            at += data.index(b"\r\n\r\n") + 4 + length + 4 if b"\r\n\r\n" in data else read
        elif wanted or not known:
            parts = [content]
            while not inflate.eof:
                raw = inflate.unconsumed_tail or more()
                if not raw:
                    break
                part = inflate.decompress(raw, 1 << 20)
                if wanted:
                    parts.append(part)
            content = b"".join(parts)
            at += known or read - len(inflate.unused_data)
        else:
            at += known
        if wanted:
            yield _with_payload(row, content[:length])


def _with_payload(row: dict, block: bytes) -> dict:
    size = len(block)
    if row.pop("http"):
        http, _, block = block.partition(b"\r\n\r\n")
        size = len(block)
        if row["record_type"] == "revisit":
            told = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size = int(told[0]) if told else None
    return row | {"payload_bytes": size, "payload": None if row["record_type"] == "revisit" else block}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per file; equality, list and prefix conditions on header
    columns are checked before a payload is read."""

    def __init__(self, path: str):
        self.path = path
        self.conditions: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            kind = {EqualTo: "equal", In: "in", StringStartsWith: "prefix"}.get(type(f))
            column = f.attribute[0] if kind and len(f.attribute) == 1 else None
            if column in HEADERS and column != "payload_bytes":
                self.conditions.append((kind, column, f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found
                if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))
                and f.base_name.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def _accepts(self, row: dict) -> bool:
        for kind, column, value in self.conditions:
            found = row[column]
            if found is None or not (found == value if kind == "equal" else found in value if kind == "in"
                                     else found.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip([*HEADERS, "payload"], kinds)))
        with system.open_input_file(partition.path) as file:
            rows, held = [], 0
            for row in records(file, self._accepts):
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        names, file, size = [], None, 0
        try:
            for batch in iterator:
                for at in range(batch.num_rows):
                    if file is None or size > FILE_BYTES:
                        if file:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file, size = system.open_output_stream(f"{root}/_{names[-1]}", compression=None), 0
                    content = member(record(batch.slice(at, 1).to_pylist()[0], self.date))
                    file.write(content)
                    size += len(content)
        finally:
            if file:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.names if message else ():
                system.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Files of an aborted write keep names that readers skip."""


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and the matching write.

    The option ``date`` sets the WARC-Date of written records.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known and let Spark push filters into it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_records(pages: DataFrame) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``).

    Of equal payloads of at least :data:`REVISIT_BYTES`, the page with the
    largest id gets a response record and the others revisit it.  Null pages
    are empty payloads; a null id gives a record id without a number.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    latest = materialize(
        rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
        .filter("n > 1 and latest is not null").select("digest", "latest"), "payloads")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return rows.join(small_side(latest), "digest", "left").select(
        urn("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, urn("latest")).alias("refers_to"),
        F.col("digest").alias("payload_digest"), F.col("size").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and read the archives back.

    Size and digest of responses are computed from the payloads read.
    """
    register(spark)
    path = fresh_location(spark, "archives")
    archive_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as long)")
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
