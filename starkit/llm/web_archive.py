"""WARC records in ZIP packages: written by Spark tasks, read back by range without extraction.

A package holds two stored members: the records, each compressed on its own, and an index line for
each with its offset and length.  Readers parse the package's central directory (ZIP64 too), find
the members' places in the file, and then fetch single records by their byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import table
from starkit.session import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_TAIL = 1 << 16


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload or, given refers_to, a revisit that names the response with the same payload."""
    revisit = refers_to is not None
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<urn:record:{'' if record_id is None else record_id}>",
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if uri is not None:
        fields["WARC-Target-URI"] = " ".join(uri.split())
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Payload-Length": str(len(payload))}
    body = b"" if revisit else payload
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(body)}.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, names in lower case, and content of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, rest[:int(fields["content-length"])]


class Package:
    """A package under construction; it ends in a line feed, the ZIP comment, which the text writer adds."""

    def __init__(self) -> None:
        self.records, self.lines = io.BytesIO(), []

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 4, mtime=0)
        self.lines.append(json.dumps({"offset": self.records.tell(), "length": len(packed)}))
        self.records.write(packed)

    def content(self) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.writestr(zipfile.ZipInfo(RECORDS), self.records.getbuffer())
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(self.lines))
            package.comment = b"\n"
        return out.getvalue()[:-1]


class Member(NamedTuple):
    name: str
    method: int
    start: int
    size: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """Members of a ZIP file with the place of their content, from its central directory."""
    size = file.size()
    begin = max(0, size - _TAIL - 22 - 20)
    tail = file.read_at(size - begin, begin)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = file.read_at(length, start), 0, []
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8", "replace")
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that overflow, in this order
                values = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                offset = next(values) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + long:]
        own_names, own_extras = struct.unpack("<HH", file.read_at(4, offset + 26))
        members.append(Member(name, method, offset + 30 + own_names + own_extras, packed))
        at += 46 + names + extras + comment
    return members


def _open(path: str) -> pa.NativeFile:
    system, name = pafs.FileSystem.from_uri(path) if ":" in path else (pafs.LocalFileSystem(), path)
    return system.open_input_file(name)


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 0, package_bytes: int = 32 << 20) -> None:
    """Write one record per row of pages into ZIP packages of about package_bytes below folder.

    Of rows with equal payloads of at least revisit_from bytes, that with the smallest id is a
    response and the others are revisits of it; rows with shorter payloads are all responses.
    Null payloads are empty, a row with a null id is a revisit if any equal one has an id, and rows
    that repeat the smallest id are all responses.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("uri"),
                         payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    known = rows.where(F.length("payload") >= revisit_from).select("id", "digest")
    firsts = known.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = (known.join(firsts, "digest").where("first IS NOT NULL AND NOT (id <=> first)")
                .select(F.col("id").alias("again"), F.col("digest").alias("same"), "first").distinct())
    joined = rows.join(revisits, rows["id"].eqNullSafe(revisits["again"]) & (rows["digest"] == revisits["same"]), "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = Package()
        for batch in batches:
            for row, uri, content, first in zip(*(column.to_pylist() for column in batch.columns)):
                package.add(warc_record(row, uri, content, first))
                if package.records.tell() >= package_bytes:
                    yield pa.RecordBatch.from_pydict({"value": pa.array([package.content()], pa.binary())})
                    package = Package()
        if package.lines:
            yield pa.RecordBatch.from_pydict({"value": pa.array([package.content()], pa.binary())})

    # The text writer passes bytes on as they are and commits only the files of tasks that succeed.
    packed = joined.select("id", "uri", "payload", "first").mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_packages(spark: SparkSession, folder: str, request_bytes: int = 4 << 20) -> DataFrame:
    """(record_id, uri, record_type, refers_to, payload_digest, payload_bytes, payload) of all records below folder.

    Records are fetched by byte range, neighbours up to about request_bytes in one request, and
    requests are spread over all tasks.  A revisit's payload is null; its digest and length are
    those of the response it refers to.
    """

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, int, list[int]]] = []
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    members = {member.name: member for member in zip_members(file) if member.method == zipfile.ZIP_STORED}
                    index = members[INDEX]
                    lines = [json.loads(line) for line in file.read_at(index.size, index.start).splitlines()]
                room = 0
                for line in lines:
                    if room <= 0:
                        found.append((path, members[RECORDS].start + line["offset"], []))
                        room = request_bytes
                    found[-1][2].append(line["length"])
                    room -= line["length"]
            paths, starts, lengths = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(starts, pa.int64()),
                                              pa.array(lengths, pa.list_(pa.int64()))], ["path", "start", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(column.to_pylist() for column in batch.columns)):
                with _open(path) as file:
                    raw = memoryview(file.read_at(sum(lengths), start))
                rows, at = [], 0
                for length in lengths:
                    rows.append(_row(*parse_record(gzip.decompress(raw[at:at + length]))))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["record_id", "uri", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").load(folder).select("path")
    asked = files.mapInArrow(requests, "path string, start long, lengths array<long>")
    # A request is a few bytes that stand for megabytes; Spark would gather them all in one task.
    tasks = max(1, -(-asked.count() // 8))
    return (asked.repartition(tasks, "path", "start")
            .mapInArrow(records, "record_id long, uri string, record_type string, refers_to long, payload_digest string, "
                                 "payload_bytes long, payload binary"))


def _row(fields: dict[str, str], content: bytes) -> tuple:
    def number(field: str) -> int | None:
        value = fields.get(field, "").rpartition(":")[2].rstrip(">")
        return int(value) if value else None

    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and payload_digest(content) != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return (number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], number("warc-refers-to"), digest,
            int(fields["warc-payload-length"]) if revisit else len(content), None if revisit else content)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records as the packages hold them."""
    folder = run_folder(spark, "packages")
    write_packages(table(spark, root, "pages"), folder)
    return read_packages(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
