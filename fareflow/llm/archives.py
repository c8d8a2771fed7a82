"""WARC archives packaged in ZIP files: writing them, and range reads without extraction."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.store import read, shuffle_width, stored
from fareflow.llm.text import utf8
from fareflow.session import work_dir

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"
READ_BYTES = 8 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as Hadoop writes it, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One record.  A revisit keeps the HTTP head, which tells the payload's size, and no payload."""
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if refers_to is not None else head + payload
    own = f"{PAGE_URI}{'' if page_id is None else page_id}"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or own)
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URI}{refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records; returns the ``archive`` files.

    Each task writes one ZIP file that stores a member of gzipped records and
    an index of their places.  Of equal payloads of at least ``least_bytes``,
    the page with the largest id keeps the payload and the others revisit it.
    Rows without an id, and repeated rows of that page, are full records.

    A task that runs again writes a new file; only files of finished tasks
    are in the result, which is stored.  An empty table gives no files.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"),
                        F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    largest = rows.groupBy("digest").agg(F.max("page_id").alias("largest"))
    revisit = (F.col("page_id") < F.col("largest")) & (F.octet_length("html") >= least_bytes)
    rows = rows.join(largest, "digest").select("page_id", "url", "html", F.when(revisit, F.col("largest")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz"
        places, at = [], 0
        with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as pack:
            with pack.open(RECORDS, "w", force_zip64=True) as member:
                batch = first
                while batch is not None:
                    meta = batch.select(["page_id", "url", "refers_to"]).to_pylist()
                    for row, html in zip(meta, utf8(batch.column("html"))):
                        record = warc_record(row["page_id"], row["url"], html, sha1_digest(html), row["refers_to"], date)
                        gzip = zlib.compressobj(1, zlib.DEFLATED, 31)
                        member.write(data := gzip.compress(record) + gzip.flush())
                        places.append([at, len(data)])
                        at += len(data)
                    batch = next(batches, None)
            pack.writestr(INDEX, json.dumps(places))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

    return stored(rows.mapInArrow(run, "archive string"), "archives")


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset of the data and size of each stored member, from the central directory.

    Reads the end of the file, the directory and one local header a member.
    ZIP64 fields count where a 32-bit or 16-bit field is full.
    """
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory = file.read(length)
    members, at = {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own:]
        if method == 0:
            file.seek(header)
            local = file.read(30)
            members[name] = header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
        at += 46 + name_size + extra_size + note_size
    return members


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record; a full record's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    if full and (len(payload) != size or sha1_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, other = (fields.get(k, "").strip("<>").removeprefix(PAGE_URI) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": int(other) if other else None,
            "payload": payload if full else None}


RECORD = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
          "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per WARC record of the ``archive`` files.

    A first pass reads directories and indexes and cuts each archive into
    ranges of whole records; ranges then spread over all tasks, so one large
    archive is read in parallel.  Revisits have no payload of their own.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                system, path = file_system(uri)
                with system.open_input_file(path) as file:
                    members = zip_members(file, file.size())
                    at, length = members[INDEX]
                    file.seek(at)
                    places = json.loads(file.read(length))
                base, rows, first = members[RECORDS][0], [], 0
                for i, (start, length) in enumerate(places):
                    if i + 1 == len(places) or start + length - places[first][0] >= READ_BYTES:
                        own = places[first:i + 1]
                        rows.append((uri, base + own[0][0], [n for _, n in own]))
                        first = i + 1
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, k) for x, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.list_(pa.int64())))],
                        ["archive", "start", "lengths"])

    names = [n for n in RECORD if with_payload or n != "payload"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["archive"])
                with system.open_input_file(path) as file:
                    file.seek(row["start"])
                    data = file.read(sum(row["lengths"]))
                found, at = [], 0
                for length in row["lengths"]:
                    found.append(parse_record(zlib.decompress(data[at:at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], RECORD[n]) for n in names], names)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return (archives.mapInArrow(ranges, "archive string, start long, lengths array<long>")
            .repartition(shuffle_width(archives.sparkSession))
            .mapInArrow(records, ", ".join(f"{n} {kinds[RECORD[n]]}" for n in names)))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as archives in the shared folder and list the records read back."""
    archives = write_archives(read(spark, folder, "pages"), work_dir(spark, "warc"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
