"""Web pages in WARC archives in which every record can be read alone.

Archives are first written as one gzip stream each, as simple crawlers leave them, so reaching a record means inflating
all before it.  The normaliser inflates such a stream once, writes every record as a gzip member of its own, and keeps
a table of where each one starts.  Pages with equal contents are stored once; the others become revisits of that one.

Archives are read and written through Arrow's file systems, so the folder may be local, HDFS or an object store.  Every
attempt of a task writes files of its own, and only those of the attempt that succeeded are in the tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiered_etl.session import stored

ARCHIVE_BYTES = 1 << 30  # of records, before compression, after which a new archive is begun
SPAN = 1 << 26  # bytes of an archive that one task reads
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"
LISTED = "archive string, number long, page_id long, payload_bytes long, digest string"
INDEXED = "page_id long, archive string, start long, length long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark knows it, and the path within."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def written(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in an archive."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in (headers | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + fields.encode() + b"\r\n" + block + b"\r\n\r\n"


def fields_of(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the blank line; their names are compared in any case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        found[name.strip().title().replace("Warc-", "WARC-")] = value.strip()
    return found


def next_record(stream: gzip.GzipFile) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the record that comes next."""
    while not (line := stream.readline()).strip():
        if not line:
            raise EOFError("the archive ends before its last record")
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {line[:40]!r}")
    headers = fields_of(iter(stream.readline, b""))
    return headers, stream.read(int(headers["Content-Length"]))


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for each page, and list archive, number in it, page_id, payload_bytes and digest."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root)
        stream, path, number, size = None, "", 0, 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = []
                for page_id, url, html in zip(*(c.to_pylist() for c in batch.slice(start, 64).columns)):
                    if stream is None or size > ARCHIVE_BYTES:
                        if stream:
                            stream.close(), file.close()
                        name, number, size = f"stream-{uuid.uuid4().hex}.warc.gz", 0, 0
                        path, file = f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)
                        stream = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0)
                    payload = html or b""
                    digest = digest_of(payload)
                    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or f"{ID}{page_id}")
                    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    stream.write(record := written({
                        "WARC-Type": "response", "WARC-Record-ID": f"<{ID}{page_id}>", "WARC-Date": date, "WARC-Target-URI": target,
                        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}, answer + payload))
                    rows.append((path, number, page_id, len(payload), digest))
                    number, size = number + 1, size + len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["archive", "number", "page_id", "payload_bytes", "digest"])
        if stream:
            stream.close(), file.close()

    return stored(pages.mapInArrow(write, LISTED), "archive-listing")


def with_originals(listing: DataFrame, least_bytes: int) -> DataFrame:
    """`listing` with the page_id that each record revisits: the largest with the same payload, else null."""
    largest = listing.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("original") != F.col("page_id")), F.col("original"))
    return listing.join(largest, "digest", "left").select("archive", "number", revisits.alias("refers_to"))


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record, and list page_id, archive, start and length of each member.

    `records` names every record by archive and number, and with refers_to the page that it repeats, if any.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root)
        source, path, file, start = "", "", None, 0
        for batch in batches:
            rows = []
            for archive, refers_to in zip(batch.column("archive").to_pylist(), batch.column("refers_to").to_pylist()):
                if archive != source:
                    if file:
                        file.close()
                    name, source, start = f"records-{uuid.uuid4().hex}.warc.gz", archive, 0
                    path, file = f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)
                    stream = gzip.GzipFile(fileobj=system.open_input_stream(opened(archive)[1], compression=None, buffer_size=1 << 20))
                headers, block = next_record(stream)
                if refers_to is not None:
                    headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": f"<{ID}{refers_to}>"}
                    block = block[: block.index(b"\r\n\r\n") + 4]  # what the server said about the payload stays
                member = gzip.compress(written(headers, block), 6, mtime=0)
                file.write(member)
                rows.append((int(headers["WARC-Record-Id"][len(ID) + 1 : -1]), path, start, len(member)))
                start += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["page_id", "archive", "start", "length"])
        if file:
            file.close()

    archives = records.select("archive").distinct().count()
    ordered = records.repartition(max(1, archives), "archive").sortWithinPartitions("archive", "number")
    return stored(ordered.mapInArrow(rewrite, INDEXED), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """What the archives say about each page of the index: payload size and digest, type, and the page it revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = ""
        for batch in batches:
            rows = []
            for archive, start, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "length"))):
                if archive != source:
                    system, inside = opened(archive)
                    file, source = system.open_input_file(inside), archive
                member = gzip.decompress(file.read_at(length, start))
                head, _, rest = member.partition(b"\r\n\r\n")
                headers = fields_of(iter(head.split(b"\r\n")[1:]))
                answer, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
                page_id, kind, digest = int(headers["WARC-Record-Id"][len(ID) + 1 : -1]), headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                size = int(fields_of(iter(answer.split(b"\r\n")[1:]))["Content-Length"])
                if kind == "response" and (size, digest) != (len(payload), digest_of(payload)):
                    raise ValueError(f"the payload of page {page_id} in {archive} is damaged")
                rows.append((page_id, size, digest, kind, int(headers["WARC-Refers-To"][len(ID) + 1 : -1]) if kind == "revisit" else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    spans = index.withColumn("span", F.floor(F.col("start") / SPAN))
    tasks = spans.select("archive", "span").distinct().count()  # a number, as the index is too small to tell how much there is to read
    spans = spans.repartition(max(1, tasks), "archive", "span").sortWithinPartitions("archive", "start")
    return spans.mapInArrow(read, READ)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Store `pages` (page_id, url, html) in archives below `folder`; the result is the index that `read_records` takes.

    Of pages with equal contents of at least `least_bytes` bytes, that with the largest page_id is stored, and the
    others refer to it.  A null html is an empty payload, and a page without a url is named by its id.  Rows without a
    page_id are left out, as no record could name them; rows that repeat both id and contents are all stored.  Other
    columns aren't read.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("binary").alias("html")).where("page_id is not null")
    return normalise(with_originals(write_streams(pages, f"{folder}/streams"), least_bytes), f"{folder}/records")
