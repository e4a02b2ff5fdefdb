"""Web archives as ZIP packages: written by many workers, read by byte range.

A package holds WARC records, each compressed on its own, in
``archive/data.warc.gz`` and their positions in ``indexes/index.cdxj``.  Both
are stored members.  Pages with equal payloads are kept once: the page with
the smallest id is the response and the others are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.tables import saved, table, whole_text, written
from cardsentry.llm.zip_archives import ZipPackage
from cardsentry.sources.storage import shared_dir, ship_package

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
#: A package is closed once its records reach this size, which bounds the index a writer holds.
PACKAGE_BYTES = 256 << 20
#: Repeated payloads up to this number (about 60 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_PAYLOADS = 500_000
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE, REVISIT_PROFILE = "urn:x-page:", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(33, 127)))


#: Spark's names for storage that the file library knows by another name.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def storage_address(uri: str) -> str:
    """``uri`` as the file library that tasks read and write packages with understands it."""
    for scheme, known in SCHEMES.items():
        if uri.startswith(scheme):
            return known + uri[len(scheme):].lstrip("/")
    return uri


def _record(page: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{quote(page or '')}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=PRINTABLE)}")
    if first is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{quote(first)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _PackageWriter:
    """One package file; the index is kept until the records are complete."""

    def __init__(self, folder: str, date: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        self.date = date
        files, path = fs.FileSystem.from_uri(storage_address(self.uri))
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, page, url, payload, digest, first) -> None:
        packed = gzip.compress(_record(page, url, payload, digest, first, self.date), 3, mtime=0)
        self.records.write(packed)
        entry = {"url": url, "digest": f"sha256:{digest}", "offset": self.size, "length": len(packed), "filename": RECORDS}
        self.index.append(f"{quote(url or '', safe=PRINTABLE) or '-'} {self.date} {json.dumps(entry)}\n")
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.zip.writestr(INDEX, "".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.uri, len(self.index)


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every row under ``folder``; returns the finished packages as ``package, records``.

    Every attempt of a task writes files of its own, and only those of the
    attempt that Spark accepts are listed.  Null payloads are empty; rows that
    repeat the smallest id of a payload are responses too; null ids are kept.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = whole_text(html).cast("binary")
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = saved(
        rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    if shared.count() <= BROADCAST_PAYLOADS:
        shared = F.broadcast(shared)
    rows = rows.join(shared, "digest", "left").select(
        F.col("key").cast("string"), "url", "payload", "digest",
        F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("first"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in zip(*batch.columns):
                package = package or _PackageWriter(folder, date)
                package.add(*(value.as_py() for value in row))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["package", "records"])

    return written(rows.mapInArrow(archive, "package string, records long"))


def read_record(package: ZipPackage, entry: dict) -> dict:
    """One record by its index entry; a response's payload is checked against its digest."""
    raw = gzip.decompress(package.read(entry["filename"], int(entry["offset"]), int(entry["length"])))
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response":
        found, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if found != digest:
            raise ValueError(f"{warc['warc-record-id']}: the payload does not match its digest")
    else:
        payload, size = None, int(_headers(http)["content-length"])
    return {"warc": warc, "payload": payload, "size": size, "digest": digest, "kind": kind}


def index_entries(package: ZipPackage) -> Iterator[dict]:
    """Entries of all indexes in a package, each record once, with the member that holds it as ``filename``.

    Members ending in ``.idx`` only point into the compressed index beside them.
    """
    indexes = [name for name in package.members if name.startswith("indexes/") and not name.endswith(("/", ".idx"))]
    if not indexes:
        raise ValueError("the package has no index")
    seen = set()
    for name in indexes:
        data = package.read(name)
        for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
            if not line.strip():
                continue
            entry = json.loads(line.split(b" ", 2)[2])
            if line.startswith(b"!meta ") and "offset" not in entry:
                continue
            # Some writers name the archive without its folder.
            inside = f"archive/{entry['filename'].removeprefix('archive/')}"
            if inside not in package.members:
                raise ValueError(f"{name} lists records in {entry['filename']}, which the package does not hold")
            place = inside, int(entry["offset"])
            if place not in seen:
                seen.add(place)
                yield entry | {"filename": inside}


def read_packages(packages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the listed packages, read by range through their indexes.

    Columns ``page`` and ``refers_to`` (ids as text), ``target_uri``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and, if asked for,
    the ``payload`` of responses.
    """
    ship_package(packages.sparkSession)
    names = ["page", "target_uri", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    if with_payload:
        names, kinds = [*names, "payload"], [*kinds, pa.binary()]

    def page_of(reference: str | None) -> str | None:
        return reference and (unquote(reference.strip("<>").removeprefix(PAGE)) or None)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (value.as_py() for batch in batches for value in batch.column(0)):
            files, path = fs.FileSystem.from_uri(storage_address(uri))
            with files.open_input_file(path) as file:
                package = ZipPackage(file)
                entries = index_entries(package)
                while some := list(islice(entries, 1000)):
                    rows = []
                    for entry in some:
                        found = read_record(package, entry)
                        warc = found["warc"]
                        rows.append((
                            page_of(warc["warc-record-id"]), warc.get("warc-target-uri"), found["size"], found["digest"],
                            found["kind"], page_of(warc.get("warc-refers-to")), found["payload"]))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, list(zip(*rows))[:len(names)], kinds)), names)

    count = packages.count()
    schema = ", ".join(f"{n} {'long' if k == pa.int64() else 'binary' if k == pa.binary() else 'string'}" for n, k in zip(names, kinds))
    return packages.select("package").repartition(max(1, min(count, 10_000))).mapInArrow(records, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all crawled pages to web-archive packages and list what reading them back gives."""
    pages = table(spark, data_dir, "pages")
    packages = write_packages(pages, f"{shared_dir(spark).rstrip('/')}/cardsentry/web-archives/{uuid.uuid4().hex}")
    kind = pages.schema["page_id"].dataType
    return read_packages(packages).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "target_uri")
