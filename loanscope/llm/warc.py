"""WARC archives of crawled pages, written in parallel and read back.

Pages are range-partitioned by page_id and sorted, so the archives hold them
in ascending order whatever the input's layout.  Each partition writes gzip
records into files that roll over at a compressed size; a file appears under
its name once it is complete, and the manifest written last lists them all.

Of pages with equal payloads the one with the largest page_id is stored as a
response; the others are revisit records that refer to it.  Payloads shorter
than `least_bytes` are always stored.

A null html is an empty payload, a null url an empty target.  A null page_id
counts as the smallest.  Repeated page_ids are written as they are; records
that revisit one refer to its id.  Other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import CommittedFile, open_folder, shared_folder, stored
from loanscope.llm.token_files import NO_DOC, range_bounds

ROLL_BYTES = 1 << 30
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
DATE = "2024-01-01T00:00:00Z"  # one date for all records, so that equal input gives equal files
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = pa.schema([("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC/1.1 record; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=URI_CHARACTERS)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, digest and refers_to of the payloads that a page with a larger id stores."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.unhex(F.sha1(html)).alias("digest"))
    digests = stored(digests, "page-digests")
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, roll_bytes: int = ROLL_BYTES) -> dict:
    """Write `pages` into `folder`; returns the manifest, which is written last."""
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    page_id = F.coalesce(F.col("page_id").cast("long"), F.lit(NO_DOC)).alias("page_id")
    pages = pages.select(page_id, F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    bounds = range_bounds(pages, "page_id", parts)

    @F.pandas_udf("int")
    def part(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_ids, "left").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, records, marked, stored_by = None, 0, None, {}
        for batch in batches:
            for number, page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if page != marked:
                    marked, stored_by = page, {}
                if html is None:
                    stored_by[digest] = refers_to
                    continue
                if file is None:
                    # Named by its first page, so a repeated task writes the same names.
                    name, records = f"pages-{number:05d}-{page}.warc.gz", 0
                    file = CommittedFile(folder, name)
                payload = html.encode()
                refers_to = stored_by.get(hashlib.sha1(payload).digest()) if stored_by else None
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                file.write(packer.compress(record(page, url, payload, refers_to, DATE)) + packer.flush())
                records += 1
                if file.size >= roll_bytes:
                    file.commit()
                    yield pa.RecordBatch.from_pylist([{"name": name, "records": records, "bytes": file.size}], FILES)
                    file = None
        if file is not None:
            file.commit()
            yield pa.RecordBatch.from_pylist([{"name": name, "records": records, "bytes": file.size}], FILES)

    # What a page revisits travels as a row of its own, sorted before the page, so html moves only once.
    written = (
        pages.unionByName(revisits(pages, least_bytes), allowMissingColumns=True)
        .select(part("page_id").alias("part"), "page_id", "url", "html", "digest", "refers_to")
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("page_id", "html", "url")
        .mapInArrow(write, "name string, records long, bytes long")
    )
    manifest = {"files": [r.asDict() for r in sorted(stored(written, "archive-files").collect())]}
    file = CommittedFile(folder, "manifest.json")
    file.write(json.dumps(manifest).encode())
    file.commit()
    return manifest


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of a gzip WARC stream."""
    unpacker, data = zlib.decompressobj(31), b""
    while True:
        chunk = unpacker.unused_data or stream.read(1 << 20)
        if unpacker.eof:
            head, _, block = data.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]
            unpacker, data = zlib.decompressobj(31), b""
        if not chunk:
            return
        data += unpacker.decompress(chunk)


def _described(headers: dict[str, str], block: bytes) -> dict:
    """A record as a row; the stored payload must match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    response = headers["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page_id = _page(headers["WARC-Record-ID"])
    return {
        "page_id": None if page_id == NO_DOC else page_id,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": None if response else _page(headers["WARC-Refers-To"]),
    }


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    fs, root = open_folder(folder)
    with fs.open_input_stream(f"{root}/manifest.json") as file:
        files = [(i, f["name"]) for i, f in enumerate(json.loads(file.read())["files"])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        rows.append(_described(headers, block))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return (
        spark.createDataFrame(files, "number int, name string")
        .repartitionById(max(1, len(files)), "number")
        .mapInArrow(
            read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
        )
    )


def run_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    folder = shared_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
