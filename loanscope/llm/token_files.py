"""Token ids in flat binary files that training jobs can map into memory.

A dataset is a folder of parts in ascending doc_id order.  Each part has

* `part-N.ids`: the ids of its documents one after another, as little-endian
  unsigned integers of 2 bytes, or 4 where the vocabulary needs them;
* `part-N.offsets`: where each document begins in that file, counted in ids,
  then the end; 64-bit integers;
* `part-N.docs`: the documents' ids; 64-bit integers.

`manifest.json`, written last, lists the parts with the number of ids before
each, so a folder without it is incomplete.

Null texts count as empty and still have their end id.  Rows that repeat a
doc_id are all kept, in the order of their ids.  A null doc_id sorts first.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import CommittedFile, open_folder, shared_folder, stored
from loanscope.llm.tokens import text_encoder

END_ID = 2
NO_DOC = -(1 << 63)


def range_bounds(docs: DataFrame, column: str, parts: int) -> np.ndarray:
    """The last key of each part but the last, for parts of about equal rows."""
    if parts < 2:
        return np.empty(0, np.int64)
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx(column, shares, 20 * parts)).first()[0]
    return np.unique(np.array(found or [], np.int64))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> dict:
    """Encode `docs` into `folder`; returns the manifest."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)).alias("doc_id"), F.col("text"))
    bounds = range_bounds(rows, "doc_id", parts)
    with text_encoder(tokenizer) as encoder:
        width = encoder.id_bytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        with text_encoder(tokenizer) as encoder:
            for batch in batches:
                ids = [
                    np.frombuffer(found + end, "<u4").astype(f"<u{width}").tobytes()
                    for found in encoder.encode(batch.column(1).to_pylist())
                ]
                part = np.searchsorted(bounds, batch.column(0).to_numpy(), "left").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), batch.column(0), pa.array(ids, pa.binary())], ["part", "doc_id", "ids"]
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offsets, doc_ids, part = None, [0], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                part = batch.column(0)[0].as_py()
                stream = CommittedFile(folder, f"part-{part:05d}.ids")
            for ids in batch.column(2):
                stream.write(ids.as_buffer())
                offsets.append(stream.size // width)
            doc_ids.append(batch.column(1).to_numpy())
        if stream is None:
            return
        stream.commit()
        for kind, numbers in (("offsets", np.array(offsets)), ("docs", np.concatenate(doc_ids))):
            file = CommittedFile(folder, f"part-{part:05d}.{kind}")
            file.write(numbers.astype("<i8").tobytes())
            file.commit()
        yield pa.RecordBatch.from_pylist([{"part": part, "documents": len(offsets) - 1, "ids": offsets[-1]}], WRITTEN)

    written = (
        rows.mapInArrow(encode, "part int, doc_id long, ids binary")
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(write, "part int, documents long, ids long")
    )
    before, listed = 0, []
    for row in sorted(stored(written, "token-file-parts").collect()):
        listed.append({**row.asDict(), "before": before})
        before += row["ids"]
    manifest = {"id_bytes": width, "ids": before, "parts": listed}
    file = CommittedFile(folder, "manifest.json")
    file.write(json.dumps(manifest).encode())
    file.commit()
    return manifest


WRITTEN = pa.schema([("part", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())])


def open_part(folder: str, part: int, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, offsets and doc_ids of a part, mapped into memory on local storage."""
    fs, root = open_folder(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        fs = pafs.LocalFileSystem(use_mmap=True)

    def read(kind: str, dtype: str) -> np.ndarray:
        with fs.open_input_file(f"{root}/part-{part:05d}.{kind}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return read("ids", f"<u{id_bytes}"), read("offsets", "<i8"), read("docs", "<i8")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a dataset: doc_id, start, n_tokens and the CRC-32 of its ids.

    The checksum is taken over the ids as unsigned 32-bit integers, whatever
    their width in the files.
    """
    fs, root = open_folder(folder)
    with fs.open_input_stream(f"{root}/manifest.json") as file:
        manifest = json.loads(file.read())
    width = manifest["id_bytes"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = open_part(folder, row["part"], width)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == NO_DOC),
                        pa.array(offsets[:-1] + row["before"]),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = [(p["part"], p["before"]) for p in manifest["parts"]]
    return (
        spark.createDataFrame(parts, "part int, before long")
        .repartitionById(max(1, max((p[0] for p in parts), default=0) + 1), "part")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    folder = shared_folder(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, folder)
