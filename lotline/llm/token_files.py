"""Binary files of token ids: one checked record per document, with an index for random reads.

A record is the payload's length (unsigned 64-bit), a masked CRC-32 of those eight bytes, the
payload, and a masked CRC-32 of the payload; all numbers are little-endian. The payload holds the
document's ids, with 16 bits each if the vocabulary allows it and 32 otherwise. The index is a
Parquet table with one row per record: where it lies and how many ids its file holds before it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.llm.tokens import encoder

_LENGTH, _CHECK = struct.Struct("<Q"), struct.Struct("<I")
_OVERHEAD = _LENGTH.size + 2 * _CHECK.size


def masked_crc(data: bytes) -> bytes:
    """CRC-32, rotated and shifted so that a checksum of data with checksums stays useful."""
    crc = zlib.crc32(data)
    return _CHECK.pack((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    """The record of a payload."""
    length = _LENGTH.pack(len(payload))
    return b"".join((length, masked_crc(length), payload, masked_crc(payload)))


def unframe(record: bytes) -> bytes:
    """The payload of a record; ``ValueError`` if a checksum or the length does not fit."""
    length, payload = record[:_LENGTH.size], record[_LENGTH.size + _CHECK.size:-_CHECK.size]
    if (len(record) < _OVERHEAD or record[_LENGTH.size:][:_CHECK.size] != masked_crc(length)
            or _LENGTH.unpack(length)[0] != len(payload)
            or record[-_CHECK.size:] != masked_crc(payload)):
        raise ValueError("damaged token record")
    return payload


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, folder: str, spec: str, end_id: int = 0) -> DataFrame:
    """Write the ids of every document, in ascending ``doc_id`` order, and return the index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty, and every document gets ``end_id`` at its end. Null ids come first; rows with equal
    ids each get a record, in no set order. ``folder`` must be reachable by all executors and is
    new or empty. Files of repeated task attempts have names of their own and the index lists
    only those of attempts that Spark committed. An empty table gives an empty index.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type),
        T.StructField("shard", T.IntegerType()),
        T.StructField("before", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("id_bytes", T.IntegerType()),
    ])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(spec), TaskContext.get().partitionId()
        width = 2 if max(encode.size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        store, root = _store(folder)
        name, out, offset, before = f"shard-{shard:06d}-{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}")
            rows = []
            for text in batch.column("text"):
                ids = encode(text.as_py()) + end
                payload = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                record = frame(payload)
                out.write(record)
                rows.append((shard, before, len(ids) // 4, name, offset, len(record), width))
                before += len(ids) // 4
                offset += len(record)
            columns = [list(c) for c in zip(*rows)] or [[] for _ in schema.names[1:]]
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                     pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                schema.names)
        if out:
            out.close()

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, in the order of those rows.

    Returns the index's columns and ``ids``, the ids as little-endian 32-bit integers. The index
    may be filtered or shuffled first: each record is read by its offset and checked.
    """
    schema = T.StructType([*index.schema.fields, T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        name, file, at = None, None, 0
        for batch in batches:
            ids = []
            for row in batch.select(["file", "offset", "size", "id_bytes"]).to_pylist():
                if row["file"] != name:
                    if file:
                        file.close()
                    name, at = row["file"], 0
                    file = store.open_input_file(f"{root}/{name}")
                if row["offset"] != at:
                    file.seek(row["offset"])
                payload = unframe(file.read(row["size"]))
                at = row["offset"] + row["size"]
                ids.append(payload if row["id_bytes"] == 4
                           else np.frombuffer(payload, "<u2").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             schema.names)
        if file:
            file.close()

    return index.mapInArrow(read, schema)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start`` to an index: how many ids all documents before this one hold, over all files."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(  # one row per file
        "shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    return (index.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("before"))
            .drop("shard_start"))
