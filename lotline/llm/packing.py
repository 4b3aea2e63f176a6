"""Packing of documents into fixed-length training sequences with a bounded set of open windows."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotline.llm.tokens import encoder

_FLUSH_BYTES = 4 << 20


class Packer:
    """Places pieces best-fit into at most ``open_windows`` windows of ``length`` ids.

    A piece is ``(document, start, ids)``. Where a piece fits into no window and no other may be
    opened, the fullest one is topped up with the head of the piece and emitted, and the rest is
    placed anew. So every emitted sequence is full, and a document is cut at most once for each.
    """

    def __init__(self, length: int, open_windows: int):
        self.length, self.limit = length, open_windows
        self.open: list[tuple[int, int, list]] = []  # free ids, serial number, pieces; sorted
        self.serial = 0

    def add(self, document, ids: bytes) -> Iterator[list]:
        """Place one document's ids (four bytes each); yields the sequences that became full."""
        start, size = 0, len(ids) // 4
        while size - start >= self.length:
            yield [(document, start, ids[4 * start:4 * (start + self.length)])]
            start += self.length
        while start < size:
            need = size - start
            at = bisect_left(self.open, (need,))
            if at < len(self.open):
                free, serial, pieces = self.open.pop(at)
            elif len(self.open) < self.limit:
                free, serial, pieces = self.length, self.serial, []
                self.serial += 1
            else:
                free, serial, pieces = self.open.pop(0)
            taken = min(need, free)
            pieces.append((document, start, ids[4 * start:4 * (start + taken)]))
            start += taken
            if taken == free:
                yield pieces
            else:
                insort(self.open, (free - taken, serial, pieces))

    def close(self) -> Iterator[list]:
        """Merge what is left in the open windows: full sequences first, then ever smaller ones
        whose lengths are powers of two and need no padding."""
        rest = [piece for _, _, pieces in self.open for piece in pieces]
        left = sum(len(ids) for _, _, ids in rest) // 4
        self.open = []
        rest.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                document, start, ids = rest.pop()
                if len(ids) // 4 > room:
                    rest.append((document, start + room, ids[4 * room:]))
                    ids = ids[:4 * room]
                sequence.append((document, start, ids))
                room -= len(ids) // 4
            yield sequence


def pack_documents(docs: DataFrame, spec: str, length: int = 1024, open_windows: int = 64,
                   end_id: int = 0) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null text counts as empty; each document ends with ``end_id``, so that even an
    empty one has a piece. Rows with equal or null ids are packed as separate documents. Each
    partition is packed in one pass over its rows, holding only its open windows, and nothing is
    shuffled; an empty table gives no rows.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(spec), Packer(length, open_windows)
        end = np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        id_type, rows, held = pa.null(), [], 0

        def placed(pieces: list) -> int:
            nonlocal number
            offset = 0
            for (doc_id, tokens), start, ids in pieces:
                rows.append((doc_id, start, ids, tokens, number, offset))
                offset += len(ids) // 4
            number += 1
            return 4 * offset

        def flushed() -> pa.RecordBatch:
            kinds = (id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.names)
            rows.clear()
            return batch

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                for sequence in packer.add((doc_id, len(ids) // 4), ids):
                    held += placed(sequence)
                if held >= _FLUSH_BYTES:
                    yield flushed()
                    held = 0
        for sequence in packer.close():
            placed(sequence)
        if rows:
            yield flushed()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
