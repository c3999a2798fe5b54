"""Packing token sequences with harmonic classes.

Documents are tokenized and cut so that every piece has a length of
capacity / k for a k that is a power of two. A class holds the pieces of one
such length, and a sequence of that class takes exactly k of them, so full
sequences have no padding. Each task fills the sequences of its own documents
in one pass and holds only the open sequence of each class, so nothing is
shuffled and memory does not grow with the input. The pieces a task has left
at its end form shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
CACHED_UNITS = 200_000
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROWS_PER_BATCH = 4096

PIECES = ("start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")
_ARROW = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64())]


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A byte-level BPE never merges across a space that precedes a visible
    character, so texts are cut there and the ids of each unit are kept and
    reused. A text with runs of spaces, where that does not hold, is encoded
    whole.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def whole(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, unit: str) -> bytes | None:
        found = None if unit[:2].isspace() else self.whole(unit)
        self[unit] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_UNITS:
            self.clear()
        first, *rest = text.split(" ")
        try:
            parts = [self[" " + u if u else "  "] for u in rest]
            if first:
                if first[0].isspace():
                    return self.whole(text)
                parts.insert(0, self[first])
            return b"".join(parts)
        except TypeError:  # a unit that cannot be encoded alone
            return self.whole(text)


class SequenceFiller:
    """Places pieces of power-of-two lengths into sequences of one task."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """(start, length) of a document's pieces, longest first."""
        start, size = 0, self.capacity
        while start < length:
            while size > length - start:
                size //= 2
            yield start, size
            start += size

    def add(self, length: int, piece: tuple) -> list[tuple]:
        """Take a piece; return the sequence it completes, else nothing."""
        pieces = self.open.setdefault(length, [])
        pieces.append(piece)
        if len(pieces) * length < self.capacity:
            return []
        self.open[length] = []
        return self._placed(length, pieces)

    def rest(self) -> Iterator[list[tuple]]:
        """The open sequences, split so that each length is a power of two."""
        for length, pieces in self.open.items():
            while pieces:
                n = 1 << (len(pieces).bit_length() - 1)
                yield self._placed(length, pieces[:n])
                pieces = pieces[n:]

    def _placed(self, length: int, pieces: list[tuple]) -> list[tuple]:
        self.next_id += 1
        return [(*p, self.next_id - 1, i * length, length * len(pieces)) for i, p in enumerate(pieces)]


_encoders: dict[str, TokenBytes] = {}


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize with the byte-level BPE of ``ranks_file`` (base64 token and
    rank per line) and pack. One row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (the document's ids with its end id), ``sequence_id``, ``offset`` and
    ``sequence_length``.

    ``capacity`` must be a power of two. A null or empty text is packed as its
    end id alone. Repeated rows are packed once each, and other columns are
    ignored; an empty table gives no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(ranks_file) or _encoders.setdefault(ranks_file, TokenBytes(ranks_file))
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 33)
        out: list[tuple] = []
        schema = None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), *(pa.field(*f) for f in _ARROW)])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                for start, length in filler.cut(n):
                    out += filler.add(length, (doc_id, start, length, ids[4 * start:4 * (start + length)], n))
                    if len(out) >= _ROWS_PER_BATCH:
                        yield flush()
        for sequence in filler.rest():
            out += sequence
            if len(out) >= _ROWS_PER_BATCH:
                yield flush()
        if out:
            yield flush()
        encoder.clear()  # the process goes on to other tasks

    return rows.mapInArrow(pack, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    CRC-32 of its token ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length")
