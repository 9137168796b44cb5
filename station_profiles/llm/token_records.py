"""Token sequences in files of length-delimited binary records.

A record is framed as: payload length (unsigned 64-bit), masked checksum of
those eight bytes, payload, masked checksum of the payload (checksums are
unsigned 32-bit; all numbers are little-endian).  The payload is the document
id (signed 64-bit; the lowest value stands for none), the number of tokens
(unsigned 32-bit), the bytes of each id (unsigned 8-bit; two or four, by
vocabulary size) and the ids, compressed with Zstandard.  A checksum is the CRC-32 turned right by 15 bits
plus a constant, so that checksums of data that holds checksums stay useful.

Records lie in ascending order of document id, over files that each cover a
range of ids.  A separate index, a Parquet table, names for each record its
file and byte offset, so that readers can fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from station_profiles.llm.word_pieces import WordPieces, split_words

NO_ID = -(2**63)
HEAD = "<qIB"
MASK_DELTA = 0xA282EAD8
INDEX = "file string, shard int, offset long, n_bytes long, doc_id long, first_token long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises ``ValueError`` if it is damaged."""
    length, length_crc = struct.unpack_from("<QI", record)
    payload = record[12 : 12 + length]
    if (length_crc != masked_crc(record[:8]) or len(record) != length + 16
            or struct.unpack_from("<I", record, 12 + length)[0] != masked_crc(payload)):
        raise ValueError("damaged record")
    return payload


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The store of a folder and the path there; ``file:/x`` is a common short form of ``file:///x``."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return pafs.FileSystem.from_uri(folder)


@lru_cache(maxsize=1)
def _worker_pieces(tokenizer: str) -> tuple[WordPieces, str]:
    letter = "H" if WordPieces(tokenizer, len).tokenizer.get_vocab_size() <= 2**16 else "I"
    return WordPieces(tokenizer, lambda ids: struct.pack(f"<{len(ids)}{letter}", *ids)), letter


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records below
    ``folder``, a new folder that all machines share.  Returns the index.

    A missing or empty text is a record of the end token alone.  Repeated ids
    give a record each, in an order that depends on their texts only; rows
    without an id come first.  A task that runs again writes a new file, and
    the index names only files of tasks that succeeded."""
    spark = documents.sparkSession
    fs, path = _file_system(folder)
    fs.create_dir(f"{path}/records")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pieces, letter = _worker_pieces(tokenizer)
        end = struct.pack(f"<{letter}", end_id)
        codec = pa.Codec("zstd", 1)
        shard = TaskContext.get().partitionId()
        name = f"part-{shard:06d}-{uuid.uuid4().hex}.rec"
        store, root = _file_system(folder)
        out, offset, first = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{root}/records/{name}", buffer_size=1 << 20)
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = b"".join(map(pieces.__getitem__, split_words(text or ""))) + end
                n = len(ids) // len(end)
                record = frame(struct.pack(HEAD, NO_ID if doc_id is None else doc_id, n, len(end)) + codec.compress(ids, asbytes=True))
                out.write(record)
                rows.append((name, shard, offset, len(record), doc_id, first, n))
                offset, first = offset + len(record), first + n
            types = (pa.string(), pa.int32(), *[pa.int64()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=[c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    (documents.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The saved index with ``start``: the number of tokens in all records before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file, so the running total over files stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select(
        F.col("shard").alias("of"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return (index.join(shards, index.shard == shards["of"])
            .select(*index.columns, (F.col("before") + F.col("first_token")).alias("start")))


def _read_payload(store: pafs.FileSystem, files: dict, path: str, offset: int, size: int) -> bytes:
    if path not in files:
        files.clear()
        files[path] = store.open_input_file(path)
    return unframe(files[path].read_at(size, offset))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the records that rows of the index
    point to.  Every checksum is tested."""
    return _read(index, folder, "ids array<int>",
                 pa.list_(pa.int32()), lambda ids: ids.astype(np.int32))


def summarize_token_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` read from the records; the last is
    the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return _read(index, folder, "ids_crc32 long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(index: DataFrame, folder: str, column: str, kind: pa.DataType, value) -> DataFrame:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        store, root = _file_system(folder)
        files: dict = {}
        for batch in batches:
            rows = []
            for name, offset, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                payload = _read_payload(store, files, f"{root}/records/{name}", offset, size)
                doc_id, n, width = struct.unpack_from(HEAD, payload)
                ids = np.frombuffer(codec.decompress(payload[struct.calcsize(HEAD):], n * width), f"<u{width}")
                rows.append((None if doc_id == NO_ID else doc_id, start, n, value(ids)))
            types = (pa.int64(), pa.int64(), pa.int64(), kind)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             names=["doc_id", "start", "n_tokens", column.split()[0]])

    return index.select("file", "offset", "n_bytes", "start").mapInArrow(
        read, f"doc_id long, start long, n_tokens long, {column}")
