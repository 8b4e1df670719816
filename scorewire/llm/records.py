r"""Token files: length-delimited binary records with checksums, and an offset index for shuffled reads.

A record is

    length    8 bytes, of the data
    check     4 bytes, masked CRC-32 of the length
    data      1 byte of flags, 8 bytes document id, then the token ids
    check     4 bytes, masked CRC-32 of the data
    ``\n``    1 byte, always there

All numbers are little-endian.  Ids take 2 bytes each, or 4 if flag 2 is set; flag 1 says that the
document has an id.  Spark's text writer commits the files, so a lost task leaves no half file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewire.llm.encoding import encode_texts

#: A file holds so many blocks of records at most, and a block so many bytes or one longer record.  Each file
#: is read as a whole by one task.
BLOCKS_PER_FILE, BLOCK = 4, 4 << 20

_HAS_ID, _WIDE = 1, 2
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<Bq")
_CHECK = struct.Struct("<I")
INDEX = "file string, offset long, size long, doc_id long, before long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum over data that holds checksums stays sound."""
    check = crc32(data)
    return ((check >> 15 | check << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record, without the line feed; ``ids`` are little-endian unsigned 32-bit integers."""
    numbers = np.frombuffer(ids, "<u4")
    wide = len(numbers) > 0 and int(numbers.max()) > 0xFFFF
    flags = _HAS_ID * (doc_id is not None) | _WIDE * wide
    data = _KEY.pack(flags, doc_id or 0) + (ids if wide else numbers.astype("<u2").tobytes())
    length = struct.pack("<Q", len(data))
    return length + _CHECK.pack(masked(length)) + data + _CHECK.pack(masked(data))


def unframe(content: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and total size of the record at ``offset``; ValueError if it is damaged."""
    length, check = _HEAD.unpack_from(content, offset)
    if masked(content[offset : offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    begin, end = offset + _HEAD.size, offset + _HEAD.size + length
    if masked(content[begin:end]) != _CHECK.unpack_from(content, end)[0] or content[end + 4] != 0x0A:
        raise ValueError(f"damaged record at byte {offset}")
    flags, doc_id = _KEY.unpack_from(content, begin)
    ids = np.frombuffer(content[begin + _KEY.size : end], "<u4" if flags & _WIDE else "<u2")
    return (doc_id if flags & _HAS_ID else None), ids, end + 5 - offset


def read_record(file: BinaryIO, offset: int, size: int) -> tuple[int | None, np.ndarray]:
    """Read one document through the index, as a training loader does in shuffled order."""
    file.seek(offset)
    return unframe(memoryview(file.read(size)), 0)[:2]


def write_records(docs: DataFrame, tokenizer: Broadcast[str], end_id: int, path: str) -> None:
    """Encode ``text`` of every row, end it with ``end_id`` and write the ids to ``path`` by ``doc_id``.

    A null text counts as empty.  Rows without ``doc_id`` come first and repeated rows are all kept.
    Other columns are ignored; an empty table gives files without records.
    """

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(tokenizer, batch.column(1), end_id)):
                record = frame(doc_id, ids)
                if block and held + len(record) > BLOCK:
                    yield pa.record_batch([pa.array([b"\n".join(block)], pa.binary())], names=["block"])
                    block, held = [], 0
                block.append(record)
                held += len(record) + 1
        if block:
            yield pa.record_batch([pa.array([b"\n".join(block)], pa.binary())], names=["block"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(framed, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).option("compression", "none").text(path)


def _contents(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in ``path``, check every record and say where each document lies.

    ``before`` is the number of ids before the record in its file; ``with_starts`` adds those of the
    files before it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                found, before, offset, data = [], 0, 0, memoryview(content.as_buffer())
                while offset < len(data):
                    doc_id, ids, size = unframe(data, offset)
                    found.append((name.as_py(), offset, size, doc_id, before, len(ids), crc32(ids.astype("<u4").tobytes())))
                    before, offset = before + len(ids), offset + size
                if found:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
                    yield pa.record_batch(columns, names=names)

    names = [column.split()[0] for column in INDEX.split(", ")]
    kinds = [pa.string(), *[pa.int64()] * 6]
    return _contents(spark, path).mapInArrow(scan, INDEX)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all files and records before a record.

    Only one row per file goes through the running sum over files.
    """
    number = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("files_before"))
    return index.join(files, "file").withColumn("start", F.col("files_before") + F.col("before")).drop("files_before", "before")


def save_index(spark: SparkSession, path: str, index_path: str) -> None:
    """Write the offset index of all files in ``path`` as Parquet, for loaders that read documents in any order.

    Every record is read and checked for it.
    """
    with_starts(index_records(spark, path)).write.parquet(index_path)


def read_through_index(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Read the records of ``index`` where it says that they lie, and return the index.

    It may hold a part of all records, such as a shuffled batch.  Only files that it names are moved.
    ValueError if a record is damaged or isn't the one that the index names, or if its file is missing.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, own in zip(batch.column(0), batch.column(1), batch.column(2)):
                if not content.is_valid:
                    raise ValueError(f"{name} is in the index, but there is no such file")
                data, entries = memoryview(content.as_buffer()), pa.RecordBatch.from_struct_array(own.values)
                wanted = (entries.column(key).to_pylist() for key in ("offset", "size", "doc_id", "ids_crc32"))
                for offset, size, doc_id, check in zip(*wanted):
                    found, ids, _ = unframe(data[offset : offset + size], 0)
                    if found != doc_id or crc32(ids.astype("<u4").tobytes()) != check:
                        raise ValueError(f"the record at byte {offset} of {name} isn't that of the index")
                yield entries

    entries = index.groupBy("file").agg(F.collect_list(F.struct(*index.columns)).alias("entries"))
    # The side of the index is the smaller one; the files' contents needn't be sorted.
    both = _contents(spark, path).join(entries.hint("shuffle_hash"), "file", "right").select("file", "content", "entries")
    return both.mapInArrow(read, index.schema)
