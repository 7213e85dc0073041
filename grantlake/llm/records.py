"""Token ids as binary record files, with an index for reading records in any order.

A file is a sequence of records, each one token sequence:

    length of the payload   8 bytes, little endian
    masked CRC-32 of those  4 bytes
    payload                 token ids, 2 bytes each, or 4 for vocabularies beyond 65,536 ids
    masked CRC-32 of it     4 bytes

The index is a Parquet table beside the files with one row per record, so a
training job can shuffle rows of the index and seek to each record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.bpe import encoder, read_specification, text_groups
from grantlake.llm.tokens import DOCUMENTS, tokenizer_path
from grantlake.session import work_dir
from grantlake.sources.tables import read_table

#: Bytes before and after a payload.
HEAD_BYTES, CHECK_BYTES = 12, 4
#: Added to the rotated checksum, so that checksums of data that holds checksums stay sound.
MASK = 0xA282EAD8
END_OF_DOCUMENT = 1

INDEX_COLUMNS = "part int, row long, file string, id_bytes int, doc_id long, position long, start long, n_tokens long"


def masked(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(data: memoryview) -> memoryview:
    """The payload of the record that ``data`` begins with; damaged records are an error."""
    length, check = struct.unpack_from("<QI", data)
    payload = data[HEAD_BYTES : HEAD_BYTES + length]
    if masked(bytes(data[:8])) != check or len(payload) != length or masked(payload) != struct.unpack_from("<I", data, HEAD_BYTES + length)[0]:
        raise ValueError("damaged record")
    return payload


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds ``path``, a plain path or a URI, and the path within it."""
    scheme, _, rest = path.partition(":")
    return pafs.FileSystem.from_uri("/" + rest.lstrip("/") if scheme == "file" else path)


def writer(folder: str, specification, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one sorted partition to a file of its own and yield its index rows.

        Every attempt at a task has its own file name, so a repeated attempt
        never touches what an earlier one wrote.
        """
        known = encoder(specification.value)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.rec"
        store, place = file_system(folder)
        kind = np.dtype("<u2" if max(known.size, end_id + 1) <= 1 << 16 else "<u4")
        row = position = start = 0
        out = None
        for batch in batches:
            out = out or store.open_output_stream(f"{place}/{name}")
            ids, at = batch.column(0), 0
            for texts in text_groups(batch.column(1)):
                encoded = known.encode(texts)
                values = np.insert(encoded.ids, encoded.first[1:], end_id).astype(kind)
                counts = np.diff(encoded.first) + 1
                ends = counts.cumsum()
                records = [frame(values[a:b].tobytes()) for a, b in zip(ends - counts, ends, strict=True)]
                out.write(b"".join(records))
                sizes = np.array([len(x) for x in records])
                rows = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(rows, part), pa.int32()),
                        pa.array(row + np.arange(rows)),
                        pa.array([name] * rows),
                        pa.array(np.full(rows, kind.itemsize), pa.int32()),
                        ids.slice(at, rows),
                        pa.array(position + sizes.cumsum() - sizes),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                    ],
                    names=[x.split()[0] for x in INDEX_COLUMNS.split(", ")],
                )
                row, at, position, start = row + rows, at + rows, position + int(sizes.sum()), start + int(ends[-1])
        if out:
            out.close()

    return write


def write_records(spark: SparkSession, documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode all texts and write them to ``folder`` in ascending order of ``doc_id``.

    Documents without an id come first.  Documents with one id are ordered by
    a hash of their text.  A null or empty text is a record with the end id
    alone, and an empty table gives an empty index.  Other columns are left.
    """
    specification = spark.sparkContext.broadcast(read_specification(spark, tokenizer))
    store, place = file_system(folder)
    store.create_dir(place)
    order = ["doc_id", F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(writer(folder, specification, end_id), INDEX_COLUMNS).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record; ``start`` counts the ids of all records before it, over all files."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per file: as few as the write had tasks.
    before = [(x.part, x.total) for x in files.orderBy("part").collect()]
    totals = np.cumsum([0, *(x[1] for x in before)])
    starts = spark.createDataFrame([(part, int(total)) for (part, _), total in zip(before, totals, strict=False)], "part int, before long")
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(folder)
        name, file = None, None
        for batch in batches:
            columns = {x: batch.column(x).to_pylist() for x in ("file", "position", "n_tokens", "id_bytes")}
            found = []
            for path, position, count, size in zip(*columns.values(), strict=True):
                if path != name:
                    name, file = path, store.open_input_file(f"{place}/{path}")
                data = file.read_at(HEAD_BYTES + count * size + CHECK_BYTES, position)
                found.append(np.frombuffer(unframe(memoryview(data)), dtype=f"<u{size}").astype("<u4").tobytes())
            kept = [batch.column(x) for x in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return read


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Read the records that ``index`` lists (all by default): doc_id, start, n_tokens and ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    index = index if index is not None else read_index(spark, folder)
    return index.mapInArrow(reader(folder), "doc_id long, start long, n_tokens long, ids binary")


def document_records(spark: SparkSession, base_dir: str, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write every document as a token record, read all files back, and give each record's place and checksum."""
    folder = folder or work_dir(spark, "records")
    write_records(spark, read_table(spark, base_dir, DOCUMENTS), folder, tokenizer or tokenizer_path("word_bpe_49k.json"))
    return read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
