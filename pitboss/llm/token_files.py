"""Token ids of a corpus in flat binary files that training jobs can map into memory.

A folder holds, for each range of ``doc_id``, three files of little-endian integers:

* ``*.tokens``   the ids of all documents, one after another (unsigned, 16 or 32 bits)
* ``*.offsets``  64-bit positions of the documents in it, and its length at the end
* ``*.ids``      the 64-bit ``doc_id`` of each document

and the table ``shards``, which names the files in order with ``base``, the number of
ids in all files before.  A task writes under a name of its own and the table lists
finished tasks only, so files of tasks that were lost or repeated are never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.batches import blocks, texts_of
from pitboss.llm.encoding import encoder, share_vocabulary
from pitboss.session import ship_package

NO_ID = np.iinfo(np.int64).min
SHARD = pa.schema([("shard", pa.int64()), ("name", pa.string()), ("width", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` is a new folder that all executors reach.  Null texts count as empty,
    a null ``doc_id`` comes first, and repeated rows are written as often as they occur.
    Ids take 16 bits where the vocabulary allows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = share_vocabulary(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared)
        width = 2 if max(encode.size - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        store, root = fs.FileSystem.from_uri(folder)
        ids, lengths = [], []
        out = None
        for block in blocks(batches):
            out = out or store.open_output_stream(f"{root}/{name}.tokens")
            for tokens in map(encode.encode, block.column("text").to_pylist()):
                out.write(tokens if width == 4 else np.frombuffer(tokens, "<u4").astype("<u2").tobytes())
                out.write(end)
                lengths.append(len(tokens) // 4 + 1)
            ids.append(block.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for kind, values in (("offsets", offsets), ("ids", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": task.partitionId(), "name": name, "width": width, "n_docs": len(lengths), "n_tokens": int(offsets[-1])}], SHARD
        )

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "shard long, name string, width long, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/finished")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/finished")  # one row for each file
    shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/shards")


def open_array(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: mapped into memory where the folder is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of a folder hold, one row per document.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end
    id) and ``ids_crc32``, the checksum of its ids as unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                path = f"{root}/{shard['name']}"
                tokens = open_array(store, f"{path}.tokens", f"<u{shard['width']}")
                offsets = open_array(store, f"{path}.offsets", "<i8")
                ids = open_array(store, f"{path}.ids", "<i8")
                ends = offsets.tolist()
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, mask=np.asarray(ids) == NO_ID),
                        pa.array(offsets[:-1] + shard["base"]),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
