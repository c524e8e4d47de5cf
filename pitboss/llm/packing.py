"""Packing documents into training sequences of fixed length by minimum bin slack.

Each sequence is filled with the combination of remaining pieces that leaves the least
room.  Which combination that is depends on the pieces' lengths alone, so the plan is
made from the number of pieces of each length, at most ``capacity`` counts however large
the corpus is, and then carried out on Spark: the pieces of each length are numbered and
the plan tells each number its sequence and place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.llm.batches import map_blocks, texts_of
from pitboss.llm.encoding import encoder, share_vocabulary
from pitboss.session import fresh_dir

ROWS_PER_BUCKET = 20_000


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, repeats included, whose sum comes closest to ``room`` without passing it.

    ``counts[n]`` pieces of length n are at hand.  Bit s of a layer says that some of the
    lengths tried so far sum to s.
    """
    reached, layers, target = 1, [], 1 << room
    within = (target << 1) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            more = reached | (reached << length) & within
            if more == reached:
                break
            layers.append((length, reached))
            reached = more
            if reached & target:
                break
        if reached & target:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(layers):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Sequences for ``counts[n]`` pieces of each length n up to the capacity.

    Each sequence takes the longest piece left and the fullest combination for the rest;
    a combination is used again as long as its pieces last.  Rows of the result: length,
    first number of the pieces it is about, first sequence, pieces of this length in each
    sequence, place of the first of them.  Rows of one length are in order of numbers.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    used, rows, sequence = np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = [longest, *fullest(counts, capacity - longest)]
            counts[longest] += 1
            lengths, each = np.unique(chosen, return_counts=True)
            repeats = int((counts[lengths] // each).min())
            place = 0
            for length, n in zip(lengths.tolist(), each.tolist(), strict=True):
                rows.append((length, used[length], sequence, n, place))
                used[length] += n * repeats
                counts[length] -= n * repeats
                place += n * length
            sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each text's ids and ``end_id``, cut into pieces of ``capacity`` if they are more.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    end, step = np.array([end_id], dtype="<u4").tobytes(), capacity * 4

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        encode, found = encoder(shared).encode, []
        for doc, tokens in zip(block.column("doc_id").to_pylist(), map(encode, block.column("text").to_pylist()), strict=True):
            tokens += end
            for piece, at in enumerate(range(0, len(tokens), step)):
                part = tokens[at : at + step]
                found.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*found, strict=True)) or [[]] * (5 + with_ids)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = dict(zip(names, ["long", "int", "long", "long", "long", "binary"]))
    return map_blocks(texts_of(docs), cut, ", ".join(f"{n} {k}" for n, k in kinds.items()))


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` ids.

    Adds ``sequence_id`` and ``offset`` to the pieces of :func:`cut_documents`.  Sequences
    have no gaps.  A null or empty text is a piece that holds the end id alone; repeated
    rows are placed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "pieces")
    cut_documents(docs, vocabulary, end_id, capacity, with_ids).write.mode("overwrite").parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    plan = plan_sequences(counts)

    # Number the pieces of each length: within buckets first, then across them.
    buckets = int(counts.sum() // ROWS_PER_BUCKET + 1)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = (
        dealt.withColumn("number", F.row_number().over(inside))
        .join(before, ["length", "bucket"])
        .withColumn("number", F.col("number") - 1 + F.col("before"))
        .select(*pieces.columns, "number")
    )
    names, stride = pieces.columns, counts.max() + 1
    keys = plan[:, 0] * stride + plan[:, 1]

    def place(block: pa.RecordBatch) -> pa.RecordBatch:
        length = block.column("length").to_numpy()
        number = block.column("number").to_numpy()
        row = np.searchsorted(keys, length * stride + number, side="right") - 1
        _, first, sequence, each, offset = plan[row].T
        nth = number - first
        columns = [block.column(name) for name in names]
        columns += [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
        return pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return map_blocks(numbered, place, f"{kinds}, sequence_id long, offset long")
