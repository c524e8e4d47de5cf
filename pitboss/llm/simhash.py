"""Near copies by SimHash: every pair of fingerprints compared exactly, in tiles.

A text's fingerprint has 64 bits; texts that share most of their word shingles differ in
few of them.  Distinct fingerprints are dealt into tiles by how many of their bits are
set.  Two fingerprints whose counts differ by more than the radius differ in more bits
than the radius too, so only tiles with close counts are paired; within a pair of tiles
the counts of the four quarters rule out most comparisons in the same way, and numpy
compares the rest.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import drop_rows, map_blocks, texts_of
from pitboss.operators.graph import connected_components
from pitboss.session import fresh_dir, ship_package

TILE_ROWS = 32_768
BITS_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """A bit is set if it is set in over half of the shingles' 64-bit hashes; 0 without words.

    Words are what stands between ASCII white space, with A-Z in lower case; shorter texts
    are one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    parts = map(joined.__getitem__, map(slice, starts, ends[-n:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(seed)), np.uint64, n)
    counts = sum(
        np.unpackbits(hashes[i : i + BITS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
        for i in range(0, n, BITS_AT_ONCE)
    )
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its text as a long (a null text has no words)."""

    def read(block: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t, shingle) for t in block.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
        )

    return map_blocks(texts_of(docs), read, "doc_id long, fingerprint long")


def quarter_counts(values: np.ndarray) -> np.ndarray:
    """Set bits of each 16-bit quarter, one row for each value."""
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Values with equal quarter counts: the order that joins them, their counts and their places in it."""
    counts = quarter_counts(values)
    order = np.lexsort(counts.T)
    firsts = np.flatnonzero(np.any(np.diff(counts[order], axis=0, prepend=-1), axis=1))
    return order, counts[order[firsts]], np.split(np.arange(len(values)), firsts[1:])


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair of rows; a group is named by one of its rows."""
    while True:
        apart = group[a] != group[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        np.minimum.at(group, high, low)
        while np.any(group[group] != group):
            group[:] = group[group]


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within ``radius`` bits of each other, directly or over others.

    Compares ``left`` with ``right``, or with itself if there is no ``right``.  Gives at most
    one link for each value, as row numbers of both arrays one after the other.
    """
    order, counts, places = cells(left)
    if right is None:
        values, rows, base = left[order], order, 0
        others, other_counts, other_places = values, counts, places
    else:
        other_order, other_counts, other_places = cells(right)
        others, base = right[other_order], len(left)
        values, rows = left[order], np.concatenate([order, other_order + base])
    group = np.arange(len(rows))
    cell_of = np.repeat(np.arange(len(other_places)), list(map(len, other_places)))
    for at, (count, place) in enumerate(zip(counts, places)):
        close = np.abs(other_counts - count).sum(1) <= radius
        if right is None:
            close[:at] = False
        near = np.flatnonzero(close[cell_of])
        if not len(near):
            continue
        step = max(1, (1 << 21) // len(near))
        for i in range(0, len(place), step):
            some = place[i : i + step]
            x, y = np.nonzero(np.bitwise_count(values[some, None] ^ others[near]) <= radius)
            join_groups(group, some[x], near[y] + base)
    linked = np.flatnonzero(group != np.arange(len(group)))
    return rows[linked], rows[group[linked]]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints differ in at most ``radius`` bits.

    ``distinct`` holds ``id`` and ``fingerprint``, each value once.  The links join the same
    groups as all pairs would, with at most one link for each id and pair of tiles.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    counted = distinct.withColumn("n_bits", F.bit_count("fingerprint"))
    sizes = dict.fromkeys(range(65), 0) | {r[0]: r[1] for r in counted.groupBy("n_bits").count().collect()}
    parts = {n: -(-size // TILE_ROWS) for n, size in sizes.items()}
    first = np.cumsum([0, *(parts[n] for n in range(65))]).tolist()

    # Tile t is paired with itself and with all later tiles of up to ``radius`` more bits.
    table = F.array(*[F.struct(F.lit(first[n]).alias("first"), F.lit(parts[n]).alias("parts")) for n in range(65)])
    limits = F.array(*[F.lit(first[min(65, n + radius + 1)]) for n in range(65)])
    starts = F.array(*[F.lit(first[max(0, n - radius)]) for n in range(65)])
    tiled = counted.select(
        "id",
        "fingerprint",
        (table[F.col("n_bits")]["first"] + F.pmod(F.xxhash64("fingerprint"), table[F.col("n_bits")]["parts"])).cast("int").alias("tile"),
        (limits[F.col("n_bits")] - 1).alias("last"),
        starts[F.col("n_bits")].alias("start"),
    )
    dealt = tiled.select(
        "id", "fingerprint", "tile", F.explode(F.sequence("start", "last")).alias("other")
    ).select(
        "id", "fingerprint", (F.col("tile") > F.col("other")).alias("second"),
        F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
    )

    def compare(pair: pa.Table) -> pa.Table:
        ids = pair.column("id").to_numpy()
        values = pair.column("fingerprint").to_numpy().view(np.uint64)
        second = pair.column("second").to_numpy(zero_copy_only=False)
        alone = pair.column("a")[0] == pair.column("b")[0]
        rows = np.concatenate([np.flatnonzero(~second), np.flatnonzero(second)])
        a, b = tile_links(values[~second], None if alone else values[second], radius)
        return pa.table({"a": ids[rows[a]], "b": ids[rows[b]]})

    return dealt.groupBy("a", "b").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 5, radius: int = 3) -> DataFrame:
    """Groups of documents that are linked by fingerprints at most ``radius`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links, the document's own included.  Texts
    without words, null ones among them, have the fingerprint 0 and link like any other.
    Repeated rows are returned as often as they occur; documents without ``doc_id`` are
    not linked and have no component.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.mode("overwrite").parquet(folder)
    found = spark.read.parquet(folder)
    distinct = found.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(near_links(distinct, radius))
    labels = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("label")
    )
    return found.join(labels, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("label")).alias("component_id"),
    )


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are not the first of their group of near copies."""
    return drop_rows(docs, groups.where("component_id <> doc_id").select("doc_id"))
