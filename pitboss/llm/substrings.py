"""Passages repeated across documents, found with FM-indexes.

A window is ``WINDOW`` neighbouring words.  It goes if the same words also stand in a
document with a smaller ``doc_id``.

Comparing every document with an index of all others would take time with the square of the
corpus.  Instead, windows are dealt out by content: the smallest hash among the shorter runs
of words in a window is its anchor, so equal windows have equal anchors wherever they stand.
Neighbouring windows with one anchor form a segment.  Segments that occur several times are
kept once, with their smallest document.  Anchors with one segment need no search; all other
segments go, by anchor, to shards.  Each shard builds a compressed FM-index of its segments
and streams them through it: a backward search finds how often each window occurs, up to the
threshold, and the smallest document that holds it.

A passage in very many documents gives its anchors a segment for each of its surroundings.
The segments of such anchors are dealt out again, window by window, by all the words of the
window: equal windows still meet, and the work grows with the number of windows only.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import Memo, map_blocks, sent_if_small, texts_of, written
from pitboss.llm.fmindex import FMIndex
from pitboss.session import fresh_dir, ship_package

RUN = 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SEGMENTS_PER_INDEX = 8_000

_hashes = Memo(xxhash.xxh64_intdigest)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    ones = np.ones(size, np.uint64)
    return tuple(np.concatenate([ones[:1], np.cumprod(ones[1:] * b)]) for b in (BASE, INVERSE))


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == size else np.minimum(values[: len(values) - size + reach], values[size - reach :])


def segments_of(text: str, window: int) -> np.ndarray:
    """Rows of anchor, content hash, first word and number of windows, as unsigned integers."""
    words = text.encode().split()
    if len(words) < window:
        return np.zeros((0, 4), np.uint64)
    run = min(RUN, window)
    up, down = powers(1 << len(words).bit_length())
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(words)])])

    def content(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * down[start]
        value = (value ^ (value >> np.uint64(32))) * BASE
        return value ^ (value >> np.uint64(29))

    starts = np.arange(len(words) - run + 1)
    anchors = smallest(content(starts, starts + run), window - run + 1)
    # A segment ends where the anchor changes, or after as many windows as one run can anchor.
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    size = np.diff(first, append=len(anchors))
    parts = -(-size // (window - run + 1))
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + nth * (window - run + 1)
    count = np.diff(begin, append=len(anchors))
    return np.stack([anchors[begin], content(begin, begin + count + window - 1), begin.astype(np.uint64), count.astype(np.uint64)], 1)


def find_segments(docs: DataFrame, window: int) -> DataFrame:
    """Every segment of every text: ``anchor``, ``content``, ``doc_id``, ``start`` and ``windows``."""

    def find(block: pa.RecordBatch) -> pa.RecordBatch:
        found = [segments_of(t, window) for t in block.column("text").to_pylist()]
        rows = np.concatenate([*found, np.zeros((0, 4), np.uint64)])
        ids = np.repeat(block.column("doc_id").to_numpy(), [len(f) for f in found])
        anchor, content, start, windows = rows.T
        columns = [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in (anchor, content)]
        columns += [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc_id", "start", "windows"])

    return map_blocks(texts_of(docs.where("doc_id IS NOT NULL")), find, "anchor long, content long, doc_id long, start int, windows int")


def repeated_windows(segments: list[bytes], doc_ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each segment, which of its windows also occur in a segment with a smaller ``doc_id``."""
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(w, len(numbers) + 1) for w in s.split()] for s in segments]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text = np.concatenate([np.array([*w, 0], np.int64) for w in words])
    begins = np.cumsum(lengths + 1) - lengths - 1
    index = FMIndex(text)
    owner = np.repeat(doc_ids, lengths + 1)[index.order]

    # One search for each window, from its last word back.
    counts = lengths - window + 1
    segment = np.repeat(np.arange(len(words)), counts)
    end = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum()) + window
    search = np.arange(len(segment))
    low, high = np.zeros(len(search), np.int64), np.full(len(search), len(owner))
    for step in range(1, window + 1):
        low, high = index.extend(low, high, text[end[search] - step])
        going = high - low > 1  # besides itself
        search, low, high = search[going], low[going], high[going]
    result = np.zeros(len(segment), bool)
    if len(search):
        # Ranges of different windows do not overlap.
        firsts, which = np.unique(low, return_inverse=True)
        lasts = np.zeros(len(firsts), np.int64)
        lasts[which] = high
        bounds = np.stack([firsts, lasts], 1).ravel()
        least = np.minimum.reduceat(np.append(owner, 0), bounds)[::2]
        result[search] = least[which] < doc_ids[segment[search]]
    return np.split(result, np.cumsum(counts)[:-1])


def _search(texts: DataFrame, window: int) -> DataFrame:
    """Search the segments of each shard; gives the ``ranges`` of words that each one loses."""
    ship_package(texts.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(shard: pa.Table) -> pa.Table:
        found = repeated_windows(shard.column("words").to_pylist(), shard.column("doc_id").to_numpy(), window)
        ranges = []
        for lost in found:
            edges = np.flatnonzero(np.diff(lost, prepend=False, append=False)).tolist()
            ranges.append([{"start": a, "end": b + window - 1} for a, b in zip(edges[::2], edges[1::2])])
        return pa.table({"anchor": shard.column("anchor"), "content": shard.column("content"), "ranges": pa.array(ranges, kind)})

    found = texts.groupBy("shard").applyInArrow(search, "anchor long, content long, ranges array<struct<start:int,end:int>>")
    return found.where(F.size("ranges") > 0)


def _match_windows(texts: DataFrame, folder: str, window: int) -> DataFrame:
    """As :func:`_search`, by the hash of every single window.

    Equal windows have equal anchors, so two hashes, 128 bits, must agree.
    """

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, hashes = [], [], []
        for row, segment in enumerate(block.column("words").to_pylist()):
            words = segment.split()
            for start in range(len(words) - window + 1):
                rows.append(row)
                starts.append(start)
                hashes.append(xxhash.xxh64_intdigest(b" ".join(words[start : start + window])))
        own = [block.column(c).take(pa.array(rows, pa.int64())) for c in ("anchor", "content", "doc_id")]
        return pa.RecordBatch.from_arrays([*own, pa.array(starts, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64))], ["anchor", "content", "doc_id", "start", "hash"])

    windows = written(map_blocks(texts, cut, "anchor long, content long, doc_id long, start int, hash long"), f"{folder}/all")
    earliest = windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    earliest = sent_if_small(written(earliest, f"{folder}/earliest"))
    later = windows.join(earliest, ["anchor", "hash"]).where("doc_id > a")
    return later.groupBy("anchor", "content").agg(F.collect_list(F.struct("start", (F.col("start") + window).alias("end"))).alias("ranges"))


def _read_words(docs: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """The words of segments, read in their first document: ``anchor``, ``content``, ``doc_id`` and ``words``."""
    wanted = segments.groupBy("first_id").agg(F.collect_list(F.struct("anchor", "content", "start", "windows")).alias("wanted"))

    def read(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, text, some in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
            words = text.encode().split()
            rows += [(s["anchor"], s["content"], doc, b" ".join(words[s["start"] : s["start"] + s["windows"] + window - 1])) for s in some]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "content", "doc_id", "words"])

    texts = texts_of(docs).join(wanted, F.col("doc_id") == F.col("first_id")).select("doc_id", "text", "wanted")
    return map_blocks(texts, read, "anchor long, content long, doc_id long, words binary")


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """The words that each document loses: ``doc_id`` and ``ranges``, arrays of ``start`` and ``end``."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "segments")
    find_segments(docs, window).write.mode("overwrite").parquet(f"{folder}/all")
    segments = spark.read.parquet(f"{folder}/all")
    distinct = segments.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.min_by("start", "doc_id").alias("start"), F.max("windows").alias("windows")
    )
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first_id").alias("a"), F.max("last_id").alias("b")).where("a < b")
    distinct.join(anchors.select("anchor", "n"), "anchor").write.mode("overwrite").parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Segments whose anchor has others: anchors with few go whole to one index.
    few = shared.where(F.col("n").between(2, SEGMENTS_PER_INDEX))
    many = shared.where(F.col("n") > SEGMENTS_PER_INDEX)
    shards = few.count() // SEGMENTS_PER_INDEX + 1
    dealt = _read_words(docs, few, window).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    found = _search(dealt, window)
    if not many.isEmpty():
        found = found.unionByName(_match_windows(_read_words(docs, many, window), f"{folder}/windows", window))
    found.write.mode("overwrite").parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").withColumnRenamed("ranges", "found")

    # Copies of a segment in later documents go as a whole, those in the first as found.
    lost = shared.join(found, ["anchor", "content"], "left").where("first_id < last_id OR found IS NOT NULL").select("anchor", "content", "first_id", "found")
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("windows") + window - 1).alias("end")))
    members = segments.join(lost, ["anchor", "content"]).select(
        "doc_id", F.col("start").alias("at"), F.inline(F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.coalesce("found", F.array())))
    )
    return members.groupBy("doc_id").agg(F.collect_list(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every text without the windows that an earlier document holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    space.  Words are what stands between ASCII white space.  Windows are judged on the texts
    as given.  A null text has no words; documents without ``doc_id`` lose none and take none
    from others; rows that repeat a ``doc_id`` are one document and lose the same places.
    """
    ranges = repeated_ranges(docs, window).withColumnRenamed("doc_id", "id")

    def remove(block: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, kept = [], [], []
        for text, lost in zip(block.column("text").to_pylist(), block.column("ranges").to_pylist(), strict=True):
            words = text.encode().split()
            stays = np.ones(len(words), bool)
            for part in lost or ():
                stays[part["start"] : part["end"]] = False
            sizes.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(w for w, s in zip(words, stays.tolist()) if s) if removed[-1] else b" ".join(words))
        columns = [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    texts = texts_of(docs).join(ranges, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges")
    return map_blocks(texts, remove, "doc_id long, n_words long, n_removed long, kept string")
