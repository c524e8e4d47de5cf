"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

Every conversation is a sequence of turns.  The sequences are sorted, over range partitions,
so that conversations with a common opening are neighbours.  Each two neighbours are linked by
the number of turns they share.  A union-find takes the links of a partition from the longest
to the shortest: whenever it merges two groups, their common opening becomes a branching node
of the trie.  The nodes between two branching ones follow from their depths.

A node that holds the first or last conversation of its partition may go on in the next one.
Of each partition's forest only these nodes are left open, two paths at most.  They are merged
across the boundaries by their openings; counts and sums add up, once the turns shared across
a boundary are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.llm.batches import map_sorted, sent_if_small, written
from pitboss.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
# A turn is known by this many bytes of its hash.
DIGEST = 16
IDS_PER_ROW = 4096
NODE = """task int, key binary, above binary, at_first boolean, at_last boolean, ended boolean, depth long, conv_id long,
    parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, words_before long, words long, ends_sha256 string,
    part int, ends string"""
NOBODY = hashlib.sha256().hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``path``, the digests of its turns one after the other, and their ``n_words``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    step = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("n_words")
    )


def shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each sequence has in common with the one before it, at its start."""
    shared = np.zeros(len(lengths), np.int64)
    going, depth = np.arange(1, len(lengths)), 0
    while True:
        going = going[np.minimum(lengths[going], lengths[going - 1]) > depth]
        going = going[turns[starts[going] + depth] == turns[starts[going - 1] + depth]]
        if not len(going):
            return shared
        depth += 1
        shared[going] = depth


def merge_neighbours(ids: list[int], lengths: list[int], shared: np.ndarray) -> dict[str, np.ndarray]:
    """The branching nodes and the ends of sorted sequences, from links between neighbours.

    Returns for each node its ``depth``, the ``first`` and ``last`` row below it, its ``least`` id, the number of
    its ``children`` and its ``parent``, -1 for the top one.  A node as deep as its parent is a part of it.
    """
    first, last, depth, least = list(range(len(ids))), list(range(len(ids))), list(lengths), list(ids)
    parent, children = [-1] * len(ids), [0] * len(ids)
    group, top = list(range(len(ids))), list(range(len(ids)))

    def find(row: int) -> int:
        while group[row] != row:
            group[row] = row = group[group[row]]
        return row

    for row in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        left, right, common = find(row - 1), find(row), int(shared[row])
        node, other = top[left], top[right]
        if depth[node] > common:  # the groups part here
            parent[node] = len(depth)
            for values, value in ((first, first[node]), (last, last[node]), (depth, common), (least, least[node]), (parent, -1), (children, 1)):
                values.append(value)
            node = top[left] = parent[node]
        children[node] += depth[other] > common
        parent[other], last[node], least[node] = node, last[other], min(least[node], least[other])
        group[right] = left
    return {n: np.array(v, np.int64) for n, v in dict(first=first, last=last, depth=depth, least=least, parent=parent, children=children).items()}


def _opening_keys(path: bytes) -> list[bytes]:
    """A key for every opening of a sequence, the empty one first."""
    opening = hashlib.sha256()
    keys = [opening.digest()[:DIGEST]]
    for at in range(0, len(path), DIGEST):
        opening.update(path[at : at + DIGEST])
        keys.append(opening.digest()[:DIGEST])
    return keys


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the sorted sequences of one partition, those on its first and last path with a key."""
    rows = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([])])
    if not rows.num_rows:
        return
    ids, n = rows.column("conv_id").to_numpy(), rows.num_rows
    lengths = np.fromiter((len(p) // DIGEST for c in rows.column("path").chunks for p in c.to_pylist()), np.int64, n)
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(p for c in rows.column("path").chunks for p in c.to_pylist()), f"V{DIGEST}")
    words = np.concatenate([[0], *(c.flatten().to_numpy() for c in rows.column("n_words").chunks)]).cumsum().astype(np.int64)
    shared = shared_turns(turns, starts, lengths)
    nodes = merge_neighbours(ids.tolist(), lengths.tolist(), shared)

    def up_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return words[starts[row] + depth] - words[starts[row]]

    # Sums over all rows before each row, so that a node's own are a difference.
    shared_words = np.concatenate([[0], np.cumsum(up_to(np.arange(n), shared))])
    goes_on = np.append(shared[1:] == lengths[:-1], False)
    leaves = np.concatenate([[0], np.cumsum(~goes_on)])
    same = np.append(goes_on[:-1] & (lengths[1:] == lengths[:-1]), False)
    stops = np.flatnonzero(~same)
    end_of = stops[np.searchsorted(stops, np.arange(n))] + 1  # where a run of equal sequences ends

    # Each node stands for all depths from below its parent to its own.
    above = np.where(nodes["parent"] < 0, -1, nodes["depth"][nodes["parent"]])
    times = nodes["depth"] - above
    node = np.repeat(np.arange(len(times)), times)
    depth = np.arange(len(node)) - np.repeat(np.cumsum(times) - times, times) + above[node] + 1
    own, highest = depth == nodes["depth"][node], depth == above[node] + 1
    first, last, parent = nodes["first"][node], nodes["last"][node], nodes["parent"][node]
    before = up_to(first, np.maximum(depth - 1, 0))
    at_first, at_last = first == 0, last == n - 1
    is_open, parent_open = at_first | at_last, at_first | at_last | (highest & ((nodes["first"][parent] == 0) | (nodes["last"][parent] == n - 1)))
    ends = own & (lengths[first] == depth)
    saved = shared_words[last + 1] - shared_words[first + 1]

    path = [rows.column("path")[i].as_py() for i in (0, n - 1)]
    keys = [_opening_keys(p) for p in path]
    side = np.where(at_first | (highest & (nodes["first"][parent] == 0)), 0, 1)
    key = [keys[s][d] if o else None for s, d, o in zip(np.where(at_first, 0, 1).tolist(), depth.tolist(), is_open.tolist())]
    key_above = [keys[s][d - 1] if o and d else None for s, d, o in zip(side.tolist(), depth.tolist(), parent_open.tolist())]
    task = TaskContext.get().partitionId()
    listed = lambda a, b: ",".join(map(str, ids[a:b].tolist()))
    digests = [
        None if o else hashlib.sha256(listed(f, e).encode()).hexdigest() if x else NOBODY
        for o, x, f, e in zip(is_open.tolist(), ends.tolist(), first.tolist(), end_of[first].tolist())
    ]
    columns = {
        "task": np.full(len(node), task, np.int32),
        "key": pa.array(key, pa.binary()),
        "above": pa.array(key_above, pa.binary()),
        "at_first": at_first,
        "at_last": at_last,
        "ended": at_last & (depth == lengths[-1]),
        "depth": depth,
        "conv_id": nodes["least"][node],
        "parent_conv_id": pa.array(np.where(highest, nodes["least"][parent], nodes["least"][node]), mask=parent_open | (depth == 0)),
        "n_convs": last - first + 1,
        "n_children": np.where(own, nodes["children"][node], 1),
        "n_leaves": leaves[last + 1] - leaves[first],
        # An open node's share is completed when its parts are merged.
        "saved": saved - np.where(is_open, 0, (last - first) * before),
        "words_before": before,
        "words": up_to(first, depth),
        "ends_sha256": pa.array(digests, pa.string()),
        "part": pa.nulls(len(node), pa.int32()),
        "ends": pa.nulls(len(node), pa.string()),
    }
    schema = pa.schema([(c, v.type if isinstance(v, pa.Array) else pa.from_numpy_dtype(v.dtype)) for c, v in columns.items()])
    yield from pa.table(columns, schema).to_batches(max_chunksize=10_000)
    # The conversations that end in an open node, to be hashed with those of other partitions.
    for at in np.flatnonzero(is_open & ends).tolist():
        for part, start in enumerate(range(first[at], end_of[first[at]], IDS_PER_ROW)):
            row = {"task": task, "key": key[at], "part": part, "ends": listed(start, min(start + IDS_PER_ROW, end_of[first[at]]))}
            yield pa.RecordBatch.from_pylist([row], schema)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key over the lists of its rows, which are read one after the other."""
    key, lists = None, hashlib.sha256()
    done = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [lists.hexdigest()]})
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    yield done()
                key, lists = row["key"], hashlib.sha256()
            else:
                lists.update(b",")
            lists.update(row["ends"].encode())
    if key is not None:
        yield done()


def _merged(parts: DataFrame) -> DataFrame:
    """The open nodes of all partitions, those with the same opening merged into one."""
    # One row for each partition.
    tasks = parts.select("task").distinct().select("task", F.lag("task").over(Window.orderBy("task")).alias("before"))
    left = parts.where("at_last").select(F.col("task").alias("before"), "key", "ended")
    # The longest opening that a partition's first conversation shares with the one before it.
    meets = (
        parts.where("at_first").select("task", "key", "depth", "words").join(tasks, "task").join(left, ["before", "key"])
        .groupBy("task", "before")
        .agg(F.max("depth").alias("meets"), F.max_by("words", "depth").alias("met_words"), F.max_by("ended", "depth").alias("went_on"))
    )
    at_start = meets.select("task", "meets", "met_words")
    at_end = meets.select(F.col("before").alias("task"), "went_on")
    one = lambda condition: F.when(condition, 1).otherwise(0)
    across = F.col("at_first") & (F.col("depth") <= F.col("meets"))
    parts = parts.join(at_start, "task", "left").join(at_end, "task", "left")
    return parts.groupBy("key").agg(
        F.first("above").alias("above"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        # What both sides of a boundary have counted.
        F.sum(F.col("n_children") - one(F.col("at_first") & (F.col("depth") < F.col("meets")))).alias("n_children"),
        F.sum(F.col("n_leaves") - one(F.col("at_last") & F.col("went_on"))).alias("n_leaves"),
        (F.sum(F.col("saved") + F.when(across, F.col("met_words")).otherwise(0)) - (F.sum("n_convs") - 1) * F.max("words_before")).alias("saved"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add ids, also such
    without turns.  Returns the opening's number of turns, ``depth``, and the smallest ``conv_id`` that starts
    with it, which name it together; ``parent_conv_id`` of the opening one turn shorter; ``n_convs``
    that start with it; ``n_children``, the openings one turn longer; ``n_leaves``, those below it that nothing
    continues; ``saved_tokens``, the words that need not be read again if shared openings are
    read once, here and below; and ``ends_sha256``, the hash of the ids of all conversations that end here.

    A null role or text is an empty one.  Turns are ordered by ``turn``, null first; those that
    agree in it by role, then by a hash of the text, and repeated ones all count.  Rows without ``conv_id`` belong to
    no conversation.  Without any conversation there are no rows.  The numbers and hashes
    of one conversation's turns, not their texts, are held in one row.
    """
    folder = fresh_dir(turns.sparkSession, "trie")
    known = written(sequences(turns, conversations), f"{folder}/sequences")
    in_order = known.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(map_sorted(in_order, _forest, NODE), f"{folder}/nodes")
    parts = nodes.where("key IS NOT NULL AND ends IS NULL")
    lists = nodes.where("ends IS NOT NULL").select("key", "task", "part", "ends")
    ends = map_sorted(lists.repartition("key").sortWithinPartitions("key", "task", "part"), _hash_lists, "key binary, ends_sha256 string")
    merged = written(_merged(parts).join(ends, "key", "left").fillna(NOBODY, ["ends_sha256"]), f"{folder}/merged")
    # At most two paths for each partition.
    parents = sent_if_small(merged.select(F.col("key").alias("above"), F.col("conv_id").alias("open_conv_id")))
    closed = nodes.where("key IS NULL")
    return closed.unionByName(merged, allowMissingColumns=True).join(parents, "above", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
