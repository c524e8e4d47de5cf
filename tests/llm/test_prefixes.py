"""The prefix trie against one built by listing every opening of every conversation."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pitboss.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth long, key string"


def listed_openings(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for n, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(n)
    rows = set()
    for opening, starting in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        longer = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[: len(o)] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(n) for n in sorted(starting) if len(conversations[n]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        rows.add((min(starting), len(opening), parent, len(starting), len(longer), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_trie_equals_listed_openings(spark, partitions):
    # Made-up chat turns; few different ones, so that conversations share openings of every length.
    draw = random.Random(int(partitions))
    says = [("user", "hello there"), ("user", ""), ("assistant", "hello there"), ("assistant", "a b  c")]
    conversations = {n: [draw.choice(says) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))] for n in range(5, 90)}
    conversations |= {n: [says[0]] * 4 for n in range(100, 160)} | {7: [says[0], says[3]] * 40}
    rows = [(n, at, role, text or None, 1, "x") for n, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = listed_openings(conversations)
    assert len(got) == len(want) and set(got) == want


def test_order_of_turns_and_missing_values(spark):
    rows = [(1, 5, "b", "y"), (1, None, None, None), (1, 5, "a", "z"), (2, 0, "", ""), (2, 1, "a", "z"), (2, 1, "b", "y"), (None, 0, "a", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = prefixes.prefix_trie(turns)
    assert [(r.depth, r.n_convs) for r in nodes.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert prefixes.prefix_trie(turns.where(F.lit(False))).isEmpty()
