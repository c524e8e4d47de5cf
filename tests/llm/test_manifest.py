"""The manifest of a dataset against hashes computed one by one."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitboss.llm import manifest

COLUMNS = "doc_id long, text string, lang string, tree string, place long, hash string, seen string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and every leaf's siblings."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    top, above = tree([sha(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[n]] for n, run in enumerate(runs) for i in range(len(run))]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {None: 3, "": 1, "de": 70, "en": 9}, {f"l{n:02}": 1 + n % 3 for n in range(20)}])
def test_proofs(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        rows += [(len(rows) * 7 % 1009 + n, None if n % 5 == 4 else f"Text é {n}", lang) for n in range(size)]
    # Made-up tampering with every third text.
    seen = ["forged" if n % 3 == 0 else text for n, (_, text, _) in enumerate(rows)]
    docs = spark.createDataFrame([(*r, "t", 3, "h", s) for r, s in zip(rows, seen)], COLUMNS)
    got = {(r.doc_id, r.leaf): r for r in manifest.prove(docs, ["doc_id", "text", "lang"], shown={"text": "seen"}).collect()}

    trees = {lang: tree([row_hash(*r) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, lang))
    root, above = tree([trees[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang in sizes:
        mine = sorted((r for r in zip(rows, seen) if r[0][2] == lang), key=lambda r: r[0][0])
        for (row, shown), siblings in zip(mine, trees[lang][1]):
            found = got[row[0], row_hash(*row)]
            proof = siblings + above[order.index(lang)]
            assert (found.subroot, found.root, [tuple(level) for level in found.proof]) == (trees[lang][0], root, proof)
            assert found.verified == (shown == row[1]) == (found.folded_root == root)


def test_repeated_rows_and_missing_ids_are_leaves(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, None, None)], "doc_id long, text string, lang string")
    got = manifest.prove(docs, ["doc_id", "text", "lang"]).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.prove(docs.where(F.lit(False)), ["text"]).isEmpty()
