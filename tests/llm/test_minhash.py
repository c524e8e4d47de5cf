"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from pitboss.llm import minhash

COLUMNS = "doc_id long, text string, component string, id long, kept boolean"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, n)]


def altered(text: list[str], seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    out = list(text)
    for at in draw.integers(0, len(out), n):
        out[at] = f"new{draw.integers(1 << 30)}"
    return " ".join(out)


def groups_by_all_pairs(texts: dict[int, str | None], shingle: int, percent: int) -> dict[int, int]:
    sets = {}
    for n, text in texts.items():
        own = [w.lower() for w in (text or "").split()]
        sets[n] = {tuple(own[i : i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set()
    group = {n: n for n in texts}
    linked = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        known = dict(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == known:
            return group


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ROWS", 8)  # larger clusters are compared in several tiles
    base, other = words(1, 120), words(2, 90)
    texts = [None, "", " \n", "one", "ONE", "two words", "Two  words", " ".join(base), " ".join(words(3, 5000))]
    texts += [altered(base, n, 1 + n % 9) for n in range(40)] + [altered(other, n, 1 + n % 12) for n in range(20)]
    texts += [" ".join(base[:60]) + " " + " ".join(words(n, 60)) for n in range(50, 60)]
    docs = spark.createDataFrame([(n, t, "x", 7, None) for n, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r for r in minhash.similar_documents(docs, shingle=2, percent=80).collect()}
    want = groups_by_all_pairs(dict(enumerate(texts)), 2, 80)
    assert {n: r.component_id for n, r in got.items()} == want
    assert all(r.kept == (want[n] == n) for n, r in got.items())
    assert [got[n].n_shingles for n in range(6)] == [0, 0, 0, 1, 1, 1]
    left = minhash.keep_one(docs, minhash.similar_documents(docs, 2, 80))
    assert {r.doc_id for r in left.collect()} == set(want.values()) and left.columns == docs.columns


def test_repeated_rows_and_no_documents(spark):
    docs = spark.createDataFrame([(4, "a b c", "x", 1, None), (4, "a b c", "x", 1, None), (None, "a b c", "x", 1, None)], COLUMNS)
    got = minhash.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(4, 4, True)] * 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert minhash.similar_documents(docs.where("false")).isEmpty()


def test_signature_is_that_of_the_definition():
    """Each shingle takes the places in an order of its own; a place keeps the earliest rank."""
    for size in (1, 5, 300):
        elements = np.unique(np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64))
        alone = [minhash.signatures(e[None], np.zeros(1, np.int64), 1, 16)[0] for e in elements]
        assert all(sorted(np.floor(ranks)) == list(range(16)) for ranks in alone)
        together = minhash.signatures(elements, np.zeros(len(elements), np.int64), 1, 16)[0]
        assert np.array_equal(together, np.min(alone, axis=0))


def test_signatures_agree_as_often_as_sets_do():
    draw = np.random.default_rng(5)
    shares = []
    for _ in range(200):
        both, a, b = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (60, 20, 20))
        ranks = minhash.signatures(np.concatenate([both, a, both, b]), np.repeat([0, 1], 80), 2)
        shares.append(np.mean(ranks[0] == ranks[1]))
    assert abs(np.mean(shares) - 0.6) < 0.01
