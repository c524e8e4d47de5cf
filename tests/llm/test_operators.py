"""Each corpus operator against a plain calculation on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitboss.llm import contamination, exact, language, packing, personal, quality, simhash, substrings, token_files, toxicity
from pitboss.llm.encoding import Encoder

COLUMNS = "doc_id long, text string, lang string, source string, id string, kept boolean, fingerprint long"
WORDS = "amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge stone thorn".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, texts):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(n, t, "en", None, "x", None, 0) for n, t in enumerate(texts)], COLUMNS)


ODD = [None, "", " ", "one", prose(1, 60), prose(1, 60), prose(2, 3000), "Ünï  cödé \n\n 日本語", "<|endoftext|> 12,5 it's"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: f"{folder}/{name}.json" for name in ("byte_bpe_50k", "word_bpe_49k")}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(spark):
    got = by_id(exact.copy_groups(frame(spark, ODD)))
    assert len(got) == len(ODD)
    for n, text in enumerate(ODD):
        same = [m for m, other in enumerate(ODD) if (other or "") == (text or "")]
        assert (got[n].keep_id, got[n].group_size, got[n].kept) == (max(same), len(same), n == max(same))
        assert got[n].digest == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact.copy_groups(frame(spark, ["x"]).where("false")).isEmpty()


def test_equal_digests_of_different_texts_are_told_apart(spark):
    docs = frame(spark, ["a", "b", "a", "b", "b"])
    got = by_id(exact.copy_groups(docs, digest=lambda text: F.substring(exact.sha256_of(text), 1, 0)))
    assert [(got[n].keep_id, got[n].group_size, got[n].kept) for n in range(5)] == [(2, 2, False), (4, 3, False), (2, 2, True), (4, 3, False), (4, 3, True)]


def test_copies_of_an_earlier_delivery(spark, tmp_path):
    folder = str(tmp_path)
    exact.copy_groups(frame(spark, ["a", "b"]), folder).collect()
    later = frame(spark, ["b", "c"]).withColumn("doc_id", F.col("doc_id") + 10)
    got = by_id(exact.copy_groups(later, folder))
    assert (got[10].group_size, got[10].keep_id, got[11].group_size) == (2, 10, 1)


def test_equal_digests_of_different_deliveries_are_compared_in_full(spark, tmp_path):
    def alike(text):
        return F.substring(exact.sha256_of(text), 1, 0)

    exact.copy_groups(frame(spark, ["a", "b"]), str(tmp_path), alike).collect()
    later = frame(spark, ["b", "c", "a"]).withColumn("doc_id", F.col("doc_id") + 10)
    got = by_id(exact.copy_groups(later, str(tmp_path), alike))
    assert {n: (r.keep_id, r.group_size, r.kept) for n, r in got.items()} == {10: (10, 2, True), 11: (11, 1, True), 12: (12, 2, True)}


def test_repeated_rows_keep_one(spark):
    docs = frame(spark, ["a", "b"])
    twice = docs.unionAll(docs)
    kept = exact.keep_one(twice, exact.copy_groups(twice))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1] and kept.columns == docs.columns


def test_near_copies_equal_all_pairs(spark):
    words = prose(5, 200).split()
    texts = ODD + [" ".join(words[:n] + ["other"] + words[n:]) for n in range(0, 200, 9)]
    got = by_id(simhash.near_copies(frame(spark, texts), shingle=4, radius=4))
    prints = [int(got[n].fingerprint, 16) for n in range(len(texts))]
    assert prints == [simhash.fingerprint(t or "", 4) for t in texts] and prints[0] == 0
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[m] for m in range(len(texts)) if (prints[m] ^ p).bit_count() <= 4) for p in prints]
    assert [got[n].component_id for n in range(len(texts))] == group


def test_tiles_join_what_all_pairs_join():
    values = np.unique(np.random.default_rng(3).integers(0, 2**10, 300).astype(np.uint64))
    a, b = simhash.tile_links(values[:100], values[100:], 1)
    group = np.arange(len(values))
    simhash.join_groups(group, a, b)
    x, y = np.nonzero(np.bitwise_count(values[:100, None] ^ values[100:]) <= 1)
    assert (group[x] == group[y + 100]).all() and len(a) <= len(values)


@pytest.mark.parametrize("segments_per_index", [substrings.SEGMENTS_PER_INDEX, 3])
def test_repeated_passages(spark, monkeypatch, segments_per_index):
    monkeypatch.setattr(substrings, "SEGMENTS_PER_INDEX", segments_per_index)
    passage = prose(7, 55)
    texts = [*ODD, f"{prose(8, 30)} {passage} {prose(9, 20)}", f"{passage} {prose(10, 70)}", f"{prose(11, 9)} {passage}", passage[:200]]
    texts += [f"{prose(n, 15)} new{n} {passage} {prose(n + 50, 15)}" for n in range(100, 112)]
    got = by_id(substrings.remove_repeats(frame(spark, texts), window=50))
    words = [(t or "").encode().split() for t in texts]
    for n, own in enumerate(words):
        before = {tuple(w[i : i + 50]) for w in words[:n] for i in range(len(w) - 49)}
        stays = [True] * len(own)
        for i in range(len(own) - 49):
            if tuple(own[i : i + 50]) in before:
                stays[i : i + 50] = [False] * 50
        left = b" ".join(w for w, s in zip(own, stays, strict=True) if s).decode()
        assert (got[n].n_words, got[n].n_removed, got[n].kept) == (len(own), len(own) - sum(stays), left)


def test_benchmark_passages(spark):
    items = [(1, prose(20, 25)), (2, "short One"), (3, None), (4, "...")]
    texts = [*ODD, f"{prose(21, 40)}; {prose(20, 25)}", "a SHORT, one here short one", "short ones"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(contamination.find_passages(frame(spark, texts), benchmark, window=10))
    assert {n: (r.n_hit, r.items) for n, r in got.items() if r.n_hit} == {len(ODD): (25, ["1"]), len(ODD) + 1: (4, ["2"])}
    assert got[0].n_words == 0 and got[6].n_words == 3000
    assert contamination.find_passages(frame(spark, texts), benchmark.where("false")).where("n_hit > 0").isEmpty()


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    texts = [
        *ODD,
        "x.y@mail.example.com_z@b.example, 10.0.0.256 10.0.0.25.7 and +1 (202) 555-0143.",
        "4111 1111 1111 1111 but not 4111 1111 1111 1112; ünd a@b",
        'token = "9c1185a5c5e9fc54612808977ee8f548b2258d31"',
        "1 " * 20000,
    ]
    got = by_id(personal.find_personal_data(frame(spark, texts)))
    found = {n: [(s.kind, texts[n][s.start : s.end]) for s in r.base] for n, r in got.items() if r.base}
    addresses = [("email", "x.y@mail.example.com"), ("email", "_z@b.example"), ("ip", "10.0.0.25"), ("phone", "+1 (202) 555-0143")]
    assert found == {9: addresses, 10: [("card", "4111 1111 1111 1111")]}
    assert all(set(r.base) <= set(r.spans) for r in got.values())
    assert [s.kind for s in got[11].spans] == ["key"]


def test_every_labelled_number_is_learned_from(spark):
    # Made-up numbers.
    rows = spark.range(60_000).selectExpr(
        "id AS doc_id", "0 AS start", "12 AS end", "'' AS before", "lpad(id, 12, '7') AS value",
        "CASE WHEN id < 10 THEN NULL ELSE CAST(id % 2 AS int) END AS label",
    )
    counts = personal.labelled_formats(rows).groupBy("label").agg(F.sum("n").alias("n")).collect()
    assert {r.label: r.n for r in counts} == {0: 29_995, 1: 29_995}


def test_packing(spark, vocabulary):
    texts = ODD + [prose(n, 10 * n) for n in range(30, 60)]
    pieces = packing.pack(frame(spark, texts), vocabulary["word_bpe_49k"], capacity=256, with_ids=True).collect()
    tokens = {}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4 <= 256
        tokens[p.doc_id] = tokens.get(p.doc_id, b"") + bytes(p.ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    encoder = Encoder(open(vocabulary["word_bpe_49k"], encoding="utf-8").read())
    assert tokens == {n: encoder.whole(t or "") + bytes(4) for n, t in enumerate(texts)}
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= sum(p.length for p in pieces) / 256 + 2


def test_token_files(spark, vocabulary, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(frame(spark, ODD).repartition(3), folder, vocabulary["byte_bpe_50k"], end_id=2)
    got = by_id(token_files.read_token_files(spark, folder))
    encoder = Encoder(open(vocabulary["byte_bpe_50k"], encoding="utf-8").read())
    start = 0
    for n, text in enumerate(ODD):
        ids = encoder.whole(text or "") + (2).to_bytes(4, "little")
        assert tuple(got[n]) == (n, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_encoder_equals_the_library(vocabulary, name):
    encoder = Encoder(open(vocabulary[name], encoding="utf-8").read())
    odd = ["", " ", "a  b", " a ", "x \n \n y", "\n a", "Don't, we'll!!", "é́ ÉÀ ΑΣ ǅ", "a\xa0 b", "\x1c a,\x1c", "1,2 3.", "<|endoftext|> a"]
    assert [encoder.encode(t) for t in odd + odd] == [encoder.whole(t) for t in odd + odd]


def test_languages(spark):
    latin, other = "veni vidi vici alea iacta est", "kaksi kolme viisi kuusi yksi"
    docs = spark.createDataFrame([(n, t, lang) for n, (t, lang) in enumerate([(latin, "la"), (other, "fi")] * 20)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    texts = ["Vidi, vici!", "viisi kuusikko", None, "12 ?!", ""]
    got = by_id(language.identify(frame(spark, texts), model))
    assert [got[n].lang_pred for n in range(5)] == ["la", "fi", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    signs = by_id(language.identify(frame(spark, ["½ ² 12", "½ vici", "viisikko"]), model))
    assert [signs[n].lang_pred for n in range(3)] == ["und", "la", "fi"]
    empty = language.learn_languages(docs.where("false"))
    assert by_id(language.identify(frame(spark, texts), empty))[0].lang_pred == "und"


def test_language_sample_keeps_rare_languages(spark):
    # Made-up words: 600 texts of one language, each with a word of its own, and 10 of another.
    rows = [(n, f"vox {chr(97 + n % 26)}{chr(97 + n // 26)}", "la") for n in range(600)] + [(n, "kym", "fi") for n in range(600, 610)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, sample_rows=200)
    met = [int((language.word_keys(text.split()[-1:])[0] == model.keys).sum()) for _, text, _ in rows]
    assert 60 < sum(met[:600]) < 140 and all(met[600:])
    got = by_id(language.identify(docs, model))
    assert [got[n].lang_pred for n, _, _ in rows] == [lang for _, _, lang in rows]


def test_classifiers_on_held_out_texts(spark):
    # Made-up marks of bad and of good texts.
    bad = [n % 3 == 0 for n in range(600)]
    texts = [prose(n, 30) + (" vile rotten" if b else " fine") for n, b in enumerate(bad)]
    docs = frame(spark, texts + [None, ""])
    labels = spark.createDataFrame([(n, int(not b), int(b)) for n, b in enumerate(bad[:400])] + [(700, None, None)], "doc_id long, quality int, toxic int")
    toxic = by_id(toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)))
    good = by_id(quality.score_quality(docs, quality.learn_quality(docs, labels)))
    assert len(toxic) == len(good) == 602
    assert np.mean([(toxic[n].score >= 0.5) == bad[n] for n in range(400, 600)]) > 0.95
    assert np.mean([(good[n].score >= 0.5) != bad[n] for n in range(400, 600)]) > 0.95
    nothing = labels.where("false")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, nothing)).collect())
    assert all(r.score == 0.5 for r in quality.score_quality(docs, quality.learn_quality(docs, nothing)).collect())


def test_toxic_words_of_few_texts_count_in_a_large_corpus(spark):
    # Made-up marks, each in ten of many long toxic texts.
    long = "array_join(transform(sequence(0, 9999), x -> 'w' || x), ' ')"
    docs = spark.range(0, 1600, numPartitions=8).selectExpr("id AS doc_id", f"{long} || IF(id < 800, ' vile' || id DIV 10, '') AS text")
    labels = spark.range(1600).selectExpr("id AS doc_id", "int(id < 800) AS toxic")
    model = toxicity.learn_toxicity(docs, labels)
    got = by_id(toxicity.margins(frame(spark, [f"w1 vile{n} w2" for n in range(80)] + ["w1 w2"]), model))
    assert np.mean([got[n].margin > got[80].margin + 1 for n in range(80)]) > 0.7


def test_toxic_texts_count_unless_drawn_for_the_margin(spark):
    # Made-up marks, each in six toxic texts.
    docs = frame(spark, [prose(n, 30) + (f" vile{n // 6}" if n < 240 else "") for n in range(600)])
    labels = spark.createDataFrame([(n, int(n < 240)) for n in range(600)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = by_id(toxicity.margins(frame(spark, [f"amber vile{n}" for n in range(40)] + ["amber other"]), model))
    assert np.mean([got[n].margin > got[40].margin + 0.5 for n in range(40)]) > 0.8


def test_a_word_of_two_toxic_texts_changes_a_score(spark):
    # Made-up marks, each in two toxic texts.
    docs = frame(spark, [prose(n, 30) + (f" vile{n // 2}" if n < 200 else "") for n in range(600)])
    labels = spark.createDataFrame([(n, int(n < 200)) for n in range(600)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = by_id(toxicity.margins(frame(spark, [f"amber vile{n}" for n in range(100)] + ["amber other"]), model))
    assert np.mean([got[n].margin > got[100].margin for n in range(100)]) > 0.8


def test_pipeline(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/odd")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
