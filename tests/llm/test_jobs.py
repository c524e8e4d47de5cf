"""Every corpus job against a plain calculation of what it promises, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pitboss.llm import jobs

WORDS = "amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge stone thorn".split()
GERMAN = "der alte Hafen liegt heute still unter grauen Wolken und niemand fragt nach dem Weg".split()
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, words: list[str] = WORDS) -> str:
    return " ".join(np.random.default_rng(seed).choice(words, n))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


PASSAGE = prose(1, 60)
QUOTE = prose(2, 14)
# All names, addresses and numbers are made up for the test.
PRIVATE = "Mail ann.b@mail.example.org, host 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 123-4567."
TEXTS = [
    None, "", "  \n\t", "½", "one", "two words", "Two WORDS", PRIVATE, PRIVATE + " é日本 " + PRIVATE,
    PASSAGE, PASSAGE, PASSAGE.upper(), f"{prose(3, 20)} {PASSAGE} {prose(4, 20)}", f"{PASSAGE} {prose(5, 9)}", PASSAGE + " more",
    f"{prose(6, 8)} {QUOTE.upper()}! {prose(7, 8)}", QUOTE.replace(" ", ", "), prose(8, 5000), "Ünï\x0bcödé\x0c日本語   \x00 end",
]
TEXTS += [prose(n, 40) + (" vile scum" if n % 2 else " kind folk") for n in range(100, 140)]
TEXTS += [prose(n, 12, GERMAN) for n in range(200, 212)]
ITEMS = {"b": QUOTE, "a": QUOTE + " tail", "short": "two words", "none": "...", "null": None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, t, "de" if n >= 59 else "en", "web", len(t or "")) for n, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n % 2 == 0), int(n % 2 == 1 and 19 <= n < 59)) for n in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, job, folder: str) -> list[dict]:
    """The job's rows in the order of the documents, without their ids."""
    rows = [r.asDict() for r in job(spark, folder).collect()]
    rows.sort(key=lambda r: r["doc_id"])
    assert [r.pop("doc_id") for r in rows] == list(range(len(TEXTS)))
    return rows


def components(links: list[set[int]]) -> list[int]:
    group = list(range(len(links)))
    for _ in links:
        group = [min(group[m] for m in near | {n}) for n, near in enumerate(links)]
    return group


def test_exact_copies(spark, folder):
    for n, row in enumerate(run(spark, jobs.exact_copies, folder)):
        same = [m for m, t in enumerate(TEXTS) if (t or "") == (TEXTS[n] or "")]
        assert row == {"keep_id": max(same), "group_size": len(same), "kept": n == max(same), "text_sha256": sha256(TEXTS[n] or "")}


def fingerprint(text: str | None) -> int:
    words = SPACES.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, folder):
    prints = [fingerprint(t) for t in TEXTS]
    groups = components([{m for m, q in enumerate(prints) if (p ^ q).bit_count() <= 4} for p in prints])
    expected = [{"fingerprint": f"{p:016x}", "component_id": g} for p, g in zip(prints, groups, strict=True)]
    assert [{k: r[k] for k in expected[0]} for r in run(spark, jobs.near_copies, folder)] == expected


def test_similar_documents(spark, folder):
    words = [SPACES.findall(lower(t)) for t in TEXTS]
    sets = [{tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))} if w else set() for w in words]
    groups = components([{m for m, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)} for a in sets])
    for n, row in enumerate(run(spark, jobs.similar_documents, folder)):
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[n]), groups[n], groups[n] == n)


def test_repeated_passages(spark, folder):
    words, seen = [SPACES.findall(t or "") for t in TEXTS], set()
    for own, row in zip(words, run(spark, jobs.repeated_passages, folder), strict=True):
        windows = [tuple(own[i : i + 50]) for i in range(len(own) - 49)]
        lost = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(own) if i not in lost)
        assert row == {"n_words": len(own), "n_removed": len(lost), "kept_sha256": sha256(kept)}


def test_benchmark_passages(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    for text, row in zip(TEXTS, run(spark, jobs.benchmark_passages, folder), strict=True):
        own, hit, items = words(text), set(), set()
        for item, passage in ITEMS.items():
            parts = words(passage)
            size = min(10, len(parts))
            windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            places = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit |= {i + k for i in places for k in range(size)}
            items |= {item} if places else set()
        expected = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
        assert tuple(row[c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == expected


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(p) <= 255 for p in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits(found)) <= 19 and luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    }
    for text, row in zip(TEXTS, run(spark, jobs.personal_data, folder), strict=True):
        base = [(m.start(), n, m.end(), kind) for n, (kind, (form, fits)) in enumerate(kinds.items()) for m in re.finditer(form, text or "") if fits(m[0])]
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(base)]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s.startswith(kind) for s in spans) for kind in kinds]
        assert row["base_sha256"] == sha256(",".join(spans))
        assert set(spans) <= set(row["spans"].split(","))


def encoded(name: str, end: int) -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*library.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def test_token_ids(spark, folder):
    ids = encoded("byte_bpe_50k.json", 2)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    rows = run(spark, jobs.token_ids, folder)
    assert [(r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows] == [(s, len(i), checksum(i)) for s, i in zip(starts, ids)]


def test_packed_sequences(spark, folder):
    ids = encoded("word_bpe_49k.json", 0)
    rows = jobs.packed_sequences(spark, folder).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    cuts = [(n, at // 2048, at, own[at : at + 2048]) for n, own in enumerate(ids) for at in range(0, len(own), 2048)]
    assert got == [(n, piece, at, len(part), checksum(part)) for n, piece, at, part in cuts]
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)]).tolist()
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) == -(-sum(map(len, ids)) // 2048)


@pytest.mark.parametrize("job, threshold", [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scores(spark, folder, job, threshold):
    for n, row in enumerate(run(spark, job, folder)):
        assert 0 <= row["score"] <= 1 and row["held_out"] == (fold(n, 5) == 0)
        assert row["predicted"] == int(row["score"] >= threshold)


def test_languages(spark, folder):
    for n, row in enumerate(run(spark, jobs.languages, folder)):
        assert 0 <= row["score"] <= 1 and row["held_out"] == (fold(n, 4) == 2)
        letters = any(c.isalpha() for c in TEXTS[n] or "")
        assert (row["lang_pred"] == "und") == (not letters)
        if n >= 19:
            assert row["lang_pred"] == ("de" if n >= 59 else "en")


JOBS = [
    jobs.exact_copies, jobs.personal_data, jobs.near_copies, jobs.repeated_passages, jobs.toxicity_scores, jobs.quality_scores,
    jobs.benchmark_passages, jobs.packed_sequences, jobs.languages, jobs.token_ids, jobs.similar_documents,
]


@pytest.mark.parametrize("job", JOBS)
def test_no_documents_give_no_rows(spark, folder, tmp_path, job):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.where("false") if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
