"""Language identification by words first, then by ever shorter character n-grams.

A word met in training scores the logarithm of its frequency in each language.  An unseen
word scores by its characters: at each place the longest known n-gram counts.  Words and
n-grams are told apart by 64-bit keys.  The model is learned from a sample of bounded size,
so it can be sent to the workers whatever the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import drop_rows, map_blocks, texts_of

LONGEST = 4
UNKNOWN = "und"
WORD = regex.compile(r"\p{L}+")
MIX = np.uint64(0x9E3779B97F4A7C15)
# The lowest bits of a key hold the length of the n-gram, 0 for a whole word.
LENGTH = 7
MEMO_SIZE = 250_000


def word_keys(words: list[str]) -> np.ndarray:
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return keys.view(np.int64) & ~LENGTH


def gram_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the words, each with a space at both ends: its word and the keys
    of the n-grams that begin there, shortest first, 0 past the end of the word."""
    text = "".join(f" {w} " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    keys = np.zeros((LONGEST, len(codes)), dtype=np.int64)
    hashes = np.zeros(len(codes), dtype=np.uint64)
    for n in range(min(LONGEST, len(codes))):
        size = len(codes) - n
        hashes = (hashes[:size] ^ codes[n:]) * MIX
        hashes ^= hashes >> np.uint64(29)
        inside = word[:size] == word[n:]
        keys[n, :size] = np.where(inside, hashes.view(np.int64) & ~LENGTH | (n + 1), 0)
    return word, keys


def count_words(labelled: DataFrame) -> DataFrame:
    """How often each word and n-gram occurs in each ``lang``: ``lang``, ``key``, ``n``."""

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        langs, keys, counts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lang, some in texts.items():
            often: dict[str, int] = {}
            for word in WORD.findall(" ".join(some).lower()):
                often[word] = often.get(word, 0) + 1
            words, n = list(often), np.fromiter(often.values(), np.int64, len(often))
            word, grams = gram_keys(words)
            inside = grams != 0
            each, place = np.unique(np.concatenate([word_keys(words), grams[inside]]), return_inverse=True)
            weights = np.concatenate([n, np.broadcast_to(n[word], grams.shape)[inside]])
            langs += [lang] * len(each)
            keys.append(each)
            counts.append(np.bincount(place, weights, len(each)).astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts))], ["lang", "key", "n"])

    found = map_blocks(labelled, count, "lang string, key long, n long")
    return found.groupBy("lang", "key").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies of words and n-grams in the languages where they were met.

    The entries of the key at place ``i`` are those from ``starts[i]`` to ``starts[i + 1]``.  The
    last place stands for all unknown keys; it has no entries and favours no language.
    """

    def __init__(self, counts: pa.Table):
        names = counts.column("lang").combine_chunks().dictionary_encode()
        self.languages = sorted(names.dictionary.to_pylist())
        ranks = np.array([self.languages.index(name) for name in names.dictionary.to_pylist()], np.int32)
        keys, n = counts.column("key").to_numpy(), counts.column("n").to_numpy()
        order = np.argsort(keys)
        lengths = keys[order] & LENGTH
        self.lang = ranks[names.indices.to_numpy(zero_copy_only=False)][order]
        known, starts = np.unique(keys[order], return_index=True)
        self.keys = np.append(known, np.iinfo(np.int64).max)
        self.starts = np.append(starts, [len(keys)] * 2)
        totals = np.zeros((LENGTH + 1, max(1, len(self.languages))))
        np.add.at(totals, (lengths, self.lang), n[order])
        totals += 0.1 * np.bincount(known & LENGTH, minlength=LENGTH + 1)[:, None]
        self.logs = np.log((n[order] + 0.1) / totals[lengths, self.lang]).astype(np.float32)
        # What a key scores in a language where it was not met; the last length is that of unknown keys.
        self.unmet = np.log(0.1 / np.maximum(totals, 0.1)).astype(np.float32)
        self.unmet[LENGTH] = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The places of the keys, the last place for unknown ones."""
        places = np.searchsorted(self.keys, keys)
        return np.where(self.keys[places] == keys, places, len(self.keys) - 1)

    def rows(self, places: np.ndarray) -> np.ndarray:
        """A row of log frequencies, one for each language, for each place."""
        scores = self.unmet[self.keys[places] & LENGTH]
        sizes = self.starts[places + 1] - self.starts[places]
        row = np.repeat(np.arange(len(places)), sizes)
        entry = np.arange(len(row)) + np.repeat(self.starts[places] - np.cumsum(sizes) + sizes, sizes)
        scores[row, self.lang[entry]] = self.logs[entry]
        return scores

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies for each word."""
        places, unknown = self.find(word_keys(words)), len(self.keys) - 1
        scores = self.rows(places)
        unseen = np.flatnonzero(places == unknown)
        if len(unseen):
            word, grams = gram_keys([words[i] for i in unseen.tolist()])
            best = self.find(grams[0])
            for longer in map(self.find, grams[1:]):
                best = np.where(longer != unknown, longer, best)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            scores[unseen] = np.add.reduceat(self.rows(best), firsts) / np.diff(firsts, append=len(word))[:, None]
        return scores


def learn_languages(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn from about ``sample_rows`` of the documents whose ``lang`` is not null.

    Every language gets an equal part of the sample, or all of its documents if it has fewer.
    They are picked by a hash of ``doc_id``.  Driver and workers hold the words of the sample.
    """
    lang = F.col("lang").cast("string")
    sizes = docs.where("lang IS NOT NULL").groupBy(lang.alias("lang")).count().collect()
    shares = {row["lang"]: sample_rows / len(sizes) / row["count"] for row in sizes}
    labelled = texts_of(docs.where("lang IS NOT NULL"), lang.alias("lang"))
    if any(share < 1 for share in shares.values()):
        share = F.create_map(*(F.lit(value) for pair in shares.items() for value in pair))[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return LanguageModel(count_words(labelled).toArrow())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every text: ``doc_id``, ``lang_pred`` and ``score``.

    The score, 0 to 1, is the share that an average word of the text gives the language.  A
    text without letters, a null one too, is ``und`` with score 0; so is every text if
    nothing was learned.  Repeated rows are returned as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(block: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        if not hasattr(model, "tokens"):
            model.tokens, model.scores = {}, np.zeros((0, model.unmet.shape[1] + 1), np.float32)
        tokens = [t.lower().split() for t in block.column("text").to_pylist()]
        new = list(set().union(*tokens).difference(model.tokens))
        if len(model.tokens) + len(new) > MEMO_SIZE:
            model.tokens, model.scores = {}, model.scores[:0]
            new = list(set().union(*tokens))
        if new:
            # A token counts as the sum of its words; most have one.
            words = [WORD.findall(t) for t in new]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            sums = np.zeros((len(new), model.scores.shape[1]), np.float32)
            flat = [w for some in words for w in some]
            if flat:
                filled = np.flatnonzero(sizes)
                firsts = np.cumsum(sizes)[filled] - sizes[filled]
                sums[filled, :-1] = np.add.reduceat(model.score_words(flat), firsts)
                sums[:, -1] = sizes
            model.tokens.update(zip(new, range(len(model.tokens), len(model.tokens) + len(new)), strict=True))
            model.scores = np.concatenate([model.scores, sums])
        names, shares = [], []
        row = model.tokens.__getitem__
        for text in tokens:
            total = model.scores[np.fromiter(map(row, text), np.int64, len(text))].sum(0, np.float64) if text else np.zeros(2)
            if total[-1] == 0 or not model.languages:
                names.append(UNKNOWN)
                shares.append(0.0)
                continue
            mean = total[:-1] / total[-1]
            share = np.exp(mean - mean.max())
            names.append(model.languages[int(share.argmax())])
            shares.append(float(1 / share.sum()))
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_blocks(texts_of(docs), name, "doc_id long, lang_pred string, score double")


def drop_unknown(docs: DataFrame, languages: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text :func:`identify` gave a language."""
    return drop_rows(docs, languages.where(F.col("lang_pred") == UNKNOWN).select("doc_id"))
