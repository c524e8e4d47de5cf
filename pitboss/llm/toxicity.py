"""Toxic documents by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each model gives a word a probability, by the number of different words it has been seen after,
and another one after the word before it.  A discount is taken from every count, and what it
frees is dealt out by counts that both models share: for a word, in how many texts of the whole
corpus it occurs; for a pair, its count in both classes.  A rare expression thus has nearly the
same probability in both models and speaks for neither.  The models are compared over every expression of
one or two words, by the difference of their log-likelihoods for each word, and a text is as toxic as
its most toxic expression.

The class counts come from a bounded sample of labelled texts, so the finished model can be sent
to the workers.  The shared counts of words cover all documents and stay a Spark table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import Memo, map_blocks, texts_of, written
from pitboss.session import fresh_dir

WORD = re.compile(r"\w+")
DISCOUNT = 0.75
CLASSES = ["ordinary", "toxic"]
MIX = np.uint64(0x9E3779B97F4A7C15)
# What stands before the first word of a text.
START = np.zeros(1, np.uint64)

_hashes = Memo(xxhash.xxh64_intdigest)


def hashes_of(text: str) -> np.ndarray:
    """A 64-bit hash for each word, in lower case."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def pairs_of(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash for each word with the word before it."""
    pairs = (before * MIX) ^ words
    return pairs ^ (pairs >> np.uint64(31))


@dataclass
class ToxicityModel:
    """How much likelier words and pairs are in toxic than in ordinary texts, as logarithms by
    key in order, and the margin that parts the classes."""

    words: tuple[np.ndarray, np.ndarray]
    pairs: tuple[np.ndarray, np.ndarray]
    middle: float = 2.0
    slope: float = 2.0


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """In how many of all texts each word occurs: ``word``, ``texts``."""

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(hashes_of(t)) for t in block.column("text").to_pylist()]
        words, texts = np.unique(np.concatenate([START[:0], *found]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(texts)], ["word", "texts"])

    return map_blocks(texts_of(docs), count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))


def _pair_counts(labelled: DataFrame) -> DataFrame:
    """In how many texts of each class a word follows another: ``before``, ``word``, ``ordinary``, ``toxic``."""

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        words = [hashes_of(t) for t in block.column("text").to_pylist()]
        before = [np.concatenate([START, w[:-1]])[: len(w)] for w in words]
        firsts = [np.unique(pairs_of(b, w), return_index=True)[1] for b, w in zip(before, words)]
        toxic = np.repeat(block.column("toxic").to_numpy(), [len(f) for f in firsts]).astype(np.int64)
        columns = [np.concatenate([START[:0], *(v[f] for v, f in zip(values, firsts))]).view(np.int64) for values in (before, words)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(1 - toxic), pa.array(toxic)], ["before", "word", *CLASSES])

    found = map_blocks(labelled, count, "before long, word long, ordinary long, toxic long")
    return found.groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in CLASSES))


def _left(count: Column) -> Column:
    """What a count keeps after the discount."""
    return F.greatest(count - DISCOUNT, F.lit(0.0))


def _ratio(counts: dict[str, Column], totals: dict[str, Column], kept: dict[str, Column], shared: Column) -> Column:
    """How much likelier than in ordinary texts something is in toxic ones, as a logarithm.

    ``kept`` is what the discount leaves of ``totals``; the rest goes to the ``shared`` probability.  What neither class
    knows has the ratio 0.
    """
    freed = {c: 1 - kept[c] / totals[c] for c in CLASSES}
    ordinary, toxic = (_left(counts[c]) / totals[c] / freed[c] + shared for c in CLASSES)
    return F.log(toxic / ordinary)


def _word_values(pairs: DataFrame, corpus: DataFrame, n_words: int) -> DataFrame:
    """The log-likelihood ratio of each word, by the number of different words it has been seen after."""
    words = pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES))
    sums = words.agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.sum(_left(F.col(c))).alias(f"left_{c}") for c in CLASSES)).first()
    totals, kept = ({c: F.lit(float(sums[prefix + c] or least)) for c in CLASSES} for prefix, least in (("", 1), ("left_", 0)))
    shared = (F.coalesce("texts", F.lit(0)) + 1) / F.lit(n_words + 1)
    return words.join(corpus, "word", "left").select("word", _ratio({c: F.col(c) for c in CLASSES}, totals, kept, shared).alias("value"))


def _pair_values(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The log-likelihood ratio for each word of a pair: that of the first alone and of the second after it."""
    after = pairs.groupBy("before").agg(*(F.sum(c).alias(f"after_{c}") for c in CLASSES), *(F.sum(_left(F.col(c))).alias(f"left_{c}") for c in CLASSES))
    totals, kept = {c: F.greatest(f"after_{c}", F.lit(1)) for c in CLASSES}, {c: F.col(f"left_{c}") for c in CLASSES}
    shared = (F.col("ordinary") + F.col("toxic")) / (F.col("after_ordinary") + F.col("after_toxic"))
    second = _ratio({c: F.col(c) for c in CLASSES}, totals, kept, shared)
    first = words.select(F.col("word").alias("before"), F.col("value").alias("first"))
    return pairs.join(after, "before").join(first, "before").select("before", "word", ((F.col("first") + second) / 2).alias("value"))


def _in_order(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 5_000) -> ToxicityModel:
    """Learn from about ``sample_rows`` texts of each class with a ``toxic`` label of 0 or 1, and from all documents.

    The sample is picked by hash.  A quarter of it is left out of the class counts: on it the margin
    is found that best parts toxic from ordinary texts.
    """
    folder = fresh_dir(docs.sparkSession, "toxicity")
    known = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) / 1_000_000
    shares = [min(1.0, sample_rows / max(1, sizes.get(label, 0))) for label in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    sample = F.broadcast(known.where(draw < share))  # a few thousand rows of two numbers
    texts = texts_of(docs).join(sample, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic")
    texts = written(texts, f"{folder}/sample")
    left_out = F.pmod(F.xxhash64("doc_id", F.lit("margin")), F.lit(4)) == 0

    corpus = written(_corpus_counts(docs), f"{folder}/corpus")
    n_words = corpus.agg(F.sum("texts")).first()[0] or 0
    pairs = written(_pair_counts(texts.where(~left_out)), f"{folder}/pairs")
    words = written(_word_values(pairs, corpus, n_words), f"{folder}/words")
    single, double = words.toArrow(), _pair_values(pairs, words).toArrow()
    columns = [double.column(c).to_numpy() for c in ("before", "word", "value")]
    model = ToxicityModel(
        _in_order(single.column("word").to_numpy().view(np.uint64), single.column("value").to_numpy()),
        _in_order(pairs_of(columns[0].view(np.uint64), columns[1].view(np.uint64)), columns[2]),
    )
    rated = margins(texts.where(left_out), model, "toxic").select("margin", "toxic").toArrow()
    toxic = rated.column("toxic").to_numpy()
    model.middle, model.slope = part_classes(rated.column("margin").to_numpy(), toxic, 1 / np.array(shares)[toxic])
    return model


def part_classes(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """The margin with the fewest errors if all above it count as toxic, and the score's steepness.

    A text's ``weight`` is the number of labelled texts that it stands for.
    """
    if not 0 < toxic.sum() < len(toxic):
        return 2.0, 2.0
    order = np.argsort(margin)
    margin, missed, wrong = margin[order], (toxic * weight)[order], ((1 - toxic) * weight)[order]
    errors = np.concatenate([[0], np.cumsum(missed)]) + np.concatenate([np.cumsum(wrong[::-1])[::-1], [0]])
    edges = np.concatenate([margin[:1] - 1, margin, margin[-1:] + 1])
    # Among equally good places, the one in the widest gap.
    best = max(np.flatnonzero(np.isclose(errors, errors.min())), key=lambda i: edges[i + 1] - edges[i])
    return float((edges[best] + edges[best + 1]) / 2), 2.0


def _looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.broadcast_to(otherwise, keys.shape)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, values[place], otherwise)


def margins(docs: DataFrame, model: ToxicityModel, *others: str) -> DataFrame:
    """``doc_id``, ``margin`` and the named integer columns of every text.

    The margin is the log-likelihood ratio for each word of the most toxic expression; 0 without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.pairs))

    def rate(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = [hashes_of(t) for t in block.column("text").to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.concatenate([START[:0], *texts])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        before = np.concatenate([START, words[:-1]])[: len(words)]
        before[starts] = START
        # Each different pair of the block is looked up once.
        pairs, firsts, each = np.unique(pairs_of(before, words), return_index=True, return_inverse=True)
        single, double = shared.value
        values = np.maximum(_looked_up(single, words[firsts], 0.0), _looked_up(double, pairs, -np.inf))[each]
        margin = np.zeros(len(texts))
        if len(starts):
            margin[sizes > 0] = np.maximum.reduceat(values, starts)
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(margin), *(block.column(o) for o in others)], ["doc_id", "margin", *others])

    return map_blocks(texts_of(docs, *others), rate, ", ".join(["doc_id long, margin double", *(f"{o} int" for o in others)]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every text; a null text counts as empty.  Repeated
    rows are returned as often as they occur, and an empty table gives no rows."""
    steepness = F.lit(model.slope) * (F.col("margin") - F.lit(model.middle))
    return margins(docs, model).select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(steepness, F.lit(35.0)), F.lit(-35.0))))).alias("score"))
