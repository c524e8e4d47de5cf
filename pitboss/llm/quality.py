"""Document quality by logistic regression over hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of weights.  The
weights are learned with follow-the-regularised-leader updates, one document at a time, on
a bounded sample of labelled documents; the score of a text is the dot product of its few
n-grams with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import Memo, blocks, map_blocks, texts_of
from pitboss.session import ship_package

SLOTS = 1 << 20
TOKEN = re.compile(r"\w+|[^\w\s]+")
MIX = np.uint64(0x9E3779B97F4A7C15)

_hashes = Memo(xxhash.xxh64_intdigest)


def slots_of(text: str) -> np.ndarray:
    """Slots of the text's words, punctuation and pairs of neighbours, repeats included; slot 0 is always there."""
    tokens = TOKEN.findall(text)
    hashes = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (hashes[:-1] * MIX) ^ hashes[1:]
    pairs ^= pairs >> np.uint64(31)
    return np.concatenate([[0], np.concatenate([hashes, pairs]) % np.uint64(SLOTS - 1) + np.uint64(1)]).astype(np.int64)


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def learn_weights(examples: Iterator[tuple[str, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """One pass of follow-the-regularised-leader with a learning rate for each weight."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    for text, label in examples:
        slots, counts = np.unique(slots_of(text), return_counts=True)
        x = counts / np.sqrt(counts.sum())
        weights = _weights(z[slots], n[slots], alpha, beta, l1, l2)
        gradient = (probability(weights @ x) - label) * x
        squares = gradient * gradient
        z[slots] += gradient - (np.sqrt(n[slots] + squares) - np.sqrt(n[slots])) / alpha * weights
        n[slots] += squares
    return _weights(z, n, alpha, beta, l1, l2).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> np.ndarray:
    """Weights learned from documents with a ``quality`` label of 0 or 1.

    About ``sample_rows`` labelled documents, picked by the hash of ``doc_id``, take part; one
    task learns from them.  Without labels all weights are 0.
    """
    ship_package(docs.sparkSession)
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1_000_000))
    chosen = F.broadcast(labels.where(draw < int(share * 1_000_000)))  # about ``sample_rows`` ids
    texts = texts_of(docs).join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "label", F.xxhash64("doc_id", F.lit(1)).alias("turn"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((b.column("text").to_pylist(), b.column("label").to_pylist()) for b in blocks(batches))
        weights = learn_weights(pair for texts, known in columns for pair in zip(texts, known, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    ordered = texts.repartition(1).sortWithinPartitions("turn").select("text", "label")
    found = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(SLOTS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every text; a null text counts as empty.  Repeated
    rows are returned as often as they occur."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(block: pa.RecordBatch) -> pa.RecordBatch:
        weights, scores = shared.value, []
        for text in block.column("text").to_pylist():
            slots = slots_of(text)
            scores.append(probability(weights[slots].sum(dtype=np.float64) / np.sqrt(len(slots))))
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_blocks(texts_of(docs), score, "doc_id long, score double")
