"""Near copies by SuperMinHash: texts whose sets of word shingles overlap almost completely.

Every shingle visits the places of a signature in an order of its own, a permutation that its
hash determines, and ranks itself a little later at each next place.  A place keeps the
earliest rank.  As a shingle never takes a place twice, signatures vary less than with
independent hashes; and once all places hold a rank below the next step, no later one can
change them, so long texts need few steps.

Places are joined into bands, and sets that agree in a band are candidates.  They are
gathered into loose clusters: each set is linked to the first one of its band if their
signatures are not clearly different.  Two similar sets are both linked to it, since a set that resembles one
of them cannot be very different from the other.  Within a cluster all sets are compared in full, in tiles, and
a union-find turns the confirmed links into groups.  Equal sets stand for one another from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.llm.batches import Memo, drop_rows, map_blocks, map_sorted, sent_if_small, texts_of, written
from pitboss.llm.simhash import join_groups
from pitboss.operators.graph import connected_components
from pitboss.session import fresh_dir

# 24 bands of 4 places: sets with a similarity of 0.8 share none with a probability of 3 in a million.
PLACES, BANDS, ROWS = 128, 24, 4
# Signatures of sets that share nothing agree less than this in all but 3 of a million cases.
LOOSE = 0.4
TILE_ROWS = 512
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
UNIT = 2.0**-53

_word_hashes = Memo(xxhash.xxh64_intdigest)


def mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, shingle: int) -> np.ndarray:
    """The 64-bit hashes of a text's distinct shingles, in order; a shorter text is one shingle.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - shingle + 1)
    joined = np.zeros(n if words else 0, np.uint64)
    for at in range(min(shingle, len(words))):
        joined = mixed(joined * GOLDEN + hashes[at : at + n])
    return np.unique(joined)


def signatures(elements: np.ndarray, owner: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """The signature of each of ``n`` sets; ``elements`` of all sets belong to the set numbered in ``owner``.

    A rank's whole part is the step at which a shingle came to the place.  An empty set has no ranks.
    """
    ranks = np.full(n * places, np.inf)
    order = np.zeros((0, places), np.int16)
    for step in range(places):
        draw = mixed(elements + np.array(step + 1, np.uint64) * GOLDEN)
        # The next place is drawn from those that the shingle has not taken.
        drawn = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(elements))
        place = order[rows, drawn] if step else drawn
        np.minimum.at(ranks, owner * places + place, step + (mixed(draw) >> np.uint64(11)) * UNIT)
        going = (ranks.reshape(n, places).max(1) > step + 1)[owner]
        if not going.any():
            break
        if not step:  # most long texts are done after the first step
            order = np.broadcast_to(np.arange(places, dtype=np.int16), (len(elements), places))
        elements, owner, drawn, order = elements[going], owner[going], drawn[going], order[going]
        order[np.arange(len(elements)), drawn] = order[:, step]
    return ranks.reshape(n, places)


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    values = ranks[:, : BANDS * ROWS].copy().view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * GOLDEN + values[:, :, row])
    return keys


def _read_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Each document with the size and hash of its shingle set, its band keys and a bit for each place."""

    def read(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t, shingle) for t in block.column("text").to_pylist()]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        ranks = signatures(np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes), len(sets))
        bits = np.packbits(ranks.view(np.uint64) >> np.uint64(9) & np.uint64(1) != 0, axis=1).view(np.int64)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), v.shape[1]).cast(pa.list_(pa.int64())) for v in (band_keys(ranks).view(np.int64), bits)]
        keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), keys, *lists], ["doc_id", "n_shingles", "set_key", "bands", "bits"])

    return map_blocks(texts_of(docs), read, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>")


def _loose_links(distinct: DataFrame, folder: str) -> DataFrame:
    """Links between the first set of each band and those that agree with it there."""
    banded = distinct.select("id", F.explode("bands").alias("band"))
    firsts = written(banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{folder}/bands")
    pairs = written(banded.join(sent_if_small(firsts), "band").where("id <> first").select("first", "id").distinct(), f"{folder}/pairs")
    bits = distinct.select("id", "bits")
    both = pairs.join(bits, "id").join(bits.select(F.col("id").alias("first"), F.col("bits").alias("first_bits")), "first")
    differing = sum((F.bit_count(F.col("bits")[n].bitwiseXOR(F.col("first_bits")[n])) for n in range(PLACES // 64)), F.lit(0))
    # Half of the bits agree by chance.
    return both.where(1 - 2 * differing / PLACES >= LOOSE).select("first", "id")


def _cells(clusters: DataFrame) -> DataFrame:
    """Where each set is compared: the pairs of tiles, ``a`` and ``b``, that hold its tile of the cluster."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = clusters.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    return tiled.select("component", "node", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "component", "node", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), (F.col("tile") > F.col("other")).alias("second")
    )


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers whose sets share at least ``percent`` of what they hold together."""
    sizes = np.fromiter(map(len, right), np.int64, len(right))
    numbers = np.unique(np.concatenate([*left, *right]), return_inverse=True)[1]
    ends = np.cumsum([len(s) for s in left])
    others, starts = numbers[ends[-1] :], np.cumsum(sizes) - sizes
    marked = np.zeros(len(numbers), np.int32)
    found = []
    for end, own in zip(ends.tolist(), left):
        mine = numbers[end - len(own) : end]
        marked[mine] = 1
        common = np.add.reduceat(marked[others], starts)
        marked[mine] = 0
        found.append(np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)))
    return np.repeat(np.arange(len(left)), list(map(len, found))), np.concatenate(found)


def _confirmed(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets of each cell, at most one for each set."""
    cell = itemgetter("component", "a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, a, b), members in groupby(rows, cell):
            sides: tuple[list, list] = ([], [])
            for row in members:
                sides[row["second"]].append((row["doc_id"], shingle_set(row["text"], shingle)))
            left, right = sides if a != b else (sides[0], sides[0])
            if not left or not right:
                continue
            x, y = similar_sets([s for _, s in left], [s for _, s in right], percent)
            ids = np.array([i for i, _ in (left if a == b else left + right)], np.int64)
            group = np.arange(len(ids))
            join_groups(group, x, y if a == b else y + len(left))
            linked = np.flatnonzero(group != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])], ["a", "b"])

    in_order = texts.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b")
    return map_sorted(in_order, compare, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sets of word shingles that share at least ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles``, the number of distinct shingles, ``component_id``, the smallest
    ``doc_id`` that can be reached over links, the document's own included, and ``kept``, whether
    that is its own.  A null text, or one without words, has an empty set and is linked with nothing.
    Repeated rows are returned as often as they occur.  Documents without ``doc_id`` are kept, and have no
    component.  An empty table gives no rows.
    """
    folder = fresh_dir(docs.sparkSession, "minhash")
    sets = written(_read_sets(docs, shingle), f"{folder}/sets")
    same = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
    distinct = written(same.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), f"{folder}/distinct")
    clusters = connected_components(_loose_links(distinct, folder))
    cells = sent_if_small(written(_cells(clusters), f"{folder}/cells"))
    texts = texts_of(docs).join(cells, F.col("doc_id") == F.col("node")).drop("node")
    groups = connected_components(_confirmed(texts, shingle, percent))
    labels = distinct.join(groups, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("label"))
    found = sets.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    linked = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), linked).alias("component_id")
    return found.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are not the first of their group."""
    return drop_rows(docs, groups.where("NOT kept").select("doc_id"))
