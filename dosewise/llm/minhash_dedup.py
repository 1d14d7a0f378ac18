"""Group near-duplicate documents with b-bit MinHash and exact confirmation.

Each document's shingle set gets 128 minima. Four minima at a time make a band
key; documents that share one are candidates. Candidates get a longer
signature: the two low bits of 1,024 minima. From its bit counts the
similarity of a pair is estimated, corrected for bits that agree by chance.
Pairs that may be similar enough are confirmed on their full sets.

Pairs are first made with two documents of each band key, the one that shares
most keys with others and the one with the smallest id. Only where a key still
joins documents of different groups are the pairs across groups looked at, so
a large group of copies does not expand into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.components import connected_components
from dosewise.llm.text_arrays import hash_runs, hash_words, mix, slices
from dosewise.session import checkpoint_dir

BANDS, BAND_ROWS = 32, 4
#: Part of a band key that is kept to tell which keys a pair shares.
SHORT = 0x7FFFFFFF
#: Minima whose low bits make a signature.
MINIMA = 1024
#: Pairs below this estimate are dropped: at a true similarity of 0.8 it lies 5.5 standard deviations down.
LEAST_ESTIMATE = 0.72
#: The same for the first 128 minima alone.
ROUGH_ESTIMATE = 0.55

_RANDOM = np.random.Generator(np.random.PCG64(128))
_FACTORS = _RANDOM.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text; one of the whole text if it has fewer than ``size`` words."""
    words, first = hash_words(texts, lower=True)
    runs = hash_runs(words, size)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= size:
            sets.append(np.unique(runs[begin : end - size + 1]))
        elif end > begin:
            sets.append(mix(hash_runs(words[begin:end], int(end - begin)) + np.uint64(end - begin)))
        else:
            sets.append(words[:0])
    return sets


def minima(sets: list[np.ndarray], n: int) -> np.ndarray:
    """The first ``n`` minima of each set; no set may be empty."""
    every = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(every * factor, starts) for factor in _FACTORS[:n]], axis=1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    rows = minima(sets, BANDS * BAND_ROWS).reshape(len(sets), BANDS, BAND_ROWS)
    keys = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys ^ rows[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def low_bits(sets: list[np.ndarray]) -> np.ndarray:
    """Two low bits of every minimum, first all lowest bits, then all second ones, in 64-bit numbers."""
    spread = mix(minima(sets, MINIMA))
    planes = [np.packbits((spread >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view(np.int64) for b in (0, 1)]
    return np.hstack(planes)


def _signed(size: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                sets = shingle_sets(texts, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, marks = [None] * len(sets), np.zeros((len(sets), 2), np.int64)
                for i, keys in zip(full, band_keys([sets[i] for i in full]) if full else (), strict=True):
                    bands[i] = keys
                    marks[i] = [np.bitwise_xor.reduce(mix(sets[i])).view(np.int64), sets[i].sum().view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                    schema=schema,
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                # Only texts with words have band keys and get here.
                sets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)).cast(pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                     pa.array(list(low_bits(sets)), pa.list_(pa.int64())),
                     pa.array(list((band_keys(sets) & SHORT).astype(np.int32)), pa.list_(pa.int32()))],
                    names=["id", "shingles", "bits", "keys"],
                )

    return run


def estimate(x: Column, y: Column, numbers: int) -> Column:
    """Similarity by the first ``numbers`` * 64 minima: the share of equal 2-bit values, less the quarter equal by chance."""
    half = MINIMA // 64
    unequal = F.lit(0)
    for i in range(numbers):
        unequal += F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i))).bitwiseOR(
            F.get(x, F.lit(i + half)).bitwiseXOR(F.get(y, F.lit(i + half)))))
    return ((1 - unequal / (64 * numbers)) - 0.25) / 0.75


def maybe_alike(x: Column, y: Column) -> Column:
    """Whether two signatures may belong to similar sets; most pairs fail on their first numbers."""
    rough = estimate(x, y, 2) >= ROUGH_ESTIMATE
    return F.when(rough, estimate(x, y, MINIMA // 64) >= LEAST_ESTIMATE).otherwise(False)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by similarity; other columns are ignored.

    Texts are compared as sets of ``shingle``-word sequences, A-Z lower-cased.
    Two are linked if their intersection has at least ``percent`` % of their
    union. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is the row's own). Texts
    without words, null ones included, are linked with nothing. Rows that
    share a doc_id count as one document for links. Rows without doc_id are
    left out.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = texts.mapInArrow(
        _signed(shingle), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ).checkpoint()

    # Equal sets have one representative; only it is compared with others.
    same = (
        signed.where("n_shingles > 0").groupBy(F.col("set_a").alias("_a"), F.col("set_b").alias("_b"))
        .agg(F.min("doc_id").alias("rep")).checkpoint()
    )
    members = signed.join(same, (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")))
    firsts = members.where("doc_id = rep").select("rep", "bands")
    rows = firsts.select("rep", F.explode("bands").alias("band"))
    crowds = (
        rows.groupBy(F.col("band").alias("_band")).agg(F.min("rep").alias("low"), F.count(F.lit(1)).alias("crowd"))
        .where("crowd > 1").checkpoint()
    )
    shared = rows.join(crowds, F.col("band") == F.col("_band")).select("band", "rep", "low", "crowd").checkpoint()

    involved = shared.groupBy(F.col("rep").alias("_id")).agg(F.sum("crowd").alias("company")).checkpoint()
    sets = (
        texts.join(involved, F.col("doc_id") == F.col("_id")).select("doc_id", "text")
        .mapInArrow(_sets(shingle), "id long, shingles array<long>, bits array<long>, keys array<int>").checkpoint()
    )

    def linked(pairs: DataFrame) -> DataFrame:
        of = lambda side: sets.select(F.col("id").alias(side), F.struct("shingles", "bits").alias(f"of_{side}"))
        both = pairs.join(of("a"), "a").join(of("b"), "b")
        common = F.size(F.array_intersect("of_a.shingles", "of_b.shingles")).cast("long")
        total = F.size("of_a.shingles") + F.size("of_b.shingles") - common
        near = maybe_alike(F.col("of_a.bits"), F.col("of_b.bits"))
        return both.where(F.when(near, 100 * common >= percent * total).otherwise(False)).select("a", "b")

    # The document with most company is the likeliest to be close to all copies of its kind.
    hubs = (
        shared.join(involved, F.col("rep") == F.col("_id")).groupBy(F.col("band").alias("_band"))
        .agg(F.max(F.struct("company", (-F.col("rep")).alias("id"))).alias("best"))
        .select("_band", (-F.col("best.id")).alias("hub")).checkpoint()
    )
    centred = shared.join(hubs, F.col("band") == F.col("_band"))
    stars = (
        centred.select("rep", F.explode(F.array("low", "hub")).alias("centre")).where("rep != centre")
        .select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")).distinct()
    )
    links = linked(stars).distinct().checkpoint()
    groups = connected_components(links)

    # Band keys whose documents are in several groups may hide links between them.
    grouped = shared.join(groups, F.col("rep") == F.col("node"), "left").select(
        "band", "rep", F.coalesce("root", "rep").alias("root")
    ).checkpoint()
    open_bands = (
        grouped.groupBy(F.col("band").alias("_band"), "root").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_band").agg(F.count(F.lit(1)).alias("groups"), F.max_by("root", F.struct("n", "root")).alias("main"))
        .where("groups > 1").select("_band", "main").checkpoint()
    )
    across = (
        grouped.join(open_bands, F.col("band") == F.col("_band")).join(sets, F.col("rep") == F.col("id"))
        .select("band", "rep", "root", "main", "bits", "keys")
    )
    # One side leaves out the key's largest group, whose documents need not meet each other.
    x, y = across.where("root != main").alias("x"), across.alias("y")
    apart = (F.col("y.root") == F.col("y.main")) | (F.col("x.root") < F.col("y.root"))
    # A pair that shares several keys is made at the first one only.
    first = F.get(F.filter(F.zip_with("x.keys", "y.keys", lambda i, j: F.when(i == j, i)), lambda i: i.isNotNull()), F.lit(0))
    here = first == F.col("x.band").bitwiseAND(F.lit(SHORT)).cast("int")
    more = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & apart
               & F.when(maybe_alike(F.col("x.bits"), F.col("y.bits")), here).otherwise(False))
        .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()
    )
    found = linked(more).checkpoint()
    if not found.isEmpty():
        groups = connected_components(links.union(found))

    result = (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(same, (F.col("n_shingles") > 0) & (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")), "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "rep", "doc_id").alias("component_id"))
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
