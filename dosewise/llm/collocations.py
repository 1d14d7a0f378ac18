"""Find phrases whose words stand together more often than apart, from weighted automata of n-grams.

Texts are read in shards. The words from each place on, four at most, are
sorted, and equal ones join with their number: a count transducer, whose
symbols are words, common ones with fixed symbols. It is cut into ranges by
leading words, and the pieces of all shards that fall in one range are united:
symbols are matched, paths walked level by level, and weights summed. The
weight of a state is the number of places where its path's words stand. Paths
that are too rare end there, since longer ones can only be rarer.

A phrase's score compares it with its two parts. Their weights stand in
other ranges, so they are looked up by composing the phrases' parts with the
united paths, as a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.text_arrays import find_words, mix, slices
from dosewise.session import checkpoint_dir

#: Most words in a phrase. They are packed into one number, 16 bits each, so a shard has fewer different words than that holds.
LONGEST, SYMBOLS = 4, (1 << 16) - 1
#: Places in a shard, and bytes of text behind one range.
SHARD, RANGE = 1 << 21, 16 << 20
#: So many common words have fixed symbols. Pairs with more than ``CROWDED`` places may have their paths in several ranges. One text in
#: ``SAMPLED`` tells which words and pairs these are.
FIXED, CROWDED, SAMPLED = 1 << 15, 500_000, 16

_GAPS = np.zeros(256, bool)
_GAPS[[*b" \t.,;:!?", *range(10, 14)]] = True
_BREAKS = _GAPS.copy()
_BREAKS[[*b" \t"]] = False

_PIECE = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("shortest", pa.int32()), ("longest", pa.int32()), ("symbols", pa.list_(pa.string())),
                    ("paths", pa.list_(pa.int64())), ("weights", pa.list_(pa.int32()))])
_PATH = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("places", pa.int64())])


class Common(NamedTuple):
    """Hashes of very common words, in order, with the words themselves, and of very common pairs."""

    words: np.ndarray
    names: pa.Array
    pairs: np.ndarray


class Shard:
    """Words of one language, in order, until they are many enough for a transducer."""

    def __init__(self) -> None:
        self.names: dict[int, str] = {}
        self.words: list[np.ndarray] = []
        self.joined: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: pa.Array) -> None:
        found = find_words(pc.ascii_lower(texts), _GAPS)
        if not len(found.starts):
            return
        known, first = np.unique(found.hashes, return_index=True)
        for h, i in zip(known.tolist(), first.tolist(), strict=True):
            if h not in self.names:
                self.names[h] = found.data[found.starts[i] : found.stops[i]].tobytes().decode()
        # Two words belong to one piece if no break stands between them.
        breaks = np.r_[0, np.cumsum(_BREAKS[found.data])]
        text = np.searchsorted(found.bounds, found.starts, "right")
        joined = np.zeros(len(found.starts), bool)
        joined[:-1] = (breaks[found.starts[1:]] == breaks[found.stops[:-1]]) & (text[1:] == text[:-1])
        self.words.append(found.hashes)
        self.joined.append(joined)
        self.size += len(joined)

    def pieces(self, lang: str, parts: int, common: Common) -> Iterator[pa.RecordBatch]:
        """The transducer of the words so far, cut by range."""
        if self.size:
            yield from _cut(np.concatenate(self.words), np.concatenate(self.joined), self.size, self.names, lang, parts, common)


def _cut(words: np.ndarray, joined: np.ndarray, places: int, names: dict, lang: str, parts: int, common: Common) -> Iterator[pa.RecordBatch]:
    """Pieces for the first ``places`` words; those after them only end phrases."""
    known, ids = np.unique(words, return_inverse=True)
    fixed = np.isin(known, common.words)
    own = known[~fixed]
    if len(own) + len(common.words) >= SYMBOLS:
        half = places // 2
        yield from _cut(words[: half + LONGEST - 1], joined[: half + LONGEST - 1], half, names, lang, parts, common)
        yield from _cut(words[half:], joined[half:], places - half, names, lang, parts, common)
        return
    # 0 stands behind the end of a piece. Common words come first, with the same symbols everywhere, then the shard's own ones.
    symbol = np.zeros(len(known), np.uint64)
    symbol[fixed] = 1 + np.searchsorted(common.words, known[fixed])
    symbol[~fixed] = 1 + len(common.words) + np.arange(len(own))
    path, whole = np.zeros(places, np.uint64), np.ones(places, bool)
    for k in range(LONGEST):
        reach = max(0, min(places, len(ids) - k))
        path <<= np.uint64(16)
        path[:reach] |= np.where(whole[:reach], symbol[ids[k : k + reach]], np.uint64(0))
        whole[:reach] &= joined[k : k + reach]
        whole[reach:] = False
    path.sort()
    every, counts = _sums(path, np.ones(places, np.int64))
    hashes, strings = np.r_[np.uint64(0), common.words, own], pa.array([names[h] for h in own.tolist()], pa.string())
    pair = _route(every, hashes, 2)
    often = np.isin(pair, common.pairs)
    # A range has all paths of a pair; those of a very common pair are cut by their third word too, and the pair is counted apart.
    for shortest, longest, on in ((1, 1, slice(None)), (2, LONGEST, ~often), (2, 2, often), (3, LONGEST, often)):
        cut = np.uint64(16 * (LONGEST - longest))
        paths, weights = _sums(every[on] >> cut << cut, counts[on])
        reaches = _symbols(paths, shortest - 1) > 0
        paths, weights = paths[reaches], weights[reaches]
        range_ = (_route(paths, hashes, shortest) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(range_, kind="stable")
        for dealt in np.split(order, np.flatnonzero(np.diff(range_[order])) + 1) if len(order) else ():
            levels = [_symbols(paths[dealt], k) for k in range(LONGEST)]
            used = np.zeros(len(hashes), bool)
            for level in levels:
                used[level] = True
            used[: 1 + len(common.words)] = True
            number = np.cumsum(used) - 1
            packed = np.zeros(len(dealt), np.uint64)
            for level in levels:
                packed = packed << np.uint64(16) | number[level].astype(np.uint64)
            row = [range_[dealt[:1]], [lang], [shortest], [longest], _one(strings.filter(pa.array(used[1 + len(common.words) :]))),
                   _one(pa.array(packed.view(np.int64))), _one(pa.array(weights[dealt].astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c for c, t in zip(row, _PIECE.types, strict=True)], schema=_PIECE)


def _route(paths: np.ndarray, hashes: np.ndarray, words: int) -> np.ndarray:
    """A number for the first ``words`` words of each path; ``hashes`` has those of the symbols."""
    key = np.zeros(len(paths), np.uint64)
    for k in range(words):
        key = mix(key + hashes[_symbols(paths, k)])
    return key


def _one(values: pa.Array) -> pa.Array:
    """One list of all ``values``."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _sums(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different numbers of a sorted array, with the sum of their weights."""
    if not len(values):
        return values, weights
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[first], np.add.reduceat(weights, first)


def _symbols(paths: np.ndarray, k: int) -> np.ndarray:
    return (paths >> np.uint64(16 * (LONGEST - 1 - k)) & np.uint64(SYMBOLS)).astype(np.int64)


def _shards(parts: int, common: Common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for _, texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    shard = shards.setdefault(lang, Shard())
                    shard.add(texts)
                    if shard.size >= SHARD:
                        yield from shards.pop(lang).pieces(lang, parts, common)
        for lang, shard in shards.items():
            yield from shard.pieces(lang, parts, common)

    return run


def _union(least: int, names: pa.Array):
    """Paths with at least ``least`` places in the united transducers of all shards, and the number of all words as the empty path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        for batch in batches:
            for *kind, symbols, paths, weights in zip(*batch.columns[1:], strict=True):
                held.setdefault(tuple(x.as_py() for x in kind), []).append([symbols.values, paths.values, weights.values])
        for kind, pieces in held.items():
            yield from _walk(*kind, pieces, least, names)

    return run


def _walk(lang: str, shortest: int, longest: int, pieces: list, least: int, names: pa.Array) -> Iterator[pa.RecordBatch]:
    own = pa.concat_arrays([s for s, _, _ in pieces]).dictionary_encode()
    # Common words keep their symbols; the others of a piece are looked up from ``offsets`` on.
    fixed = len(names)
    names = pa.concat_arrays([pa.array([""]), names, own.dictionary])
    number = np.r_[np.arange(fixed + 1), own.indices.to_numpy() + fixed + 1]
    offsets = np.cumsum([0, *(len(s) for s, _, _ in pieces)])[:-1]
    offsets = np.repeat(offsets, [len(p) for _, p, _ in pieces])
    paths = np.concatenate([p.to_numpy().view(np.uint64) for _, p, _ in pieces])
    weights = np.concatenate([w.to_numpy() for _, _, w in pieces])
    pieces.clear()

    def rows(words: int, phrase: pa.Array, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang), len(places)), pa.repeat(pa.scalar(words, pa.int32()), len(places)), phrase, pa.array(places)], schema=_PATH)

    if shortest == 1:
        yield rows(0, pa.array([""]), weights.sum(keepdims=True, dtype=np.int64))
    state, phrases = np.zeros(len(paths), np.int64), []
    for k in range(longest):
        symbol = _symbols(paths, k)
        symbol = number[np.where(symbol > fixed, symbol + offsets, symbol)]
        on = symbol > 0
        if not on.all():
            paths, offsets, weights, state, symbol = (x[on] for x in (paths, offsets, weights, state, symbol))
        arcs, state = np.unique(state << 32 | symbol, return_inverse=True)
        phrases = [*(p[arcs >> 32] for p in phrases), arcs & 0xFFFFFFFF]
        if k + 1 < shortest:
            continue
        places = np.bincount(state, weights, len(arcs)).astype(np.int64)
        frequent = places >= least
        on = frequent[state]
        state = (np.cumsum(frequent) - 1)[state]
        paths, offsets, weights, state = (x[on] for x in (paths, offsets, weights, state))
        phrases = [p[frequent] for p in phrases]
        if not frequent.any():
            return
        yield rows(k + 1, pc.binary_join_element_wise(*(names.take(pa.array(p)) for p in phrases), " "), places[frequent])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a slice, and pairs of words that stand in it several times."""
    schema = pa.schema([("word", pa.string()), ("hash", pa.int64()), ("times", pa.int64())])
    for batch in batches:
        for _, texts in slices(batch["text"]):
            found = find_words(pc.ascii_lower(texts), _GAPS)
            words, first, times = np.unique(found.hashes, return_index=True, return_counts=True)
            names = [found.data[found.starts[i] : found.stops[i]].tobytes().decode() for i in first]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words.view(np.int64)), pa.array(times)], schema=schema)
            pairs, times = np.unique(mix(mix(found.hashes[:-1]) + found.hashes[1:]), return_counts=True)
            pairs, times = pairs[times > 1], times[times > 1]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.string()), pa.array(pairs.view(np.int64)), pa.array(times)], schema=schema)


def common_words(texts: DataFrame) -> Common:
    """The ``FIXED`` most common words, and pairs whose paths are too many for one range, at most 100,000.

    They come from a part of the texts and steer how paths are written and
    dealt out; results do not depend on them.
    """
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).select("text")
    often = some.mapInArrow(_repeated, "word string, hash long, times long").groupBy("word", "hash").agg(F.sum("times").alias("times")).checkpoint()
    words = sorted((r.hash % (1 << 64), r.word) for r in often.where("word is not null").orderBy(F.desc("times"), "word").limit(FIXED).collect())
    pairs = often.where("word is null")
    total = pairs.agg(F.sum("times")).first()[0] or 0
    crowded = pairs.where(F.col("times") >= max(CROWDED // SAMPLED, total // 100_000 + 1)).select("hash").collect()
    return Common(np.array([h for h, _ in words], np.uint64), pa.array([w for _, w in words], pa.string()),
                  np.array([r.hash for r in crowded], np.int64).view(np.uint64))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, words, phrase and places of phrases of up to four words that stand ``least`` times, and of the empty one."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle, size // RANGE + 1)
    common = common_words(texts)
    pieces = texts.mapInArrow(
        _shards(tasks, common),
        "part int, lang string, shortest int, longest int, symbols array<string>, paths array<long>, weights array<int>",
    )
    return pieces.repartitionById(tasks, "part").mapInArrow(_union(least, common.names), "lang string, words int, phrase string, places long")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language of ``docs`` (lang, text).

    A-Z are lower-cased. Phrases lie between marks of punctuation and line
    ends and stand at least ``least`` times. A phrase of ``a`` places whose
    parts have ``l`` and ``r`` scores ``2,000,000 * a / (l + r)``, rounded down;
    the cut with the lowest score counts, then the earliest. A phrase inside
    a longer one that has ``covered`` % of its places is left out. Returns
    lang, rank (by score, places, phrase), phrase, a, l, r, n (all words of
    the language) and score. Rows without lang count as ``und``; null and empty
    texts have no words; repeated rows count each time; other columns are
    ignored.
    """
    checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, least).checkpoint()
    total = counts.where("words = 0").groupBy(F.col("lang").alias("_lang")).agg(F.sum("places").alias("n"))
    known = counts.where("words > 0")
    phrases = known.where("words > 1").select("lang", "phrase", F.col("places").alias("a"), "words", F.split("phrase", " ").alias("w"))

    spans = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(n).alias("size")) for n in (2, 3) for i in range(1, LONGEST - n + 2)])
    within = F.filter(spans, lambda s: (s["size"] < F.col("words")) & (s["at"] + s["size"] - 1 <= F.col("words")))
    inner = F.explode(F.transform(within, lambda s: F.array_join(F.slice("w", s["at"], s["size"]), " ")))
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))

    cuts = free.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                        F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    of = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("places").alias(name))
    composed = parts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    # Products may pass 64 bits, decimals hold them.
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = composed.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(total, F.col("lang") == F.col("_lang")).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
