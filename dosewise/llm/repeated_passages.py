"""Remove passages that stand elsewhere too, found as deep nodes of suffix trees over small groups of suffixes.

A passage repeats if a window of ``size`` words starts at two places, which is
an inner node of that depth in the suffix tree of all texts. Only the
nodes of that depth are made, as hashes of the words that lead to them. Every window holds a leading phrase: of its eight-word
phrases the one with the smallest hash. Equal windows hold equal phrases, so
the phrase splits the suffixes into groups that share no deep node.

A first pass counts the phrases; windows whose phrase stands only once in the
corpus cannot repeat and go no further. The other windows are dealt out by
phrase. Each group sorts its windows, and those that meet in one node are
repeats. Neighbouring repeats join into maximal passages.

Windows with a very frequent phrase are dealt out over all groups, so no task
gets all copies of one. Most copies already meet another one there. Those that
don't are looked up among the windows that the other groups have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import SPACES
from dosewise.llm.text_arrays import Words, hash_runs, hash_words, mix, slices
from dosewise.session import checkpoint_dir

PHRASE = 8
#: Windows in one group at most on average, and places from which on a phrase is very frequent.
GROUP_WINDOWS, FREQUENT = 4_000_000, 100_000


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over ``width`` consecutive values, in a logarithmic number of passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


def window_phrases(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all phrases, the leading phrase of each window, and which windows lie within one text."""
    phrases = hash_runs(words.hashes, PHRASE)
    n = len(words.hashes) - size + 1
    if n <= 0:
        return phrases, phrases[:0], np.zeros(0, bool)
    leading = _sliding(phrases, size - PHRASE + 1, np.minimum)
    valid = np.ones(n, bool)
    for border in words.first[1:-1]:
        valid[max(0, border - size + 1) : border] = False
    return phrases, leading, valid


def _leading_phrases(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                words = hash_words(texts)
                phrases, leading, valid = window_phrases(words, size)
                found = [None] * len(texts)
                if valid.any():
                    # A phrase leads some window if it equals the largest leader of all windows that hold it.
                    width = size - PHRASE
                    padded = np.zeros(len(leading) + 2 * width, np.uint64)
                    padded[width : width + len(leading)] = np.where(valid, leading, np.uint64(0))
                    places = np.flatnonzero(_sliding(padded, width + 1, np.maximum) == phrases)
                    bounds = np.searchsorted(places, words.first)
                    for i in range(len(texts)):
                        if bounds[i + 1] > bounds[i]:
                            own, times = np.unique(phrases[places[bounds[i] : bounds[i + 1]]], return_counts=True)
                            found[i] = np.concatenate([own, own[times > 1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "phrases"]
                )

    return run


_WINDOWS = "part int, docs array<long>, starts array<int>, sizes array<int>, twice array<boolean>, often array<boolean>, paths array<long>"
_RANGES = "id long, begin int, end int, path long"


def _windows(size: int, parts: int):
    """Windows with a repeated phrase, as runs of neighbours with the same phrase, packed by group."""

    def row(part: int, docs, starts, sizes, twice=None, often=None, paths=None) -> dict:
        return {"part": part, "docs": docs, "starts": starts, "sizes": sizes, "twice": twice, "often": often, "paths": paths}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("part", pa.int32()), ("docs", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())),
             ("twice", pa.list_(pa.bool_())), ("often", pa.list_(pa.bool_())), ("paths", pa.list_(pa.int64()))]
        )
        for batch in batches:
            for at, texts in slices(batch["text"]):
                words = hash_words(texts)
                _, leading, valid = window_phrases(words, size)
                keep = np.zeros(len(leading), bool)
                frequent = np.zeros(len(leading), bool)
                for i, (some, most) in enumerate(
                    zip(*(batch[c].slice(at, len(texts)) for c in ("repeated", "frequent")), strict=True)
                ):
                    if some.is_valid:
                        own = slice(words.first[i], max(words.first[i], words.first[i + 1] - size + 1))
                        known = some.values.to_numpy().view(np.uint64)
                        keep[own] = np.isin(leading[own], known)
                        if len(most.values):
                            frequent[own] = np.isin(leading[own], most.values.to_numpy().view(np.uint64))
                keep &= valid
                places = np.flatnonzero(keep)
                if not len(places):
                    continue
                paths = hash_runs(words.hashes, size)[places]
                text = np.searchsorted(words.first, places, "right") - 1
                lead, often = leading[places], frequent[places]
                new = np.ones(len(places), bool)
                new[1:] = (np.diff(places) > 1) | (lead[1:] != lead[:-1]) | (text[1:] != text[:-1]) | often[1:] | often[:-1]
                first = np.flatnonzero(new)
                sizes = np.diff(np.r_[first, len(places)])
                docs = batch["doc_id"].slice(at, len(texts)).to_numpy()[text[first]]
                starts = places[first] - words.first[text[first]]
                # Equal runs are settled here; one of them goes on and counts twice.
                whole = mix(np.add.reduceat(mix(paths), first) + sizes.astype(np.uint64))
                _, one, which, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                settled = times[which] > 1
                rows = []
                if settled.any():
                    rows.append(row(int(whole[0] % np.uint64(parts)), docs[settled], starts[settled], sizes[settled]))
                # Copies of a frequent window go different ways, by document.
                group = np.where(often[first], mix(paths[first] + mix(docs.astype(np.int64).view(np.uint64))), lead[first]) % np.uint64(parts)
                order = one[np.argsort(group[one], kind="stable")]
                for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                    own = np.concatenate([paths[first[r] : first[r] + sizes[r]] for r in part])
                    rows.append(
                        row(int(group[part[0]]), docs[part], starts[part], sizes[part], settled[part], often[first][part], own.view(np.int64))
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _repeats(size: int):
    """Word ranges of the windows that meet in one node of their group's tree.

    Of frequent windows, those that meet no other also come, with their path,
    and so does each path on which some met, without a range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("path", pa.int64())])

        def ranges(docs: np.ndarray, begin: np.ndarray, end: np.ndarray, path: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(docs), 1 << 18):
                part = slice(at, at + (1 << 18))
                paths = pa.nulls(len(docs[part]), pa.int64()) if path is None else pa.array(path[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[part]), pa.array(begin[part].astype(np.int32)), pa.array(end[part].astype(np.int32)), paths], schema=schema
                )

        held = []
        for batch in batches:
            flat = lambda rows, name: rows[name].flatten().to_numpy(zero_copy_only=False)
            settled = batch.filter(batch["paths"].is_null())
            if len(settled):
                starts = flat(settled, "starts")
                yield from ranges(flat(settled, "docs"), starts, starts + flat(settled, "sizes") + size - 1)
            open_rows = batch.filter(batch["paths"].is_valid())
            held.append([flat(open_rows, c) for c in ("docs", "starts", "sizes", "twice", "often", "paths")])
        if not held:
            return
        docs, starts, sizes, twice, often, paths = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        if not len(paths):
            return
        order = np.argsort(paths)
        ranked = paths[order]
        same = ranked[1:] == ranked[:-1]
        meets = np.zeros(len(paths), bool)
        meets[order[1:][same]] = True
        meets[order[:-1][same]] = True
        meets |= np.repeat(twice.astype(bool), sizes)
        # Neighbours in a run that both repeat belong to one passage.
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        run_of = np.repeat(np.arange(len(sizes)), sizes)
        border = np.zeros(len(paths), bool)
        border[first] = True
        begins = np.flatnonzero(meets & (border | ~np.r_[False, meets[:-1]]))
        ends = np.flatnonzero(meets & np.r_[border[1:] | ~meets[1:], True])
        runs = run_of[begins]
        begin = starts[runs] + (begins - first[runs])
        end = starts[runs] + (ends - first[runs]) + size
        yield from ranges(docs[runs], begin, end)
        # Frequent windows are runs of one.
        often = np.repeat(often.astype(bool), sizes)
        alone = np.flatnonzero(often & ~meets)
        yield from ranges(docs[run_of[alone]], starts[run_of[alone]], starts[run_of[alone]] + size, paths[alone])
        met = np.unique(paths[often & meets])
        for at in range(0, len(met), 1 << 18):
            seen = pa.array(met[at : at + (1 << 18)])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), f.type) for f in schema][:3] + [seen], schema=schema)

    return run


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Cut every word of ``docs`` (doc_id, text) that a repeated window of ``size`` words covers.

    A window repeats if its words, as they are written, also start anywhere
    else, in the same text or another. All copies are cut. Returns doc_id,
    n_words, n_removed, passages (the cut ranges of words, end exclusive,
    merged and in order) and kept_text, the other words joined by one blank.
    Other columns are ignored. Null and empty texts have no words. Rows that
    share a doc_id are cut alike; rows without one are left out.
    """
    checkpoint_dir(docs.sparkSession)
    if size < PHRASE:
        raise ValueError(f"windows must have at least {PHRASE} words")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    phrases = texts.mapInArrow(_leading_phrases(size), "doc_id long, phrases array<long>").where("phrases is not null").checkpoint()
    each = phrases.select("doc_id", F.explode("phrases").alias("phrase"))
    repeated = (
        each.groupBy(F.col("phrase").alias("_phrase")).agg(F.count(F.lit(1)).alias("places")).where("places > 1").checkpoint()
    )
    hits = (
        each.join(repeated, F.col("phrase") == F.col("_phrase")).groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("phrase").alias("repeated"), F.collect_set(F.when(F.col("places") >= FREQUENT, F.col("phrase"))).alias("frequent"))
    )
    # A phrase leads about half of the windows that hold it.
    windows = (repeated.agg(F.sum("places")).first()[0] or 0) * (size - PHRASE + 1) / 2
    shuffle = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffle, int(windows // GROUP_WINDOWS) + 1)
    ranges = (
        texts.join(hits, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "repeated", "frequent")
        .mapInArrow(_windows(size, parts), _WINDOWS)
        .repartition(parts, "part")
        .mapInArrow(_repeats(size), _RANGES).checkpoint()
    )
    # A frequent window that met no other in its group repeats if another group has seen it too.
    seen = (
        ranges.where("path is not null").groupBy(F.col("path").alias("_path"))
        .agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    )
    late = ranges.where("id is not null").join(seen, F.col("path") == F.col("_path")).select("id", "begin", "end")
    found = (
        ranges.where("path is null").select("id", "begin", "end").union(late)
        .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        spaces = re.compile(SPACES)
        schema = pa.schema(
            [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
             ("passages", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.string())]
        )
        for batch in batches:
            for at, texts in slices(batch["text"]):
                rows = []
                for doc, text, ranges in zip(*(batch[c].slice(at, len(texts)).to_pylist() for c in ("doc_id", "text", "ranges")), strict=True):
                    words = [w for w in spaces.split(text or "") if w]
                    passages, kept, done = [], [], 0
                    for r in ranges or ():
                        if passages and r["begin"] <= passages[-1]["end"]:
                            passages[-1]["end"] = max(passages[-1]["end"], r["end"])
                        else:
                            passages.append(dict(r))
                    for p in passages:
                        kept += words[done : p["begin"]]
                        done = p["end"]
                    kept += words[done:]
                    rows.append(
                        {"doc_id": doc, "n_words": len(words), "n_removed": len(words) - len(kept), "passages": passages, "kept_text": " ".join(kept)}
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return texts.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, passages array<struct<begin:int,end:int>>, kept_text string"
    )
