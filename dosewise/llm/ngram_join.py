"""Link documents whose sets of word n-grams overlap, with a token-group matrix.

A document can only have a partner if nearly all its n-grams stand in other
documents too. So the n-grams are counted first: each set is dealt out over
ranges of n-grams, and what is shared comes back to it. Few documents have
enough shared n-grams to go on.

Those are partitioned into groups of similar documents, led by an extreme
n-gram, and compared inside. Linked documents form groups again, and for each
group the union of its n-grams is stored: a column of the token-group matrix. A
document meets another group only over an n-gram that is rare enough to have
to be common to any linked pair. In the group's task, the overlap with the union bounds
the overlap with every member, and only groups that can hold a partner are
opened and compared member by member.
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

#: Documents in a group on average, and documents that meet a group in one task.
GROUP, VISITORS = 64, 512
#: Bytes of text behind one range of tokens.
RANGE = 8 << 20
#: A task remembers so many sets that it has dealt out, to deal equal ones once.
REMEMBERED = 1 << 20
#: Tokens in more documents than this are not counted in one task, but go by ``MANY`` places. One document in ``SAMPLED`` tells which
#: these are, looking at ``SEEN`` tokens at a time. Results do not depend on it.
CROWDED, MANY, SAMPLED, SEEN = 1_000_000, (1 << 31) - 1, 16, 2_000_000
#: Different tokens that are compared at a time, and rows in a batch.
COLUMNS, ROWS = 1 << 16, 4096


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct n-gram hashes of each text in order; shorter texts have one of all their words."""
    words, first = hash_words(texts, lower=True)
    runs = hash_runs(words, n)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        size = int(end - begin)
        short = mix(hash_runs(words[begin:end], size) + np.uint64(size)) if 0 < size < n else words[:0]
        sets.append(np.unique(runs[begin : end - n + 1]) if size >= n else short)
    return sets


def _mark(tokens: np.ndarray) -> int:
    """A number for the whole set."""
    return int(np.bitwise_xor.reduce(mix(tokens + np.uint64(len(tokens)))).view(np.int64))


def _sizes(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                sets = ngram_sets(texts, n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_mark(s) if len(s) else None for s in sets], pa.int64())], names=["doc_id", "n_shingles", "mark"])

    return run


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[bounds, len(values)].astype(np.int32)), pa.array(values))


_DEALT = "part int, marks array<long>, sizes array<int>, held array<int>, tokens array<long>, places array<int>"


def _dealt(part: np.ndarray, marks: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row a part, with the tokens dealt to it, set by set, and how many of them each set holds."""
    order = np.argsort(part, kind="stable")
    part, marks, sizes = part[order], marks[order], sizes[order]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    runs = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (marks[1:] != marks[:-1])])
    whose = np.searchsorted(runs, starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts].astype(np.int32)), _lists(marks[runs], whose), _lists(sizes[runs].astype(np.int32), whose),
         _lists(np.diff(np.r_[runs, len(part)]).astype(np.int32), whose), _lists(tokens[order].view(np.int64), starts),
         _lists(places[order].astype(np.int32), starts)], names=["part", "marks", "sizes", "held", "tokens", "places"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Marks, sizes, tokens and places of all rows of a task, with one value a token."""
    held = [[batch[c].flatten().to_numpy() for c in range(1, 6)] for batch in batches if batch.num_rows]
    marks, sizes, times, tokens, places = (np.concatenate(c) for c in zip(*held, strict=True)) if held else [np.zeros(0, np.int64)] * 5
    return np.repeat(marks, times), np.repeat(sizes, times), tokens.view(np.uint64), places


def _several(n: int):
    """Tokens that several documents of a task hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def done() -> pa.RecordBatch:
            tokens, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(tokens[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["token", "times"])

        for batch in batches:
            for _, texts in slices(batch["text"]):
                held += ngram_sets(texts, n)
                if sum(map(len, held)) > SEEN:
                    yield done()
        if held:
            yield done()

    return run


def _deal(n: int, parts: int, common: np.ndarray):
    """Every different set, dealt out over ranges of tokens; tokens of ``common`` need no count and go where their set is put together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch["text"]):
                new = {}
                for tokens in ngram_sets(texts, n):
                    if len(tokens) and (mark := _mark(tokens)) not in done:
                        new[mark] = tokens
                        done.add(mark)
                if len(done) > REMEMBERED:
                    done.clear()
                if new:
                    size = np.array([len(t) for t in new.values()])
                    tokens, marks = np.concatenate(list(new.values())), np.repeat(np.array(list(new), np.int64), size)
                    often = np.isin(tokens, common)
                    part = np.where(often, marks.view(np.uint64), tokens) % np.uint64(parts)
                    yield _dealt(part, marks, np.repeat(size, size), tokens, np.where(often, MANY, 0))

    return run


def _count(parts: int):
    """Tokens that stand in several sets, with the number of sets, dealt to where each set is put together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, sizes, tokens, places = _gathered(batches)
        if not len(marks):
            return
        order = np.lexsort((marks, tokens))
        marks, sizes, tokens, places = (x[order] for x in (marks, sizes, tokens, places))
        # Several tasks may have dealt out equal sets.
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (marks[1:] != marks[:-1])]
        marks, sizes, tokens, places = (x[new] for x in (marks, sizes, tokens, places))
        first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        times = np.diff(np.r_[first, len(tokens)])
        places = np.maximum(places, np.repeat(times, times))
        shared = places > 1
        marks, sizes, tokens, places = (x[shared] for x in (marks, sizes, tokens, places))
        if len(marks):
            order = np.argsort(marks, kind="stable")
            marks, sizes, tokens, places = (x[order] for x in (marks, sizes, tokens, places))
            yield _dealt(marks.view(np.uint64) % np.uint64(parts), marks, sizes, tokens, places)

    return run


def _shared(percent: int):
    """Sets that may have a partner, with their size and their shared tokens, the ones in fewest sets first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, sizes, tokens, places = _gathered(batches)
        order = np.lexsort((tokens, places, marks))
        marks, sizes, tokens = marks[order], sizes[order].astype(np.int64), tokens[order].view(np.int64)
        bounds = np.r_[np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]]), len(marks)] if len(marks) else np.zeros(1, int)
        held = np.diff(bounds)
        for i in range(0, len(held), ROWS):
            some = bounds[i : i + ROWS + 1]
            rows = [pa.array(marks[some[:-1]]), pa.array(sizes[some[:-1]]), _lists(tokens[some[0] : some[-1]], some[:-1] - some[0])]
            enough = 100 * np.diff(some) >= percent * sizes[some[:-1]]
            yield pa.RecordBatch.from_arrays(rows, names=["id", "size", "tokens"]).filter(pa.array(enough))

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of every set of ``left`` with every set of ``right``."""
    both = [*left, *right]
    common, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(s) for s in both])
    found = np.zeros((len(left), len(right)), np.float64)
    for at in range(0, len(common), COLUMNS):
        on = (column >= at) & (column < at + COLUMNS)
        matrix = np.zeros((len(both), min(COLUMNS, len(common) - at)), np.float32)
        matrix[row[on], column[on] - at] = 1
        found += matrix[: len(left)] @ matrix[len(left) :].T
    return found.astype(np.int64)


def _alike(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left[:, None] + right - common)


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    return table["id"].to_numpy(), table["size"].to_numpy(), [t.values.to_numpy() for c in table["tokens"].chunks for t in c]


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links(a: np.ndarray, b: np.ndarray) -> pa.Table:
    return pa.table([np.minimum(a, b), np.maximum(a, b)], schema=_LINK)


def _inside(percent: int):
    """Links within a group, just enough to tie together what belongs together."""

    def run(group: pa.Table) -> pa.Table:
        ids, sizes, sets = _sets(group)
        alike = _alike(overlaps(sets, sets), sizes, sizes, percent)
        loose, pairs = np.ones(len(ids), bool), []
        for start in range(len(ids)):
            reach = [start] if loose[start] else []
            loose[start] = False
            while reach:
                at = reach.pop()
                new = np.flatnonzero(alike[at] & loose)
                loose[new] = False
                pairs += [(ids[at], ids[i]) for i in new]
                reach += new.tolist()
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return _links(pairs[:, 0], pairs[:, 1])

    return run


def _open(percent: int):
    """Links of visiting documents with a group's members, if the union of these holds enough of their tokens."""

    def run(visitors: pa.Table, members: pa.Table) -> pa.Table:
        if not visitors.num_rows or not members.num_rows:
            return _LINK.empty_table()
        ids, sizes, sets = _sets(visitors)
        own, own_sizes, own_sets = _sets(members)
        within = overlaps(sets, [np.unique(np.concatenate(own_sets))])[:, 0]
        # The smallest partner there can be needs the least overlap.
        least = np.maximum(own_sizes.min(), -(-percent * sizes // 100))
        opened = np.flatnonzero((100 + percent) * within >= percent * (sizes + least))
        if not len(opened):
            return _LINK.empty_table()
        rows, columns = np.nonzero(_alike(overlaps([sets[i] for i in opened], own_sets), sizes[opened], own_sizes, percent))
        return _links(ids[opened[rows]], own[columns])

    return run


def _common(texts: DataFrame, n: int) -> np.ndarray:
    """Tokens in so many documents that one task should not get them all; at most a million."""
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    often = some.mapInArrow(_several(n), "token long, times long").groupBy("token").agg(F.sum("times").alias("times")).checkpoint()
    total = often.agg(F.sum("times")).first()[0] or 0
    rows = often.where(F.col("times") >= max(CROWDED // SAMPLED, total // 1_000_000 + 1)).select("token").collect()
    return np.array([r[0] for r in rows], np.int64).view(np.uint64)


def _split(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """``rows`` with ``parts``, the number of tasks of about ``most`` rows that their keys need."""
    counts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    return rows.join(counts, [F.col(k) == F.col(f"_{k}") for k in keys]).drop(*[f"_{k}" for k in keys])


def _part(seed: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), "parts").cast("int")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Root of every linked set of ``sets`` (id, size, tokens), where each token stands in several sets and the rarer ones come first."""
    # Two divisions into groups, each led by another token, tie large groups of copies together.
    tied = None
    for seed, leader in enumerate((F.array_min("tokens"), F.array_max("tokens"))):
        led = _split(sets.withColumn("leader", leader), ["leader"], GROUP)
        found = led.withColumn("part", _part(seed)).select("leader", "part", "id", "size", "tokens").groupBy("leader", "part").applyInArrow(
            _inside(percent), "a long, b long")
        tied = found if tied is None else tied.union(found)
    tied = tied.distinct().checkpoint()
    roots = connected_components(tied)

    # Linked documents are a group; what is left are links between different ones.
    joined = sets.join(roots, F.col("id") == F.col("node"), "left").select("id", "size", "tokens", F.coalesce("root", "id").alias("group"))
    grouped = _split(joined, ["group"], GROUP).withColumn("part", _part(2)).drop("parts").checkpoint()
    # A linked pair shares one of the first tokens of both. The longer set needs ``percent`` % of its tokens in common, the shorter one more.
    first = lambda least: F.slice("tokens", 1, F.greatest(F.lit(0), F.floor(F.col("size") - least).cast("int") + 1 - F.col("size").cast("int") + F.size("tokens")))
    longer = grouped.select("id", "size", "group", F.explode(first(F.ceil(percent * F.col("size") / 100))).alias("token"))
    shorter = grouped.select("group", "part", "size", F.explode(first(F.ceil(2 * percent * F.col("size") / (100 + percent)))).alias("token"))
    between = longer.groupBy(F.col("token").alias("_token")).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_ = lambda rows: rows.join(between.select("_token"), F.col("token") == F.col("_token"), "left_semi")
    columns = open_(shorter).groupBy("token", F.col("group").alias("met"), "part").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    fits = (F.col("group") != F.col("met")) & (F.col("size") >= F.col("least")) & (percent * F.col("size") <= 100 * F.col("most"))
    visits = open_(longer).join(columns, "token").where(fits).select("id", "met", "part").distinct()

    visits = _split(visits, ["met", "part"], VISITORS).withColumn("task", _part(3)).checkpoint()
    keys = ["met", "part", "task"]
    tasks = visits.select(*[F.col(k).alias(k) for k in keys]).distinct()
    visitors = visits.drop("parts").join(sets, "id")
    members = tasks.join(grouped.withColumnRenamed("group", "met"), ["met", "part"]).select(*keys, "id", "size", "tokens")
    found = visitors.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(_open(percent), "a long, b long").distinct().checkpoint()
    return roots if found.isEmpty() else connected_components(tied.union(found))


def linked_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Join the rows of ``docs`` (doc_id, text) whose sets of n-grams are similar.

    Texts are compared as sets of ``n`` consecutive words, A-Z lower-cased; a
    shorter text is one n-gram. Two are linked if their intersection has at
    least ``percent`` % of their union. Returns doc_id, n_shingles (set size)
    and component_id, the smallest doc_id reachable over links. Texts without
    words, null ones included, are linked with nothing. Rows are judged one by
    one, also those that share a doc_id; rows without one are left out. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = texts.mapInArrow(_sizes(n), "doc_id long, n_shingles long, mark long").checkpoint()
    first = sizes.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first")).checkpoint()

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE + 1)
    sets = (
        texts.select("text").mapInArrow(_deal(n, tasks, _common(texts, n)), _DEALT).repartition(tasks, "part")
        .mapInArrow(_count(tasks), _DEALT).repartition(tasks, "part")
        .mapInArrow(_shared(percent), "id long, size long, tokens array<long>").checkpoint()
    )
    roots = linked_sets(sets, percent).join(first, F.col("node") == F.col("mark"))
    lowest = roots.groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("lowest"))
    moved = roots.join(lowest, F.col("root") == F.col("_root")).select(F.col("node"), "lowest")
    ids = first.join(moved, F.col("mark") == F.col("node"), "left").select(F.col("mark").alias("_mark"), F.coalesce("lowest", "first").alias("component"))
    return sizes.join(ids, F.col("mark") == F.col("_mark"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
