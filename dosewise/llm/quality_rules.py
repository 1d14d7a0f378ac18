"""Judge text quality by fixed limits and a decision list learned from labelled documents.

The list is learned by sequential covering: a rule grows by the threshold
that best separates low-quality documents from the rest, is pruned on held-out
documents, and the next rule learns from what the accepted ones leave over.
The rules become one conditional Spark expression, so judging is a plain
projection over all documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import SPACES, bind, words

#: Labelled documents the rules are learned from at most.
TRAINING_ROWS = 20_000
#: Cut points tried for each measure; limits on the list.
CUTS, MAX_RULES, MAX_TERMS = 15, 8, 3
#: Share of low-quality documents among those a rule rejects on held-out rows, and their least number.
LEAST_PRECISION, LEAST_HELD_OUT = 0.97, 3

SYMBOLS = r"[#*$%&|<>]+"
MEASURES = ["word_length", "symbol_share", "capital_share", "mark_share", "digit_share", "repeat_share", "line_repeat_share"]


class Term(NamedTuple):
    """``measure`` above (or not above) ``cut``."""

    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.cut if self.above else value <= self.cut


def repeated_window_words(tokens: Column, size: int = 3) -> Column:
    """Words covered by windows of ``size`` words that occur twice or more in ``tokens``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(
            placed,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(size), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
        )

    counted = bind(
        windows(tokens), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    )
    return F.when(F.size(tokens) >= size, counted).otherwise(0)


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns of ``docs`` with the counts and shares the rules use.

    A null text counts as empty. Shares are of the characters in words, or of
    the words; they are 0 for a text without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dropped = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(*keep, "text").select(
        *keep,
        bind(
            words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeated"))
        ).alias("_words"),
        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        dropped(SYMBOLS).alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        dropped("[A-Z]+").alias("_capitals"),
        dropped("[!?]+").alias("_marks"),
        dropped("[0-9]+").alias("_digits"),
        F.size(lines).alias("_lines"),
    )
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    counts = counts.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")})
    return counts.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_capitals", "word_chars").alias("capital_share"),
        share("_marks", "word_chars").alias("mark_share"),
        share("_digits", "word_chars").alias("digit_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "_lines").alias("line_repeat_share"),
    )


def _table(rows: list[tuple], measures: int) -> list[list[list[int]]]:
    """Good and bad documents by measure and bin."""
    table = [[[0, 0] for _ in range(CUTS + 1)] for _ in range(measures)]
    for bins, bad, n in rows:
        for m, b in enumerate(bins):
            table[m][b][bad] += n
    return table


def _totals(rows: list[tuple]) -> tuple[int, int]:
    bad = sum(n for _, is_bad, n in rows if is_bad)
    return bad, sum(n for *_, n in rows) - bad


def _met(rows: list[tuple], terms: list[tuple[int, bool, int]]) -> list[tuple]:
    return [r for r in rows if all((r[0][m] > cut) == above for m, above, cut in terms)]


def _grow(rows: list[tuple], measures: int) -> list[tuple[int, bool, int]]:
    """Add the term with the highest information gain until no good document is left."""
    terms: list[tuple[int, bool, int]] = []
    while len(terms) < MAX_TERMS:
        bad, good = _totals(rows)
        if not bad or not good:
            break
        before, best = math.log2(bad / (bad + good)), (1e-9, None)
        for m, bins in enumerate(_table(rows, measures)):
            below = [0, 0]
            for cut in range(CUTS):
                below = [below[0] + bins[cut][0], below[1] + bins[cut][1]]
                for above, (g, b) in ((False, below), (True, [good - below[0], bad - below[1]])):
                    if b and (gain := b * (math.log2(b / (b + g)) - before)) > best[0]:
                        best = (gain, (m, above, cut))
        if best[1] is None:
            break
        terms.append(best[1])
        rows = _met(rows, terms[-1:])
    return terms


def learn_decision_list(docs: DataFrame, labels: DataFrame) -> list[list[Term]]:
    """Rules that reject documents, learned from ``labels`` (doc_id, quality 0 or 1).

    Uses at most ``TRAINING_ROWS`` labelled documents, chosen by hash so that
    reruns agree; only counts of documents by binned measures reach the
    caller's process. Returns no rules when there is nothing to separate.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    # The sample's size is bounded, so it may be broadcast whatever the number of documents.
    measured = measure(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "doc_id", "_quality").cache()
    try:
        at = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
        found = measured.agg(*[F.percentile_approx(m, at, 10_000).alias(m) for m in MEASURES]).first()
        if found is None or found[0] is None:
            return []
        cuts = {m: list(found[m]) for m in MEASURES}
        binned = measured.select(
            F.array(*[sum(((F.col(m) > c).cast("int") for c in cuts[m]), F.lit(0)) for m in MEASURES]).alias("bins"),
            (F.lit(1) - F.col("_quality")).cast("int").alias("bad"),
            (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(3)) == 0).alias("held_out"),
        )
        rows = [tuple(r) for r in binned.groupBy("bins", "bad", "held_out").count().collect()]
    finally:
        measured.unpersist()
    grow = sorted((tuple(b), bad, n) for b, bad, out, n in rows if not out)
    prune = sorted((tuple(b), bad, n) for b, bad, out, n in rows if out)
    rules: list[list[Term]] = []
    while len(rules) < MAX_RULES and (terms := _grow(grow, len(MEASURES))):
        def worth(k: int) -> tuple[float, int, int]:
            bad, good = _totals(_met(prune, terms[:k]))
            return (bad + 1) / (bad + good + 2), bad, -k
        terms = terms[: max(range(1, len(terms) + 1), key=worth)]
        bad, good = _totals(_met(prune, terms))
        if bad < LEAST_HELD_OUT or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append([Term(MEASURES[m], above, float(cuts[MEASURES[m]][cut])) for m, above, cut in terms])
        hit = {id(r) for r in _met(grow, terms)}
        grow = [r for r in grow if id(r) not in hit]
        hit = {id(r) for r in _met(prune, terms)}
        prune = [r for r in prune if id(r) not in hit]
    return rules


def rejecting_rule(rules: list[list[Term]]) -> Column:
    """Number (from 1) of the first rule whose terms all hold; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    chosen = None
    for number, terms in enumerate(rules, 1):
        holds = terms[0].column()
        for term in terms[1:]:
            holds = holds & term.column()
        chosen = F.when(holds, number) if chosen is None else chosen.when(holds, number)
    return chosen


def judge_quality(
    docs: DataFrame, labels: DataFrame, *keep: str, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, ``keep`` columns, the measures of :func:`measure`, base_failed (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` % of them in
    repeated three-word windows), rule (the learned rule that rejects the
    document, else null) and kept. Null and empty texts have no words and
    fail the word limit. Repeated rows stay repeated. Without labels only the
    fixed limits judge.
    """
    rules = learn_decision_list(docs, labels)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words").cast("long") > max_repeat_percent * F.col("n_words").cast("long")
    )
    judged = measure(docs, "doc_id", *keep).withColumns({"base_failed": failed, "rule": rejecting_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
