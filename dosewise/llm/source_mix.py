"""Mix sources to target weights with fixed-size samples of unequal probability.

A source's target over its size says how often its documents are wanted. The
whole part of that number is taken for certain. The fraction is the mean
inclusion probability of a Pareto order sample, in which long documents, with
more context to learn from, are likelier than short ones. Documents are ranked
by random odds over inclusion odds, and the first ones are taken until the
source's target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import words
from dosewise.operators.ranking import number_rows
from dosewise.session import checkpoint_dir

#: Steps into which the ranking of a source is divided to find where its target is filled.
STEPS = 1 << 16
#: Words at which a document counts as half long.
HALF_LONG = 200


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target of each source: its weight's part of ``share`` times all sizes, at most ``most`` times its size.

    ``sizes`` has source and source_size, one row a source. Sources take the
    weights in turn by name, null last. What a source cannot take is shared
    out by weight among the rest until no target is above its limit.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1
    weighed = ranked.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("_weight"),
        (F.col("source_size") * float(most)).alias("_limit"),
    ).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full_before = 0.0, -1
    while True:
        full = F.col("_limit") <= F.col("_weight") * F.lit(level)
        row = weighed.agg(
            F.coalesce(F.sum(F.when(full, F.col("_limit"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(full, 1)).alias("full"),
        ).first()
        if not row["weight"] or row["full"] == full_before:
            break
        level, full_before = max(level, (share * total - row["given"]) / row["weight"]), row["full"]
    return weighed.select("source", "source_size", F.least("_limit", F.col("_weight") * F.lit(level)).alias("target"))


def _random(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(1 << 53)


def mix_sources(
    docs: DataFrame, *keep: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often to take each row of ``docs`` (doc_id, text, source); of its other columns those in ``keep`` stay.

    Returns ``keep``, doc_id, source, size (words of the text), source_size, target
    (both of its source, in words), copies (0 .. ceil(most)) and taken
    (copies times size). Null is a source of its own. Null and empty texts
    have size 0 and are never taken. Within a source, long documents are up to
    three times as likely as short ones to get one copy more. Rows with the same
    doc_id and text are drawn alike, but for the last one that a target has room
    for. The same ``seed`` gives the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.struct(*keep).alias("_kept"), "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("_text"))
    sized = sized.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # Between 0 and 1, the longer the higher; its mean counts each document as often as it has words.
    long = F.col("size") / (F.col("size") + HALF_LONG)
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.sum(F.col("size") * long) / F.nullif(F.sum("size"), F.lit(0))).alias("_usual")
    ).checkpoint()
    targets = (
        source_targets(totals.select("source", "source_size"), list(weights), share, most).alias("t")
        .join(totals.alias("u"), F.col("t.source").eqNullSafe(F.col("u.source")))
        .select(F.col("t.source").alias("_source"), "t.source_size", "t.target", "u._usual").checkpoint()
    )

    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(wanted + 1e-12)
    fraction = F.greatest(wanted - whole, F.lit(0.0))
    chance = _random(F.lit(seed), "doc_id", "_text")
    # Probabilities lie around the fraction so that the expected words stay those of the target.
    mean = F.col("_fraction")
    inclusion = mean + F.least(mean, 1 - mean) / 2 * (long - F.col("_usual"))
    odds = (chance / (1 - chance)) / (inclusion / (1 - inclusion))
    # The odds against the usual ones, as a number between 0 and 1 that is spread almost evenly.
    against_usual = F.col("_odds") * mean / (1 - mean)
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumns({"_whole": whole.cast("int"), "_fraction": fraction})
        .withColumn("_odds", F.when((F.col("_fraction") > 1e-9) & (F.col("size") > 0), odds))
        .withColumn("_step", F.floor(against_usual / (1 + against_usual) * STEPS).cast("int"))
        .withColumn("_room", F.col("target") - F.col("_whole") * F.col("source_size"))
    )

    # Where each source's target is filled: first the step, from sums over steps, then the row in it.
    filled = _running(
        ranked.where(F.col("_step").isNotNull()).groupBy("_source", "_step", "_room").agg(F.sum("size").alias("_words")),
        ["_step"],
    )
    last = filled.where((F.col("_before") < F.col("_room")) & (F.col("_before") + F.col("_words") >= F.col("_room"))).select(
        F.col("_source").alias("_s"), F.col("_step").alias("_last"), F.col("_before").alias("_start")
    ).checkpoint()
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("_s")), "left")
    edge = _running(
        placed.where(F.col("_step") == F.col("_last")).select("_source", "_row", "_odds", "_room", "_start", F.col("size").alias("_words")),
        ["_odds", "_row"],
    )
    # The row that crosses the target is taken if that brings the sum closer to it.
    reached = F.col("_start") + F.col("_before") + F.col("_words") / 2
    chosen = edge.where(reached <= F.col("_room")).select(F.col("_row").alias("_edge"))
    extra = F.when(F.col("_step") < F.coalesce("_last", F.lit(STEPS)), 1).when(F.col("_edge").isNotNull(), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("_whole") + extra).otherwise(0).cast("int")
    return (
        placed.join(chosen, F.col("_row") == F.col("_edge"), "left")
        .withColumn("copies", copies)
        .select("_kept.*", "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _running(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_before``: the words of the source's rows that come first."""
    from pyspark.sql import Window

    before = Window.partitionBy("_source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
