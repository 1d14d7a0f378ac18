"""Mine hard negatives: other-label vectors that score somewhat below an anchor's positives.

Each positive of an anchor opens a window of scores in which its negatives
lie. The windows overlap, so they are not searched one by one. Their upper
limits cut the scores of an anchor into disjoint slots, and only the best few
negatives of every slot are kept, first in each tile of a block join and then
over all tiles. A window's best negatives are among those of its own slot and
the lower ones, so merging the slots from the bottom up answers every window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import checkpoint_dir

#: Anchors and candidates in one tile, and anchors that are multiplied at a time.
ANCHOR_BLOCK, CANDIDATE_BLOCK, ROWS = 8_192, 8_192, 256
#: Scores end here on both sides.
MOST = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``floor(scale * x)`` of each component, one row an id, without unusable rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    # Doubles from 2**52 on are whole already, and may not fit a long.
    floor = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda x: floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector").checkpoint()
    )


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those beyond 64 bits end at the largest number."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1])
    if bound < 2.0**53:
        return (left @ right.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(left) @ exact(right).T, -MOST, MOST).astype(np.int64)


def _best(scores: np.ndarray, among: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` largest ``scores`` ``among`` each row's marked ones, ties to smaller ids."""
    if scores.shape[1] > k:
        among &= scores >= np.partition(np.where(among, scores, -MOST), -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(among)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _tiles(anchors: DataFrame, vectors: DataFrame, choose, found: str) -> DataFrame:
    """Run ``choose`` on every block of anchors with every block of vectors of equal length."""
    of = lambda df, block: max(1, math.ceil(df.count() / block))
    across, down = of(anchors, ANCHOR_BLOCK), of(vectors, CANDIDATE_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "a", "v"]
    left = anchors.select("*", F.size("vector").alias("length"), deal(across).alias("a"), every(down).alias("v"))
    right = vectors.select("*", F.size("vector").alias("length"), deal(down).alias("v"), every(across).alias("a"))
    schema = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in found.split(", ")])

    def tile(these: pa.Table, those: pa.Table) -> pa.Table:
        parts = [schema.empty_table()]
        if these.num_rows and those.num_rows:
            ids, labels = those["vec_id"].to_numpy(), those["label"].to_numpy()
            table = _matrix(those["vector"], len(ids))
            for at in range(0, these.num_rows, ROWS):
                some = these.slice(at, ROWS)
                scores = products(_matrix(some["vector"], some.num_rows), table)
                own = some["vec_id"].to_numpy()
                same = some["label"].to_numpy()[:, None] == labels
                for columns in choose(some, own, scores, same, ids):
                    parts.append(pa.table(columns, schema=schema))
        return pa.concat_tables(parts)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, found)


def _top(df: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """The best ``negatives`` other-label rows for each of an anchor's best ``positives`` same-label rows.

    Both tables have vec_id, label and embedding; other columns are ignored.
    A score is the inner product after each component x became
    ``floor(scale * x)``. A negative's score lies between ``least`` % and
    ``most`` % of the positive's. Higher scores come first, ties by smaller
    vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows with a null id or label, a null
    vector or a null or non-finite component take no part; of rows that share
    an id the one with the smallest label and vector stays; only vectors of
    equal length are compared.
    """
    checkpoint_dir(vectors.sparkSession)
    asked, given = whole_vectors(anchors, scale), whole_vectors(vectors, scale)

    def friends(some, own, scores, same, ids):
        rows, columns = _best(scores, same & (own[:, None] != ids), ids, positives)
        yield [own[rows], ids[columns], scores[rows, columns]]

    chosen = _top(_tiles(asked, given, friends, "anchor_id long, vec_id long, score long"), positives, "anchor_id").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives")
    )
    # Numbers past 64 bits could arise from products with a percentage.
    part = lambda p, percent: p["positive_score"].cast("decimal(20,0)") * percent / 100
    limits = chosen.select(
        "anchor_id", "positives",
        F.transform("positives", lambda p: F.ceil(part(p, least)).cast("long")).alias("lows"),
        F.transform("positives", lambda p: F.floor(part(p, most)).cast("long")).alias("highs"),
    ).checkpoint()

    def rivals(some, own, scores, same, ids):
        lows, highs = some["lows"].to_pylist(), some["highs"].to_pylist()
        at = lambda values, slot, other: np.array([v[slot] if slot < len(v) else other for v in values], np.int64)[:, None]
        for slot in range(max(map(len, lows))):
            # A slot reaches from its window's upper limit down to the next one's; no earlier window goes below ``low``.
            low, high, below = at(lows, slot, MOST), at(highs, slot, -MOST), at(highs, slot + 1, -MOST - 1)
            rows, columns = _best(scores, ~same & (scores <= high) & (scores >= low) & (scores > below), ids, negatives)
            yield [own[rows], np.full(len(rows), slot, np.int32), ids[columns], scores[rows, columns]]

    ready = asked.join(limits.select(F.col("anchor_id").alias("vec_id"), "lows", "highs"), "vec_id")
    slots = (
        _top(_tiles(ready, given, rivals, "anchor_id long, slot int, vec_id long, score long"), negatives, "anchor_id", "slot")
        .groupBy("anchor_id").agg(F.collect_list(F.struct((-F.col("score")).alias("down"), F.col("vec_id").alias("id"), "slot")).alias("found"))
    )
    windows = limits.join(slots, "anchor_id").select(
        "anchor_id", "found", F.explode(F.arrays_zip("positives", "lows")).alias("window")
    )
    inside = F.filter("found", lambda n: n["slot"] >= F.col("window.positives.rank") - 1)
    ranked = windows.select(
        "anchor_id", "window.positives.*", F.col("window.lows").alias("low"), F.slice(F.sort_array(inside), 1, negatives).alias("found")
    )
    return ranked.select(
        "anchor_id", "positive_id", "positive_score", "low", F.posexplode("found").alias("place", "negative")
    ).where(-F.col("negative.down") >= F.col("low")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.down")).alias("negative_score"),
    )
