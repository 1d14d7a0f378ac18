"""Nearest vectors by inner product, from tiles of an 8-bit block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile. In a tile the vectors are rounded to 8-bit numbers, whose products give
every inner product up to a known error. Only pairs that can still be among a
query's nearest are computed again from the original vectors. The nearest of
all tiles are merged with a heap for each query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, queries multiplied at a time, and pairs computed again at a time.
QUERY_BLOCK, CANDIDATE_BLOCK, ROWS, PAIRS = 16_384, 8_192, 256, 100_000


def usable(vector: str):
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unique(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of repeated ids, the smallest vector stays."""
    ids = table["_id"].to_numpy()
    flat = table["_vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if len(ids) > 1 and (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.r_[True, ids[1:] != ids[:-1]]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors.astype(np.float64)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors with their scale, the length of the rounding error and the vector's length."""
    scale = np.abs(vectors).max(1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - small * scale[:, None], axis=1)
    return small, scale, error, np.linalg.norm(vectors, axis=1)


def tile_nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its ``k`` nearest of ``ids`` with scores, nearest first, ties to the smaller id."""
    # Sums of 8-bit products are whole numbers; floats hold them exactly and multiply faster.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    small, scale, error, length = _rounded(vectors)
    table = small.astype(exact).T
    for at in range(0, len(query_ids), ROWS):
        own = slice(at, at + ROWS)
        q_small, q_scale, q_error, q_length = _rounded(queries[own])
        about = (q_small.astype(exact) @ table) * q_scale[:, None] * scale
        # |ab - a'b'| <= |a - a'||b| + |a'||b - b'|, and |a'| <= |a| + |a - a'|.
        slack = np.outer(q_error, length) + np.outer(q_length + q_error, error)
        slack += 1e-9 * np.outer(q_length, length)
        about[query_ids[own][:, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(about - slack, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            least = np.full(len(about), -np.inf)
        rows, columns = np.nonzero((about + slack >= least[:, None]) & (about > -np.inf))
        scores = np.concatenate(
            [np.zeros(0)]
            + [
                (queries[at + rows[i : i + PAIRS]] * vectors[columns[i : i + PAIRS]]).sum(1)
                for i in range(0, len(rows), PAIRS)
            ]
        )
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        bounds = np.searchsorted(rows, np.arange(len(about) + 1))
        for row in range(len(about)):
            best = slice(bounds[row], min(bounds[row] + k, bounds[row + 1]))
            if best.stop > best.start:
                yield int(query_ids[at + row]), ids[columns[best]], scores[best]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both have vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; a
    row never finds its own vec_id. Vectors that are null, all zero, or hold
    a null or non-finite component take no part, nor do rows without vec_id;
    only vectors of equal length are compared. A repeated vec_id counts once.
    """
    prepared = lambda df: df.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("_id"),
        F.col("embedding").cast("array<double>").alias("_vector"),
        F.size("embedding").alias("_length"),
    )
    asked, given = prepared(queries), prepared(vectors)
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    blocks = max(1, math.ceil(given.count() / CANDIDATE_BLOCK))
    deal = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", deal(query_blocks).alias("_q"), every(blocks).alias("_c"))
    right = given.select("*", deal(blocks).alias("_c"), every(query_blocks).alias("_q"))

    def tile(these: pa.Table, those: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])
        if not these.num_rows or not those.num_rows:
            return schema.empty_table()
        found = list(tile_nearest(*_unique(these), *_unique(those), k))
        return pa.table([[f[i] for f in found] for i in range(3)], schema=schema)

    tiles = (
        left.groupBy("_length", "_q", "_c").cogroup(right.groupBy("_length", "_q", "_c"))
        .applyInArrow(tile, "query_id long, ids array<long>, scores array<double>")
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, heap = None, []

        def best() -> dict[str, list]:
            # Scores fall and ids rise from the nearest on.
            ranked = sorted(heap, reverse=True)
            return {
                "query_id": [query] * len(ranked), "rank": list(range(1, len(ranked) + 1)),
                "vec_id": [-i for _, i in ranked], "score": [s for s, _ in ranked],
            }

        schema = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            done: dict[str, list] = {name: [] for name in schema.names}
            for q, ids, scores in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if q != query:
                    for name, values in best().items():
                        done[name] += values
                    query, heap = q, []
                for pair in zip(scores, (-i for i in ids), strict=True):
                    if len(heap) < k:
                        heapq.heappush(heap, pair)
                    elif pair > heap[0]:
                        heapq.heapreplace(heap, pair)
                    else:
                        break
            yield pa.RecordBatch.from_pydict(done, schema=schema)
        yield pa.RecordBatch.from_pydict(best(), schema=schema)

    return (
        tiles.repartition("query_id").sortWithinPartitions("query_id")
        .mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
    )
