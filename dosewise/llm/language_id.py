"""Name the language of texts with multinomial naive Bayes over hashed character n-grams.

Every task counts the n-grams of its own texts by language; the counts are
summed into one matrix of languages by buckets. Its log probabilities go to
every executor, where numpy scores whole batches of texts: each n-gram picks
one column of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.text_arrays import slices

#: Buckets for the n-grams of two and three characters.
BUCKETS = 1 << 15
SIZES = (2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log probability of each bucket by language, and of the languages themselves."""

    languages: list[str]
    buckets: np.ndarray
    prior: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams and the row each belongs to, texts lower-cased and framed by blanks.

    Two blanks part the texts, so no n-gram has characters of two of them.
    """
    joined = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(joined).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    text = "".join(["  " + t for t in joined.to_pylist()]) + "  "
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(texts)), lengths)
    found = []
    for size in SIZES:
        code = np.full(len(rows), size, np.uint32)
        for k in range(size):
            part = chars[k : k + len(rows)]
            code[: len(part)] = (code[: len(part)] ^ part) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        found.append(code & np.uint32(BUCKETS - 1))
    return found, rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for at, part in slices(batch["text"]):
            codes, rows = _grams(part)
            languages = batch["lang"].slice(at, len(part)).dictionary_encode()
            kinds = languages.indices.to_numpy(zero_copy_only=False)
            for k, language in enumerate(languages.dictionary.to_pylist()):
                own = (kinds == k)[rows]
                total = sum(np.bincount(c[own], minlength=BUCKETS) for c in codes)
                counts[language] = counts.get(language, 0) + total
                texts[language] = texts.get(language, 0) + int((kinds == k).sum())
    for language, total in counts.items():
        yield pa.RecordBatch.from_pydict(
            {"lang": [language], "texts": pa.array([texts[language]], pa.int64()), "counts": pa.array([total], pa.list_(pa.int64()))}
        )


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) with both set.

    Each task returns one row of counts a language, so what is summed and
    sent to the driver depends on the languages, not on the texts.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counted = known.mapInArrow(_count, "lang string, texts long, counts array<long>")
    summed = (
        counted.select("lang", "texts", F.posexplode("counts").alias("bucket", "n"))
        .where("n > 0 or bucket = 0")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("bucket") == 0, F.col("texts"))).alias("texts"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts"), F.max("texts").alias("texts"))
        .orderBy("lang").collect()
    )
    counts = np.ones((len(summed), BUCKETS))
    for row, (_, cells, _) in zip(counts, summed, strict=True):
        row[[c.bucket for c in cells]] += [c.n for c in cells]
    texts = np.array([r.texts for r in summed], float)
    buckets = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel([r.lang for r in summed], buckets, np.log(texts / max(texts.sum(), 1)))


def predict_language(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """Most likely language of every row of ``docs`` from its whole text alone.

    Returns ``keep`` columns, lang_pred and score, the language's probability.
    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts when the model knows no language. Ties go to the first language by
    name. Repeated rows stay repeated.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, buckets, prior = held.value
        for batch in batches:
            best, sure = [], []
            for _, part in slices(batch["text"]) if languages else ():
                codes, rows = _grams(part)
                first = np.searchsorted(rows, np.arange(len(part)))
                total = np.empty((len(languages), len(part)))
                for k in range(len(languages)):
                    total[k] = sum(np.add.reduceat(buckets[k][c], first, dtype=np.float64) for c in codes) + prior[k]
                top = total.max(0)
                best.append(total.argmax(0))
                sure.append(1 / np.exp(total - top).sum(0))
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            if languages and len(batch):
                named = pa.array(languages, pa.string()).take(pa.array(np.concatenate(best)))
                shares = pa.array(np.concatenate(sure))
            else:
                named, shares = pa.nulls(len(batch), pa.string()), pa.nulls(len(batch), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in keep]
                + [pc.fill_null(pc.if_else(letters, named, UNKNOWN), UNKNOWN), pc.fill_null(pc.if_else(letters, shares, 0.0), 0.0)],
                names=[*keep, "lang_pred", "score"],
            )

    read = docs.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read.schema if f.name != "text")
    return read.mapInArrow(score, f"{schema}, lang_pred string, score double" if schema else "lang_pred string, score double")
