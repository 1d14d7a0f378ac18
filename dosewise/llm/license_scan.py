"""Find licence notices: exact phrases, and stretches of text that contain a notice almost completely.

Near-complete notices are found by an exact set-similarity join of overlapping
word windows with notice templates. Windows run across line ends and are
little longer than the template, so wrapped notices are found and words
scattered over a long text are not. Tokens are ordered by how many documents
hold them, rarest first. A window that shares enough tokens with a template
must share one of the template's few rarest (prefix filter), so only windows
around those words are made. Where the words around one hold enough template
tokens at all (length filter), its windows are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.columns import ascii_lower, bind

#: Separators between words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Common short notices by label.
TEMPLATES = {
    "mit": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "apache-2": ["licensed under the apache license version 2 0", "you may not use this file except in compliance with the license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial license"],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "gpl-3": ["this work is licensed under the gnu general public license version 3"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters; case is left as it is."""
    return F.filter(F.split(text, GAP), lambda w: w != "")


def phrase_places(tokens: Column, phrases: dict[str, str]) -> Column:
    """``struct(at, label)`` for every place where a phrase's words follow one another."""

    def places(w: Column, phrase: str, label: str) -> Column:
        parts = phrase.split()
        follows = lambda i: F.array_join(F.slice(w, i + 1, len(parts)), " ") == " ".join(parts)
        firsts = F.filter(F.transform(w, lambda x, i: F.when(x == parts[0], i)), lambda i: i.isNotNull())
        return F.transform(F.filter(firsts, follows), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    return bind(
        F.transform(tokens, ascii_lower), lambda w: F.concat(*[places(w, p, label) for p, label in phrases.items()])
    )


def _pattern(phrases: list[str]) -> str:
    return "(?i)" + "|".join(GAP.join(p.split()) for p in phrases)


def order_tokens(docs: DataFrame, tokens: list[str]) -> dict[str, int]:
    """Rank of each template token by the number of documents that hold it, rarest first."""
    text = F.coalesce(F.col("text"), F.lit(""))
    held = F.array_intersect(F.transform(words(text), F.lower), F.array(*map(F.lit, tokens)))
    counts = docs.select(F.explode(held).alias("token")).groupBy("token").count().collect()
    seen = {r["token"]: r["count"] for r in counts}
    return {t: i for i, t in enumerate(sorted(tokens, key=lambda t: (seen.get(t, 0), t)))}


def similar_notices(docs: DataFrame, templates: dict[str, list[str]], threshold: float) -> DataFrame:
    """Places in ``docs`` (doc_id, text) where a word window holds at least ``threshold`` of a template's tokens.

    A window has as many words as the template, and room for added ones: the
    template's length over ``threshold``. Returns doc_id, text_hash, label and
    score (the highest share of the template's tokens in a window), one row
    for each template and each of its rare words there.
    """
    spark = SparkSession.active()
    notices = [(label, t.split()) for label, listed in templates.items() for t in listed]
    rank = order_tokens(docs, sorted({t for _, notice in notices for t in notice}))
    prefixes = []
    for label, notice in notices:
        tokens = sorted(set(notice), key=rank.get)
        need = math.ceil(threshold * len(tokens) - 1e-9)
        window = math.ceil(len(notice) / threshold - 1e-9)
        prefixes += [(first, label, tokens, need, window) for first in tokens[: len(tokens) - need + 1]]
    table = spark.createDataFrame(prefixes, "first string, label string, template array<string>, need int, window int")

    rare = sorted({p[0] for p in prefixes})
    reach = max(p[4] for p in prefixes) - 1
    word = rf"(?i)(?:^|{GAP[:-1]})(?:{'|'.join(rare)})(?:$|{GAP[:-1]})"

    def surroundings(w: Column) -> Column:
        """Each rare word with the words up to ``reach`` before and after it."""
        found = F.filter(F.transform(w, lambda x, i: F.when(ascii_lower(x).isin(rare), i)), lambda i: i.isNotNull())
        return F.transform(found, lambda i: F.struct(
            ascii_lower(F.get(w, i)).alias("first"),
            F.least(i, F.lit(reach)).alias("at"),
            F.transform(F.slice(w, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + 1 + reach), ascii_lower).alias("near"),
        ))

    starts = docs.where(F.col("text").rlike(word)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(bind(words(F.col("text")), surroundings))
    )
    begin = F.greatest(F.col("at") - F.col("window") + 1, F.lit(0))
    around = F.slice("near", begin + 1, F.col("at") - begin + F.col("window"))
    shared = lambda tokens: F.size(F.array_intersect(tokens, F.col("template")))
    most = lambda near: F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(near) - F.col("window") + 1, F.lit(1))),
        lambda i: shared(F.slice(near, i, F.col("window"))),
    ))
    # The templates are a parameter of the scan, not data that grows.
    joined = starts.join(F.broadcast(table), "first")
    overlap = bind(around, lambda near: F.when(shared(near) >= F.col("need"), most(near)).otherwise(0))
    return (
        joined.withColumn("overlap", overlap).where(F.col("overlap") >= F.col("need"))
        .select("doc_id", "text_hash", "label", (F.col("overlap") / F.size("template")).alias("score"))
    )


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, n_words, places (``struct(at, label)`` for every place of
    a phrase, words counted from 0), labels (distinct and sorted, from phrases
    and similar notices) and score: 1 where a phrase stands, else the highest
    share of a notice found in one word window, 0 without any. Null and empty texts
    have no words and no labels. Repeated rows stay repeated.
    """
    phrases = PHRASES if phrases is None else phrases
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<at:int,label:string>>")
    base = docs.select(
        "doc_id",
        F.xxhash64("text").alias("_hash"),
        bind(
            words(text),
            lambda w: F.struct(
                F.size(w).alias("n"),
                F.when(text.rlike(_pattern(list(phrases))), phrase_places(w, phrases)).otherwise(none).alias("places"),
            ),
        ).alias("_found"),
    )
    near = (
        similar_notices(docs.select("doc_id", "text"), templates or TEMPLATES, threshold)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.collect_set("label").alias("_near"), F.max("score").alias("_score"))
    )
    both = base.join(near, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
    named = F.transform("_found.places", lambda p: p["label"])
    return both.select(
        "doc_id",
        F.col("_found.n").alias("n_words"),
        F.col("_found.places").alias("places"),
        F.sort_array(F.array_union(named, F.coalesce("_near", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("_found.places") > 0, 1.0).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
