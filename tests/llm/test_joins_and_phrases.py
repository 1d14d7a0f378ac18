"""N-gram joins, collocations and hard negatives against plain Python, on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

from dosewise.llm import collocations as phrases
from dosewise.llm import hard_negatives as mining
from dosewise.llm import ngram_join
from tests.llm import brute

DOCS = "doc_id long, text string, lang string, a long, part int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _edited(rng, words, changes):
    copy = list(words)
    for _ in range(changes):
        copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
    return " ".join(copy)


@pytest.fixture(scope="module")
def documents():
    """Copies of one text that share a template but differ more or less, common passages, and odd rows."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    template, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts = [_edited(rng, template, rng.choice([0, 1, 2, 3, 4, 6])) for _ in range(150)]
    texts += [" ".join([*(word() for _ in range(rng.randrange(1, 90))), *passage]) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One Two", "a a a a a a a a", "A a a a a a", "é" * 5000, "x " * 4000]
    return [(i * 7 % 1000, t, None, 1, 2) for i, t in enumerate(texts)]


def test_linked_documents_are_those_of_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP", 8)
    expected = brute.near_duplicate_groups([r[:2] for r in documents], 5)
    got = _rows(ngram_join.linked_documents(spark.createDataFrame(documents, DOCS)))
    assert got == sorted((i, *v) for i, v in expected.items())


def test_tokens_of_very_many_documents_do_not_change_links(spark, documents, monkeypatch):
    df = spark.createDataFrame(documents, DOCS)
    plain = _rows(ngram_join.linked_documents(df))
    monkeypatch.setattr(ngram_join, "CROWDED", 16)
    monkeypatch.setattr(ngram_join, "SAMPLED", 1)
    assert len(ngram_join._common(df, 5)) > 10
    assert _rows(ngram_join.linked_documents(df)) == plain


def test_rows_without_partner_or_id(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert _rows(ngram_join.linked_documents(df)) == [(3, 0, 3), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
    assert _rows(ngram_join.linked_documents(df.where("false"))) == []


def test_collocations_are_those_of_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    marks = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!\r\n"]
    text = lambda: "".join(rng.choice("New new york city the of a é ß".split()) + rng.choice(marks) for _ in range(300))
    rows = [(i, text(), rng.choice(["de", "en", None, "und"]), 1, 2) for i in range(60)]
    rows += [(1, None, "fr", 1, 2), (2, "", "fr", 1, 2), (3, "only once", "es", 1, 2), (4, "b " * 3000, "de", 1, 2)]
    expected = brute.collocations([(r[1], r[2]) for r in rows], 30, 25)
    df = spark.createDataFrame(rows, DOCS).repartition(5)
    assert _rows(phrases.collocations(df, most=25)) == expected
    # Small shards of few different words, as with very many texts.
    monkeypatch.setattr(phrases, "SHARD", 500)
    assert _rows(phrases.collocations(df, most=25)) == expected
    # Common pairs, whose paths several ranges share.
    monkeypatch.setattr(phrases, "CROWDED", 200)
    monkeypatch.setattr(phrases, "SAMPLED", 1)
    assert len(phrases.common_words(df).pairs) > 10
    assert _rows(phrases.collocations(df, most=25)) == expected
    monkeypatch.setattr(phrases, "FIXED", 3)
    assert _rows(phrases.collocations(df, most=25)) == expected
    assert _rows(phrases.collocations(df.where("false"))) == []


def test_a_text_with_more_words_than_a_shard_has_symbols(spark):
    rare = " ".join(f"n{i}" for i in range(70_000))
    rows = [(1, f"{rare} big apple " + "big apple " * 40 + rare, "en", 1, 2)]
    assert _rows(phrases.collocations(spark.createDataFrame(rows, DOCS))) == brute.collocations([(r[1], r[2]) for r in rows], 30, 2000)


def test_hard_negatives_are_those_of_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)]) for i in range(300)]
    nan, inf = float("nan"), float("inf")
    rows += [(300, None, [1.0] * 4), (310, 1, None), (320, 1, [1.0, None, 1.0, 1.0]), (330, 1, [nan] * 4), (340, 1, [inf] * 4),
             (350, 1, [0.0] * 4), (360, 1, []), (370, 2, [1.0, 2.0]), (380, 2, [3.0, 1.0]), (390, 0, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    monkeypatch.setattr(mining, "CANDIDATE_BLOCK", 50)
    anchors = [i for i, _, _ in rows if i % 10 == 0]
    assert _rows(mining.hard_negatives(df.where("vec_id % 10 = 0"), df)) == brute.hard_negatives(rows, anchors)
    assert _rows(mining.hard_negatives(df, df.where("false"))) == []


def test_very_large_components_and_repeated_ids(spark):
    rows = [(1, 0, [1e300]), (2, 0, [1e300]), (3, 1, [1e-2]), (3, 1, [1e-2]), (4, 1, [1e4])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert _rows(mining.hard_negatives(df, df)) == []
