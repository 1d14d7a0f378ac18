"""Deduplication, mixing, encoding, language and vector search against plain Python on odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import drop_near_duplicates, mix_by_source
from dosewise.llm import repeated_passages, sentencepiece_codec
from dosewise.llm.language_id import fit_language_model, predict_language
from dosewise.llm.minhash_dedup import near_duplicates
from dosewise.llm.nearest_neighbours import nearest
from dosewise.llm.repeated_passages import remove_repeats
from dosewise.llm.sentencepiece_codec import _encoded, _may_follow, decode, default_model, encode, load_vocabulary, merged, segment
from dosewise.llm.source_mix import mix_sources
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, lang string, kept string, id string, ids string, size string"


def invented(seed=7):
    """Made-up texts: copies, near copies, shared passages, loops, and blank, null and long ones."""
    draw = random.Random(seed)
    words = lambda n: [draw.choice("abcdefghijklmnopqrst") + str(draw.randrange(60)) for _ in range(n)]
    passage, base = words(50), words(120)
    texts = [None, "", " \n\t ", "one", "ONE", "a b c", "x " * 90, "x y " * 60, " ".join(words(9000))]
    texts += [" ".join(words(40) + passage + words(30)) for _ in range(5)] + [" ".join(passage[:34]), " ".join(passage[8:43])]
    for edits in (0, 0, 1, 2, 3, 5, 8):
        copy = list(base)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = "new" + str(draw.randrange(999))
        texts.append("  ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "ab"[i % 2] if i % 5 else None, "en", "x", "x", "x", "x") for i, t in enumerate(invented())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicate_groups(docs, shingle):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shingle).collect()}
    assert found == brute.near_duplicate_groups(rows, shingle)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    # Repeated ids, missing ids, and one id on two different texts.
    rows = [(1, one), (1, one), (None, one), (None, one + " more"), (2, one), (2, two), (3, ""), (3, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text or "")[:2] for r in kept) == ["", "", "a0", "b0"]


@pytest.mark.parametrize("frequent", [repeated_passages.FREQUENT, 2])
def test_repeated_passages(docs, frequent, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rows = {r.doc_id: r.text for r in docs.collect()}
    want = dict(zip(rows, brute.kept_after_repeats(rows.values(), 35), strict=True))
    for r in remove_repeats(docs, 35).collect():
        assert r.kept_text == " ".join(want[r.doc_id])
        assert r.n_removed == r.n_words - len(want[r.doc_id]) == sum(p.end - p.begin for p in r.passages)


def test_mix_reaches_its_targets(spark, tables):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    rows = mix_sources(documents).collect()
    assert sorted(rows) == sorted(mix_sources(documents).collect())
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        largest = max(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2 + 1
        assert own[0].source_size == sum(r.size for r in own)
    targets = {r.source: r.target for r in rows}
    assert targets == pytest.approx(brute.mix_targets({r.source: r.source_size for r in rows}, (5, 2, 1), 1.5, 2.0))


def test_mix_prefers_long_texts(spark):
    rows = [(i, "word " * (20 if i % 2 else 2000), "a") for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).collect()
    short, long = ([r.copies for r in mixed if r.size == size] for size in (20, 2000))
    # The long texts hold nearly all words, so half of them fill the target; short ones come less often.
    assert np.mean(long) == pytest.approx(0.5, abs=0.03) and 0.2 < np.mean(short) < 0.42


def test_mix_of_odd_rows(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken == 0 for r in rows if r.size == 0)


def test_encoding_round_trip(docs):
    odd = docs.union(docs.limit(3)).union(
        docs.sparkSession.createDataFrame([(i, t, *[None] * 6) for i, t in enumerate(["▁ a▁b", "  é 😀\t\n ", " ", "x" * 20_000])], SCHEMA)
    )
    before = sorted(((r.doc_id, r.text) for r in odd.collect()), key=str)
    after = sorted(((r.doc_id, r.text) for r in decode(encode(odd, "doc_id"), "doc_id").collect()), key=str)
    assert after == before


def _best_sum(text, vocabulary):
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[end - 1] + vocabulary.least] if text[end - 1] not in vocabulary.pieces else []
        for start in range(max(0, end - vocabulary.longest), end):
            if text[start:end] in vocabulary.pieces:
                options.append(best[start] + vocabulary.pieces.get(text[start:end])[1])
        best.append(max(options))
    return best[-1]


def test_ids_are_those_of_the_model(spark, tables):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    model = SentencePieceProcessor(model_file=default_model())
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in encode(documents, "doc_id").collect():
        assert r.ids == model.encode(texts[r.doc_id])


def test_ids_of_random_texts_are_those_of_the_model():
    vocabulary, model = load_vocabulary(default_model()), SentencePieceProcessor(model_file=default_model())
    draw = random.Random(8)
    parts = ["a", "aa", "e", "th", "ing", " ", "  ", "é", "漢", "1", "0", "\n", "😀", ".", "-"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(500)] + ["a" * 3000, "ab1" * 1000]
    assert _encoded(pa.array(texts), vocabulary).to_pylist() == [model.encode(t) for t in texts]


def test_pieces_follow_each_other_where_merges_leave_them_apart():
    vocabulary, draw = load_vocabulary(default_model()), random.Random(4)
    pieces = [p for p in vocabulary.pieces.keys() if len(p) < 4 or not p.strip()]
    found = []
    for before, piece in ((draw.choice(pieces), draw.choice(pieces)) for _ in range(5000)):
        ids = [vocabulary.pieces.get(p)[2] for p in (before, piece)]
        found.append(_may_follow(*ids, vocabulary))
        assert found[-1] == (merged(before + piece, vocabulary.pieces) == [before, piece])
    assert 0 < sum(found) < len(found)


def test_short_words_are_searched_together(monkeypatch):
    vocabulary, draw = load_vocabulary(default_model()), random.Random(6)
    # Made-up words, so that nearly none repeats.
    text = " ".join("".join(draw.choices("aeinrst\né", k=draw.randrange(1, 14))) for _ in range(20_000))
    for costly in ("segment", "merged"):
        monkeypatch.setattr(sentencepiece_codec, costly, None)
    assert _encoded(pa.array([text]), vocabulary).to_pylist() == [SentencePieceProcessor(model_file=default_model()).encode(text)]


def test_streamed_segmentation_has_the_best_sum_without_merges():
    vocabulary = load_vocabulary(default_model())._replace(apart=None)
    score = {i: s for _, s, i in vocabulary.pieces.values()}
    draw = random.Random(3)
    for length in (1, 7, 63, 64, 65, 900):
        text = "".join(draw.choice("aeinrst") for _ in range(length))
        ids = list(segment(text, vocabulary))
        assert b"".join(vocabulary.texts[i] for i in ids).decode() == text
        assert sum(score[i] for i in ids) == pytest.approx(_best_sum(text, vocabulary))


def test_language_of_held_out_documents(spark, tables, docs):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = fit_language_model(documents.where(~held_out))
    found = predict_language(documents.where(held_out), model, "lang").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = {r.doc_id: r for r in predict_language(docs, model, "doc_id").collect()}
    assert [odd[i].lang_pred for i in (0, 3, 6)] == ["und"] * 3 and odd[9].lang_pred != "und"
    nothing = predict_language(docs, fit_language_model(docs.limit(0)), "doc_id").collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = {i: [float(np.float32(x)) for x in draw.normal(size=12)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    odd = {400: None, 401: [0.0] * 12, 402: [float("nan")] + [1.0] * 11, 403: [None] + [1.0] * 11, 404: [float("inf")] * 12}
    table = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, score int")
    found = {}
    for r in sorted(nearest(table.where("vec_id % 20 = 0 or vec_id > 399"), table, 20).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [i for i in vectors if i % 20 == 0]
    every = np.array(list(vectors.values()))
    for query, ids in found.items():
        scores = (every * np.array(vectors[query])).sum(1)
        order = np.lexsort((list(vectors), -scores))
        assert ids == [i for i in order if i != query][:20]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_duplicates(none), remove_repeats(none), mix_sources(none), encode(none, "doc_id"), nearest(vectors, vectors)):
        assert result.count() == 0


def test_languages_do_not_depend_on_neighbouring_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["der", "die", "le", "la", "un", "ein", "é"]) for _ in range(draw.randrange(1, 4))) for _ in range(200)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    found = []
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "doc_id long, text string, lang string").coalesce(1)
        found.append(sorted(tuple(r) for r in predict_language(df, fit_language_model(df), "doc_id").collect()))
    assert found[0] == found[1]


def test_two_vocabularies_keep_their_own_ids():
    first = load_vocabulary(default_model())
    second = first._replace(pieces=load_vocabulary(default_model()).pieces, fallback=None, unknown=7, words={})
    text = pa.array(["一\U0001f9ff same"])
    assert _encoded(text, first).to_pylist() != _encoded(text, second).to_pylist()
    assert _encoded(text, first).to_pylist()[0] == list(segment(" 一\U0001f9ff", first)) + list(segment(" same", first))


def test_mixing_by_source_meets_targets_without_ids(spark):
    rows = [(None if i % 3 else i % 5, f"word{i} " * (1 + i % 4), "ab"[i % 10 == 0]) for i in range(1000)] + [(1, None, "a"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    words = lambda df: {r[0]: r[1] for r in df.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect()}
    # Weights 5 and 2 would give the second source more than twice its size, so the first takes the rest.
    total = sum(len((t or "").split()) for _, t, _ in rows)
    small = sum(len(t.split()) for _, t, s in rows if t and s == "b")
    found = words(mixed)
    assert abs(found["b"] - 2 * small) <= 4 and abs(found["a"] - (1.5 * total - 2 * small)) <= 4
