"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.collocations import collocations
from dosewise.llm.columns import span_text
from dosewise.llm.language_id import fit_language_model, predict_language
from dosewise.llm.license_scan import scan_licenses
from dosewise.llm.minhash_dedup import near_duplicates
from dosewise.llm.nearest_neighbours import nearest
from dosewise.llm.ngram_join import linked_documents
from dosewise.llm.quality_rules import judge_quality
from dosewise.llm.repeated_passages import remove_repeats
from dosewise.llm.secret_scan import scan_secrets
from dosewise.llm.sentencepiece_codec import decode, encode
from dosewise.llm.source_mix import mix_sources
from dosewise.llm.url_filter import Rule, filter_urls

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _longs(*names: str) -> list[Column]:
    return [F.col(n).cast("long").alias(n) for n in names]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every web page by its address."""
    return filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, and where their phrases stand."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    starts = F.transform("places", lambda p: p["at"])
    return found.select(
        "doc_id",
        *_longs("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", *_longs("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "base_failed", "kept", "rule"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    found = scan_secrets(_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document contributes to a mix of all sources by weight."""
    return mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fixed quarter of the documents is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return predict_language(docs, model, "doc_id", "held_out")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(docs.withColumn("original", F.col("text")), "doc_id", "original"), "doc_id", "original", "ids")
    return decoded.select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", F.col("text").eqNullSafe(F.col("original")).alias("round_trip")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, by sets of four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 and more words that stand elsewhere too."""
    cleaned = remove_repeats(_table(spark, tables_dir, "documents"), 35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def linked_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, joined by similar sets of five-word n-grams."""
    return linked_documents(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    found = collocations(_table(spark, tables_dir, "documents"))
    return found.select("lang", *_longs("rank"), "phrase", *_longs("a", "l", "r", "n", "score"))
