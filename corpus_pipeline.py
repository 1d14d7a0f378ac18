"""Turn raw documents into encoded training data, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that go
on to the next one; the last returns token ids. Between stages the documents
are stored as Parquet, so a stage that fails can be run again from its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm.minhash_dedup import near_duplicates
from dosewise.llm.quality_rules import judge_quality
from dosewise.llm.secret_scan import redact
from dosewise.llm.sentencepiece_codec import encode
from dosewise.llm.source_mix import mix_sources
from dosewise.session import output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or that the rules learned from the labels reject.

    Short documents stay: by the labels they are no worse than long ones.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge_quality(whole, labels, "document", min_words=1).where("kept").select("document.*")


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a key of its own for each row, since ids can repeat or be missing.

    The rows are stored, as a key made while reading could change from one pass to the next.
    """
    stored = output_dir(spark, f"corpus_pipeline/{uuid.uuid4().hex}/keyed")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    return spark.read.parquet(stored)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies, whatever the ids; texts without words stay."""
    keyed = _keyed(spark, docs)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_copy"))
    return keyed.join(copies, F.col("_row") == F.col("_copy"), "left_anti").drop("_row")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    cleaned = docs.withColumn("text", redact(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target sizes, whatever the ids.

    Texts without words add nothing to a source and are left out.
    """
    keyed = _keyed(spark, docs)
    copies = mix_sources(keyed, "_row").where("copies > 0").select(F.col("_row").alias("_taken"), "copies")
    mixed = keyed.join(copies, F.col("_row") == F.col("_taken"))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies["copies"]))).select(*[keyed[c] for c in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return encode(docs, "doc_id", "source", "lang")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_by_source),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each run writes to a folder of its own."""
    target = output_dir(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
