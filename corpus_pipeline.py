"""From raw documents to packed training sequences.

Poor and toxic documents go, one document of each group of near duplicates
stays, secrets are blanked, and what is left is packed. Every stage is stored
and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.llm import jobs, packing, quality, secrets, simhash, toxicity
from chairtime.session import work_path


def _labels(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    return jobs.read(spark, sf_dir, "labels").select("doc_id", F.col(kind).alias("label"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least the quality border."""
    ranking = quality.train(docs, _labels(spark, sf_dir, "quality"), "doc_id", "text")
    return docs.where(quality.score("text", ranking) >= quality.BORDER)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = toxicity.train(docs, _labels(spark, sf_dir, "toxic"), "doc_id", "text")
    return docs.where(toxicity.score("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows that agree in id and text are one document.

    Rows that share an id but not their text are documents of their own, and so
    are rows without an id; those stay only if none of their group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    keyed = docs.withColumn("_key", key)
    kept = simhash.near_duplicates(keyed, "_key", "text").select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their length brought up to date."""
    clean = secrets.redact(docs, secrets.scan(docs, "text", "source"), "text", "source")
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens, one row per piece of a document."""
    return packing.pack(docs, "doc_id", "text", jobs.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
