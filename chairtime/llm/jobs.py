"""Jobs over the tables of one folder, each applying one operator with production settings.

Every function takes (spark, data_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.llm import bpe, chat, clustering, divergence, packing, quality, secrets, sharding, simhash, topk, toxicity, url_filter


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


#: What to read of three top-level domains, whatever the block list says.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = default_tokenizer()
    coded = read(spark, data_dir, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash and the group of near duplicates of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1,024 tokens."""
    placed = packing.pack(read(spark, data_dir, "documents"), "doc_id", "text", default_tokenizer())
    return placed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("row_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard(docs, "doc_id", "text", 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and return digests of what they say."""
    read = chat.read_back(chat.windows(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = F.struct("window", lines.alias("lines"), F.array_join("loss_texts", "").alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(each)).alias("windows"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"),
    )
    loss = F.array_join("windows.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.lines", ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in whole steps of 1/256; components that are no finite number become NULL."""
    step = lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")))
    return read(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", step).alias("steps"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding, by inner product of components in steps of 1/256."""
    rows = _steps(spark, data_dir)
    found = topk.top_k(rows.where("vec_id % 50 = 0"), rows, "vec_id", "steps", 5)
    return found.withColumn("score", F.col("score").cast("long"))


def held_out() -> Column:
    """One document in five, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col(kind).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, data_dir, "documents")
    ranking = quality.train(docs, _labels(spark, data_dir, "quality"), "doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score("text", ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.BORDER).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs, _labels(spark, data_dir, "toxic"), "doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document, with the forest's score."""
    docs = read(spark, data_dir, "documents")
    found = secrets.scan(docs, "text", "source")
    keys = docs.select("doc_id", "source", secrets.row_key("text", "source"))
    return keys.join(found, "row_key").select("doc_id", "source", "finding", "score", "is_secret")


def judged_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The verdict on every page (page_id, url) by ``URL_RULES`` and a list of blocked addresses (url)."""
    return url_filter.judge(pages, "url", listed, "url", URL_RULES).drop("url")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from those of its language and of every other source."""
    return divergence.audit(read(spark, data_dir, "documents"), "lang", "source", "text")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components in one of 40 clusters."""
    whole = _steps(spark, data_dir).where((F.size("steps") == 64) & F.forall("steps", lambda x: x.isNotNull()))
    found = clustering.k_means(whole, "vec_id", "steps", 40, "sha2(concat('2:', vec_id), 256)")
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")
