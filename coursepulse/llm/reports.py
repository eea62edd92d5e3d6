"""Jobs on the text tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds ``documents.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    duplicate_lines,
    exact_search,
    fill_in_middle,
    fingerprints,
    language,
    language_model,
    lexical_search,
    near_duplicates,
    packing,
    pieces,
    pseudonyms,
    repeated_passages,
    sharding,
)
from coursepulse.session import checkpoint_dir

PSEUDONYM_KEY = "spark.coursepulse.pseudonym.key"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def _part(doc_id: str, parts: int):
    """A fixed part of the documents, by checksum of the id; 0 for a missing id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they come out.

    The edited text has its last half replaced by the beginning of the
    next document's text, in descending order of ids.
    """
    docs = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(docs.withColumn("own", fingerprints.fingerprint(F.col("text"))), ["text", "own"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - half), F.col("next_text").substr(F.lit(1), half))
    docs = docs.select("doc_id", size.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    docs = docs.withColumn("other", fingerprints.fingerprint(F.col("edited")))
    own, other, following = F.col("own"), F.col("other"), F.col("next_own")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(other).alias("edited_fingerprint"),
        fingerprints.resemblance(own, other).alias("near_edited"),
        fingerprints.resemblance(own, following).alias("near_next"),
        fingerprints.containment(own, other).alias("kept_in_edited"),
        fingerprints.distinct_shingles(own).alias("distinct_shingles"),
    )


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that repeat anywhere."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, source_dir))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document and which one to keep."""
    return near_duplicates.near_duplicate_groups(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of the tokenized documents in sequences of 4,096 tokens."""
    return packing.pack_documents(documents(spark, source_dir))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines of every document that an earlier line repeats, exactly or nearly."""
    return duplicate_lines.duplicate_lines(documents(spark, source_dir)).drop("row_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest inner products, in steps of 1/256, of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet").where(exact_search.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    found = exact_search.top_inner_products(vectors.select("vec_id", steps.alias("v")), F.col("vec_id") % 50 == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of every document and whether they decode to the same text."""
    return pieces.encode_documents(documents(spark, source_dir), pieces.default_vocabulary())


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document; a tenth of the documents is held out of the counts."""
    docs = documents(spark, source_dir)
    model = language_model.fit_words(docs.where(_part("doc_id", 10) != 0))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        (_part("doc_id", 10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of the training."""
    docs = documents(spark, source_dir)
    model = language.fit_languages(docs.where(_part("doc_id", 4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.coursepulse.pseudonym.key``, or a new random one that nobody keeps."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymize(documents(spark, source_dir), pseudonym_key(spark))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, by its checksum, and the text rebuilt from that."""
    cut = fill_in_middle.rearrange(documents(spark, source_dir), seed=1)
    return cut.select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written in random order to 16 shards of equal counts, and the place of each."""
    placed = sharding.write_shards(documents(spark, source_dir), f"{checkpoint_dir(spark)}/llm-shards-{uuid.uuid4().hex}")
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return lexical_search.search(lexical_search.index_documents(documents(spark, source_dir)), items)
