"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the
stage before it kept.  ``run`` writes the result of each stage to the shared folder
and reads it again, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import duplicate_lines, language, near_duplicates, packing, pseudonyms
from coursepulse.llm.reports import documents, pseudonym_key
from coursepulse.llm.shared import written


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; the labelled documents teach the languages."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines that earlier documents have, and drop documents that have no other lines."""
    return _recounted(duplicate_lines.remove_duplicate_lines(docs)).where(F.trim("text") != "")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    return _recounted(pseudonyms.pseudonymize(docs, pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize and give every piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` of ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
