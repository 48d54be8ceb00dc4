"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
it as Parquet below ``spark.checkpoint.dir`` and hands it to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.llm import decontamination, language, packing, personal_data, simhash_dedup
from relayspark.llm.text import read, vocabulary
from relayspark.session import Scratch


def keep_identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents in which no language can be determined: null texts and those without a letter."""
    model = language.train(docs)
    return docs.where(language.identify(model, F.col("text"))["lang"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, two bits."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring ``n_chars`` up to date."""
    model = personal_data.train(docs)
    clean = docs.withColumn("text", personal_data.redact(model, F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into windows of 1,024 tokens."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to ``<root>/documents.parquet`` and return the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root))
    return docs
