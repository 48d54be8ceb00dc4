"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` in full and
returns one result row per document, page, vector or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayspark.llm import (decontamination, embedding_dedup, html_extraction, language, lm_scoring, packing, personal_data,
                            simhash_dedup, toxicity, url_filter)
from relayspark.llm.text import read, share, vocabulary


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read(spark, root, "documents")
    held_out = share("doc_id", 4, 2)
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", F.col("p.mixture").alias("languages"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    found = simhash_dedup.near_duplicates(read(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item that it holds, as a copy or with a few words changed."""
    found = decontamination.find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "similarity")


def packed_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed into windows of 1,024 tokens; each piece with the CRC-32 of its ids."""
    pieces = packing.pack(read(spark, root, "documents"), ranks_path or vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the checked spans, and all spans."""
    docs = read(spark, root, "documents")
    model = personal_data.train(docs)
    return docs.select("doc_id", personal_data.detect(model, F.col("text")).alias("p")).select("doc_id", "p.*")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them, beside a word-count baseline."""
    held_out = share("doc_id", 5, 1)
    scored = lm_scoring.score(read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labels of four fifths of them, and its offensive sentences."""
    docs = read(spark, root, "documents")
    held_out = share("doc_id", 5, 0)
    model = toxicity.train(docs.where(~held_out), read(spark, root, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.detect(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.score", (F.col("p.score") >= 0.5).cast("int").alias("predicted"), "p.sentences")


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(read(spark, root, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = html_extraction.extract(read(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


#: The longest that fits decides.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by the links of its host."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
