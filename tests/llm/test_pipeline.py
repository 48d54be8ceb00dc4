"""Columns that callers bring along, and all stages of the corpus pipeline in a row."""

import random

import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from relayspark.llm import chat, decontamination, html_extraction, simhash_dedup, url_filter
from relayspark.llm.text import vocabulary

#: Names that the operators use, or once used, for columns of their own.
NAMES = ["key", "_key", "found", "_found", "_kept", "ruled", "of_host", "rendered", "_turn", "_host", "_samples", "_language",
         "wrapper", "page", "words", "fp"]


def test_columns_of_the_caller_keep_their_values(spark):
    rows = [(k, f"text number {k} " + "abcdefgh"[k] * 9, "<p>x</p>", "user", f"http://h{k}.org/") for k in range(6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, html string, role string, url string").select(
        "*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in NAMES))
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    for result in (simhash_dedup.drop_near_duplicates(table, max_bits=1), decontamination.drop_contaminated(table, items),
                   html_extraction.extract(table), url_filter.judge(table, [url_filter.Rule("h1.org", "/", "block")]),
                   chat.format_turns(table), corpus_pipeline.keep_identified_languages(
                       spark, table.withColumn("lang", F.lit("en")), "")):
        got = result.collect()
        assert len(got) == 6 and set(table.columns) <= set(result.columns)
        assert all(row[name] == f"{name}{row.doc_id}" for row in got for name in NAMES)


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    rnd = random.Random(2)
    known = ["".join(rnd.choices("abdeilmnorst", k=rnd.randint(2, 8))) for _ in range(500)]

    def prose(n):
        return " ".join(rnd.choices(known, k=n))

    item, copied = prose(40), prose(1_500)
    texts = {1: copied, 2: copied, 3: copied + " more", 4: f"{prose(20)} {item} {prose(20)}", 5: None, 6: "12 34 !", 7: "",
             8: f"{prose(30)} write to made.up@example.com {prose(30)}"} | {k: prose(3 * k) for k in range(20, 60)}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in texts.items()], schema)
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("full", "none"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full")).toPandas().sort_values(["doc_id", "start"])
    coder = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = {}
    for doc, ids in pieces.groupby("doc_id")["ids"]:
        ids = np.frombuffer(b"".join(ids), dtype="<u4").tolist()
        assert ids.pop() == 0
        got[doc] = coder.decode(ids)
    wanted = {k: t for k, t in texts.items() if k not in (2, 3, 4, 5, 6, 7)}
    assert got == wanted | {8: texts[8].replace("made.up@example.com", "[email]")}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
