"""Clean a table of documents for training and turn it into tokens, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept.  ``run`` writes each result below the session's shared
checkpoint folder, so that a lost executor never sets a later stage back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontaminate, line_dedup, ngram_join, toxicity
from meterflow.llm.jobs import training_labels
from meterflow.llm.tables import read_table, rows_with_ids, rows_without_ids, stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit_toxicity(docs, training_labels(read_table(spark, data_dir, "labels")))
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates: 80 % of their 5-word sequences are shared.

    A row that repeats with the same id and text stays once.  Documents without words
    are near duplicates of nothing, and rows without an id all stay.
    """
    linked = ngram_join.link_similar_texts(docs, n=5, percent=80)
    kept = rows_without_ids(docs, stored(linked.where("component_id <> doc_id").select("doc_id").distinct()), "doc_id")
    # Only ids are grouped here; texts move only for ids that repeat.
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return rows_without_ids(kept, repeated, "doc_id").unionByName(
        rows_with_ids(kept, repeated, "doc_id").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return rows_without_ids(docs, stored(leaks.select("doc_id").distinct()), "doc_id")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of every document (``token_ids``, ``n_tokens``) and the text decoded from them."""
    decoded = bpe.encode_and_decode(docs, bpe.default_tokenizer())
    return decoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
