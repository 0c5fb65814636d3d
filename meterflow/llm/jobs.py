"""The operators applied to whole tables of a data folder; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (bpe, decontaminate, license_scan, line_dedup, lm_score, nearest, ngram_join, scan_bpe, toxicity,
                           url_filter)
from meterflow.llm.tables import read_table


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict on every page's URL."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"))


def run_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), bpe.default_tokenizer()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_scan_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's multilingual tokens and of the bytes decoded from them."""
    ranks = scan_bpe.default_ranks()
    return scan_bpe.decode_tokens(scan_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, data_dir, "documents"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth, which is told by the checksum of the ids."""
    return labels.where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the labels of the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def run_lm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked-language-model score of every document."""
    return lm_score.score_texts(read_table(spark, data_dir, "documents"))


def run_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's n-gram set, and the component of similar documents that it belongs to."""
    return ngram_join.link_similar_texts(read_table(spark, data_dir, "documents"))
