"""The text operators over the tables of a folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.llm import (language, line_windows, mixing, packing, personal_data_spans, quality, secret_spans,
                         segment_search, simhash, token_histogram, toxicity, vector_codes)
from roomair.session import share_package
from roomair.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(table_path(data_dir, name))


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens at, above and after truncation to every context limit."""
    lengths = token_histogram.length_histogram(_table(spark, data_dir, "documents"), tokenizer_folder())
    return token_histogram.context_limits(lengths)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every document in sequences of at most 1024."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_folder())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without copies, and without passages of three lines or more, of what an earlier document holds."""
    return line_windows.drop_repeated_lines(_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules and verdict for every document; the texts labelled good are the trusted ones."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted)


def _id_remainder(divisor: int) -> Column:
    """The remainder of the checksum of ``doc_id`` as text, which sets documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    languages = language.learn_languages(docs.where(_id_remainder(3) != 1))
    return language.label_languages(docs, languages, ["doc_id"]).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_id_remainder(5) != 0)
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth vector."""
    return segment_search.nearest_vectors(_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the positions of all spans."""
    return personal_data_spans.find_personal_data(_table(spark, data_dir, "documents"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code, how far it lies from the vector, and the digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with the positions of all spans."""
    return secret_spans.secret_report(_table(spark, data_dir, "documents"))
