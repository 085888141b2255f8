"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its result is written
and read back before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.llm import language, line_windows, mixing, packing, simhash
from roomair.llm.common import WORD, stored
from roomair.llm.queries import tokenizer_folder
from roomair.session import share_package
from roomair.sources.tables import table_path


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any letter; where ``lang`` was missing, it is filled in.

    With no ``lang`` to learn from, texts with letters stay and their ``lang`` stays missing.
    """
    share_package(spark)
    free = "_" * (1 + max(map(len, docs.columns)))  # no column of the documents has these names
    found = language.label_languages(docs, language.learn_languages(docs), docs.columns, (free, free + "score"))
    known = F.col(free) != language.UNDETERMINED
    return (found.where(known | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", F.when(known, F.col(free)))).select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a text with nothing left goes."""
    cleaned = line_windows.drop_repeated_lines(docs)
    return _recounted(cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD)).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    share_package(spark)
    return simhash.first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks for, in shuffled shards."""
    share_package(spark)
    return _recounted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training sequences that keep its proportions."""
    share_package(spark)
    return packing.pack_documents(docs, tokenizer_folder())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``: the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
