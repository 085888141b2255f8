"""Exact length histogram of encoded documents.

Documents are aggregated by their number of tokens.  Suffix sums over the
histogram then answer, for every context limit, how many documents reach it,
how many tokens the corpus keeps when each document is truncated there, and
which share of the documents fits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import running_total, stored
from roomair.llm.tokens import encoder

#: Lengths per slice of the suffix sums.
SLICE = 64


def length_histogram(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``length, n_docs``: how many documents have each number of tokens (null text: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            lengths = Counter(len(encode(text.as_py())) // 4 for text in batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(lengths), pa.int64()), pa.array(list(lengths.values()), pa.int64())],
                ["length", "n"])

    # Written once: the suffix sums read the histogram several times.
    return stored(docs.select("text").mapInArrow(count, "length long, n long")
                  .groupBy("length").agg(F.sum("n").alias("n_docs")), "length-histogram")


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``docs_reaching`` and ``tokens_reaching`` count the documents of that length
    or more and their tokens, ``truncated_total`` the tokens left when every
    document is cut at the limit, ``share_fitting`` the documents no longer than
    it (the limit is this quantile of the lengths).  A limit between two rows has
    the counts of the next row; beyond the last one nothing is cut.  An empty
    histogram gives no rows.
    """
    rows = (histogram.withColumn("tokens", F.col("length") * F.col("n_docs"))
            .withColumn("one", F.lit(1)).withColumn("down", -F.col("length")))
    slices = F.floor(F.col("down") / SLICE)
    rows = running_total(rows, "one", slices, ["down"], "n_docs", "docs_longer")
    rows = running_total(rows, "one", slices, ["down"], "tokens", "tokens_longer")
    total = histogram.agg(F.sum("n_docs").alias("docs_total"),
                          F.sum(F.col("length") * F.col("n_docs")).alias("tokens_total")).withColumn("one", F.lit(1))
    reaching = F.col("docs_longer") + F.col("n_docs")
    return rows.join(F.broadcast(total), "one").select(
        F.col("length").alias("context_limit"), "n_docs",
        reaching.alias("docs_reaching"),
        (F.col("tokens_longer") + F.col("tokens")).alias("tokens_reaching"),
        (F.col("tokens_total") - F.col("tokens_longer")
         + F.col("length") * F.col("docs_longer")).alias("truncated_total"),
        (1 - F.col("docs_longer") / F.col("docs_total")).alias("share_fitting"))


def limit_for_share(limits: DataFrame, share: float) -> DataFrame:
    """The smallest context limit that at least ``share`` of the documents fit."""
    return limits.where(F.col("share_fitting") >= share).agg(F.min("context_limit").alias("context_limit"))
