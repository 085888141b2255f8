"""Rules for text quality, with a hashed n-gram log-likelihood ratio.

Plain counts reject texts that are short or mostly repeat themselves.  The others
are judged by their words and word pairs, hashed into buckets: one multinomial is
counted over a trusted collection, one over the whole raw corpus, and a text's
score is the mean logarithm of their ratio over its n-grams.  Texts whose n-grams
are much rarer in the trusted collection than in the corpus fall below the
threshold.  Everything is a DataFrame expression on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import WORD, stored, words_of

BUCKETS = 1 << 14
#: Added to every bucket of both multinomials, so that none is empty.
SMOOTHING = 1.0
#: Mean log ratio from which a text is kept.
THRESHOLD = -0.1
#: Words in a window, a power of two.
WINDOW = 8
FEWEST_WORDS = 20
#: Most words, of a hundred, that may lie in repeated windows.
MOST_REPEATED = 30


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(hashes: str | Column, apart: int) -> Column:
    """Each hash combined with the one ``apart`` places on; at the end it stands alone."""
    return F.zip_with(hashes, F.slice(hashes, apart + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, n, n_trusted``: the corpus's n-grams and those of the ``trusted`` ids, per bucket.

    The last word counts as a pair with the text's end.  Each text meets the trusted ids
    as a list of small bucket numbers, so the corpus is read once and far less than its
    texts is moved, however many ids are trusted.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("_trusted", F.lit(1))

    def numbers(hashes: Column) -> Column:
        return F.transform(F.concat(hashes, _joined(hashes, 1)), lambda h: _bucket(h).cast("short"))

    # the one-element array keeps Spark from hashing the whole text anew for each word
    grams = F.transform(F.array(_hashes(words_of(F.col("text")))), numbers)[0]
    found = docs.select("doc_id", grams.alias("_grams")).join(ids.hint("shuffle_hash"), "doc_id", "left")
    return (found.select("_trusted", F.explode("_grams").alias("bucket")).groupBy(F.col("bucket").cast("long").alias("bucket"))
            .agg(F.count("*").alias("n"), F.count("_trusted").alias("n_trusted")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log ratio of both smoothed multinomials, by bucket."""
    totals = counts.agg(F.sum("n").alias("all"), F.sum("n_trusted").alias("all_trusted"))
    every = counts.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").fillna(0)
    size = SMOOTHING * BUCKETS

    def log_share(n: str, total: str) -> Column:
        return F.log((F.col(n) + SMOOTHING) / (F.coalesce(total, F.lit(0)) + size))

    ratio = log_share("n_trusted", "all_trusted") - log_share("n", "all")
    return every.join(F.broadcast(totals)).select("bucket", ratio.alias("ratio")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def text_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, the plain counts and ``base_failed``, with ``_hashes`` and ``_pairs`` for the score."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # columns of their own, so that no text is split into words or lines twice
    counted = docs.select("doc_id", "text", words_of(F.col("text")).alias("_words"), lines.alias("_lines")).select(
        "doc_id", _hashes(F.col("_words")).alias("_hashes"), F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    counted = counted.withColumn("_pairs", _joined("_hashes", 1)).withColumn("_windows", F.col("_pairs"))
    width = 2
    while width < WINDOW:  # two windows side by side make one of twice the width
        counted = counted.withColumn("_windows", _joined("_windows", width))
        width *= 2
    full = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    counted = counted.withColumn("_windows", F.slice("_windows", 1, full))
    # Only texts with a repeated window sort them, to find where the repeated ones lie.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    again = F.filter("_sorted", lambda x, k: (x["w"] == F.get("_sorted", k + 1)["w"])
                     | (F.when(k > 0, x["w"] == F.get("_sorted", k - 1)["w"]).otherwise(False)))
    counted = counted.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        _positions(F.size("_at")), F.lit(0),
        lambda n, k: n + F.least(F.lit(WINDOW), F.coalesce(F.get("_at", k + 1) - F.get("_at", k), F.lit(WINDOW))))
    counted = counted.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_at").isNotNull(), covered), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("_windows", "_sorted", "_at")


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document the plain counts, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of the trusted collection.  A text without words
    scores 0 and fails the plain rules.  With nothing trusted both multinomials only
    differ by smoothing.  Repeated rows are judged each for itself.
    """
    counts = stored(bucket_counts(docs, trusted), "bucket-counts")
    ratios = stored(log_ratios(counts), "log-ratios")
    rules = text_rules(docs).join(F.broadcast(ratios))

    total = F.aggregate(F.concat("_hashes", "_pairs"), F.lit(0.0),
                        lambda s, h: s + F.get("ratios", _bucket(h).cast("int")))
    score = F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(0.0)
    return (rules.withColumn("score", score).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .drop("_hashes", "_pairs", "ratios"))
