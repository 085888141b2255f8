"""Repeated passages, found as overlapping windows of three lines.

Every three consecutive lines are hashed, and a shorter text as one window of its
own.  A window that occurs more than once in the whole table keeps its first place,
by document and line; the lines that its later occurrences cover are merged into runs
and removed.  The hashes are counted before they meet, so a passage in a third of all
documents is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomair.llm.common import stored

LINES = 3


def _version(text: str) -> Column:
    return F.hash(text).cast("long")


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, place, h1, h2``: the windows with a word in them.

    ``place`` is the window's first line (from 0) after 32 bits of the text's hash,
    which tell texts apart that share a ``doc_id``.
    """
    lines = docs.where("text is not null").select(
        "doc_id", _version("text").alias("version"), F.split("text", "\n").alias("lines"))
    windows = F.greatest(F.size("lines") - (LINES - 1), F.lit(1))
    each = lines.select(
        "doc_id", "version", F.posexplode(F.slice(F.arrays_zip(
            F.col("lines").alias("a"), F.slice("lines", 2, F.size("lines")).alias("b"),
            F.slice("lines", 3, F.size("lines")).alias("c")), 1, windows)).alias("line", "w"))
    # A text of fewer lines has null for the others, which the hashes skip; the constant keeps the two hashes apart.
    return each.where(F.concat_ws("", "w.a", "w.b", "w.c").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", (F.shiftleft("version", 32) + F.col("line")).alias("place"), F.xxhash64("w.a", "w.b", "w.c").alias("h1"),
        F.xxhash64(F.lit(LINES), "w.c", "w.b", "w.a").alias("h2"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, version, runs``: per text the merged runs (``first, last``) of lines that occurred before."""
    windows = line_windows(docs)
    repeated = stored(windows.groupBy("h1", "h2").agg(F.count("*").alias("n"),
                                                      F.min(F.struct("doc_id", "place")).alias("first"))
                      .where("n > 1").select("h1", "h2", "first"), "repeated-windows")
    later = (windows.join(repeated, ["h1", "h2"]).where(F.struct("doc_id", "place") > F.col("first"))
             .select("doc_id", "place").distinct())
    ordered = Window.partitionBy("doc_id").orderBy("place")
    gap = F.coalesce(F.col("place") > F.lag("place").over(ordered) + LINES, F.lit(True))
    runs = (later.withColumn("opens", gap.cast("int")).withColumn("run", F.sum("opens").over(ordered))
            .groupBy("doc_id", "run").agg(F.min("place").alias("first"), (F.max("place") + LINES - 1).alias("last"))
            .withColumn("version", F.shiftright("first", 32)))
    lines = [(F.col(c) - F.shiftleft("version", 32)).cast("int").alias(c) for c in ("first", "last")]
    return runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct(*lines))).alias("runs"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_lines``.

    A text of fewer than three lines goes only if an earlier text is the same as a
    whole.  Null texts stay, and windows of blank lines alone don't count.  A document
    that is an exact copy of an earlier one is left with an empty text; rows repeated
    whole, with their ``doc_id``, are one document and stay alike.  A missing ``doc_id``
    comes before all others.  A column that is already called ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    runs = repeated_runs(docs).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"),
                                      F.col("runs").alias("_runs"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (_version("text") == F.col("_version"))
    joined = docs.join(runs, same, "left").withColumn(
        "_lines", F.when(F.col("_runs").isNotNull(), F.split("text", "\n")))

    def before(run: Column, i: Column) -> Column:
        """The kept lines between the run before the ``i``-th and that one."""
        start = F.when(i == 0, F.lit(0)).otherwise(F.try_element_at("_runs", i)["last"] + 1)
        return F.slice("_lines", start + 1, run["first"] - start)

    end = F.element_at("_runs", -1)["last"] + 1
    rest = F.slice("_lines", end + 1, F.greatest(F.size("_lines") - end, F.lit(0)))
    kept = F.concat(F.flatten(F.transform("_runs", before)), rest)
    removed = F.aggregate("_runs", F.lit(0), lambda n, run: n + F.least(run["last"] + 1, F.size("_lines")) - run["first"])
    return joined.select(
        *[F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"))
