"""Mixing sources to target weights.

Every source's documents are laid end to end in a pseudo-random order, as often
as its target asks for, and cut into blocks of equal size.  The number of blocks
that each source gives is exact.  A splitting tree shares these quotas among the
output shards: each node divides its quotas between its two halves by a
multivariate hypergeometric draw, as if the blocks had been shuffled and dealt.
A shard walks from the root to its own leaf, so no table of all shards is built
in one place.  It then draws its own blocks and shuffles their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import GAP, SPACES, running_total, stored, word_count

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_REPEATS = 3
#: Words in a block, and blocks in a shard: about 150 kB and 2.5 MB of text.
BLOCK_WORDS = 25_000
SHARD_BLOCKS = 16
#: Slices that each source's order is added up in.
SLICE_BITS = 10


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Shares of the summed sizes by weight, none above ``most`` times its source's size.

    What a full source can't take is shared among the others by weight, until
    none is above.
    """
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def shard_quotas(blocks: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that ``shard`` draws from each source."""
    total, low, high = int(sum(blocks)), 0, shards
    first, quota = np.zeros(len(blocks), dtype=np.int64), np.array(blocks, dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        in_left = total * middle // shards - total * low // shards
        draw = np.random.Generator(np.random.Philox(key=[seed, (low << 32) | high]))
        left = draw.multivariate_hypergeometric(quota, in_left)
        if shard < middle:
            quota, high = left, middle
        else:
            first, quota, low = first + left, quota - left, middle
    return first, quota


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source, source_no, source_size, target``: one row per source.

    The summed sizes, a row for each source, are the only rows that the driver sees.
    """
    sums = sorted(((r.source, int(r.size)) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                  key=lambda r: (r[0] is None, r[0] or ""))
    targets = target_sizes([s for _, s in sums], [weights[i % len(weights)] for i in range(len(sums))])
    return sized.sparkSession.createDataFrame(
        [(name, no, size, target) for no, ((name, size), target) in enumerate(zip(sums, targets))],
        "source string, source_no int, source_size long, target double")


def _spot(seed: int) -> Column:
    """Where a document lies in its source's order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def draw_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS,
             shard_blocks: int = SHARD_BLOCKS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes with their sources' targets, and the drawn copies.

    ``docs`` needs ``doc_id, text, source``.  The first result has a row per
    document: ``doc_id, source, size, source_size, target``.  The second has a row
    per document and pass that the mix takes words of: ``doc_id, spot, pass, taken,
    size, shard, place``; ``place`` is the local order in the shard.  Only the
    document at a source's last word is taken in part, so each source gives its
    target to the word.  Null and blank texts have size 0 and are not drawn; a null
    source counts as one more source; an empty table gives empty results.  The
    draw depends on the rows and the seed alone.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _spot(seed).alias("spot")), "mix-sizes")
    targets = source_targets(sized, weights)
    sources = targets.orderBy("source_no").collect()
    blocks = [-(-round(s.target) // block_words) for s in sources]
    shards = max(1, -(-sum(blocks) // shard_blocks))

    def quotas(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, quota = shard_quotas(blocks, shards, int(shard), seed)
                yield pd.DataFrame({"source_no": np.arange(len(blocks), dtype=np.int32), "first": first,
                                    "quota": quota, "shard": shard})[quota > 0]

    dealt = (spark.range(shards).mapInPandas(quotas, "source_no int, first long, quota long, shard long")
             .select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
                     .alias("block")))
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    known = running_total(known, "source_no", F.shiftright("spot", 64 - SLICE_BITS),
                          ["spot", "doc_id", "size"], "size", "start")
    passes = known.where("size > 0").withColumn("pass", F.explode(F.array(*[F.lit(i) for i in range(MOST_REPEATS)])))
    at = F.col("pass") * F.col("source_size") + F.col("start")
    drawn = (passes.withColumn("at", at)
             .withColumn("taken", F.least("size", F.round("target").cast("long") - F.col("at")))
             .where("taken > 0").withColumn("block", F.floor(F.col("at") / block_words))
             .join(dealt, ["source_no", "block"])
             .select("doc_id", "spot", "source_no", "start", "size", "pass", "taken", "shard",
                     F.xxhash64(F.lit(seed + 1), "spot", "pass").alias("place")))
    return known.drop("spot"), drawn


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, the words that the mix takes, and its ``draws``.

    ``draws`` lists where the document's copies lie: the output shard that drew their
    block, and the order there.
    """
    known, drawn = draw_mix(docs, **options)
    row = ["source_no", "start", "size"]  # only documents without words share these
    taken = drawn.groupBy(*row).agg(F.sum("taken").alias("taken"),
                                    F.sort_array(F.collect_list(F.struct("shard", "place"))).alias("draws"))
    return known.join(taken, row, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("draws", F.array().cast("array<struct<shard:long,place:long>>")).alias("draws"))


def mixed_documents(docs: DataFrame, seed: int = 11, **options) -> DataFrame:
    """The mix itself: the drawn copies with the columns of ``docs``, shard by shard in shuffled order.

    A document at a source's last word keeps only the words that were taken.  Rows
    that share ``doc_id`` and text each get all draws of both.
    """
    _, drawn = draw_mix(docs, seed=seed, **options)
    picks = drawn.select(F.col("doc_id").alias("_doc"), F.col("spot").alias("_spot"), F.col("taken").alias("_taken"), F.col("size").alias("_size"),
                         F.col("shard").alias("_shard"), F.col("place").alias("_place"))
    body = F.ltrim(F.col("text"), F.lit(SPACES))
    rest = F.element_at(F.split(body, GAP, F.col("_taken").cast("int") + 1), -1)
    head = F.left(body, F.length(body) - F.length(rest))
    return (docs.join(picks, F.col("doc_id").eqNullSafe(F.col("_doc")) & (_spot(seed) == F.col("_spot")))
            .withColumn("text", F.when(F.col("_taken") < F.col("_size"), head).otherwise(F.col("text")))
            .repartition("_shard").sortWithinPartitions("_shard", "_place").select(*docs.columns))
