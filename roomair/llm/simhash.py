"""Near-duplicate documents by SimHash, with pivot distance tables.

Fingerprints within the bit distance agree in all but a few of a row of bit
blocks, so equal choices of blocks bring candidates together.  A table holds every
fingerprint's distance to a set of reference fingerprints.  Two fingerprints can't
be closer than their largest difference in that table, which discards almost all
unrelated candidates; only the survivors are compared.  Equal fingerprints are one
row throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import stored
from roomair.llm.components import connected_components

SHINGLE = 4
MOST_BITS = 4
SEED = 42
PIVOTS = 8
#: How many compared pairs cost as much as one more key to shuffle.
PAIRS_PER_KEY = 10
#: From about this many fingerprints on, a key's pairs cost more than the points around them.
CROWD = 4096
#: One of so many fingerprints is looked at to find the crowded keys.
WATCHED = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's 64 majority bits over its shingles' hashes; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) < shingle
                else list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))))
    ones, step = np.zeros(64, dtype=np.int64), 1 << 16
    for first in range(0, len(shingles), step):
        part = shingles[first:first + step]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(SEED)), dtype="<u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits``: every document's fingerprint as a signed integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def agreeing_blocks(blocks: int, most_bits: int = MOST_BITS) -> list[int]:
    """Bit masks: every choice of all but ``most_bits`` of ``blocks`` nearly equal blocks of 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, blocks - most_bits)]


def blocks_for(rows: int, most_bits: int = MOST_BITS) -> int:
    """The number of blocks that finds the close pairs of ``rows`` fingerprints with least work.

    More blocks mean more keys per fingerprint but longer ones, which fewer unrelated
    fingerprints share.  The close pairs found are the same for any number.
    """
    def work(blocks: int) -> float:
        strangers = rows / 2 ** (64 * (blocks - most_bits) / blocks)
        return comb(blocks, most_bits) * (PAIRS_PER_KEY + strangers)

    return min(range(most_bits + 2, most_bits + 9), key=work)


def midpoint_links(dense: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: links that connect all fingerprints (``bits``) at ``most_bits`` or fewer, without their pairs.

    Two fingerprints are that close exactly if some point lies within half the distance
    of both.  Every fingerprint names the points around it, and those that name the same
    point are linked to the smallest of them.  A point has a fixed number of neighbours,
    so no group grows with the data, however many fingerprints crowd together.
    """
    flips = [(_signed(sum(1 << i for i in chosen)), 2 * size <= most_bits)
             for size in range((most_bits + 1) // 2 + 1) for chosen in combinations(range(64), size)]
    inner = F.lit([mask for mask, near in flips if near])
    points = dense.select("bits", F.explode(inner).alias("flip"), F.lit(True).alias("near"))
    if most_bits % 2:  # one of the two may lie a bit further from the point than the other
        outer = F.lit([mask for mask, near in flips if not near])
        points = points.union(dense.select("bits", F.explode(outer), F.lit(False)))
    around = (points.groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("point"))
              .agg(F.min(F.when(F.col("near"), F.col("bits"))).alias("b"), F.collect_list("bits").alias("all")))
    return around.where("size(all) > 1").select(F.explode("all").alias("a"), "b").where("a != b").distinct()


def close_links(classes: DataFrame, most_bits: int = MOST_BITS, pivots: int = PIVOTS,
                crowd: int = CROWD) -> DataFrame:
    """``a, b``: links between different fingerprints (``bits``) at ``most_bits`` or fewer.

    Every such pair agrees in all but ``most_bits`` blocks, and those blocks are the keys
    that bring it together.  Keys of about ``crowd`` fingerprints or more, as thousands of
    variants of one page give, don't compare all their pairs but go by :func:`midpoint_links`,
    which connects the same fingerprints.  A share of the fingerprints tells which keys
    are crowded; that only chooses between the two ways.
    """
    masks = agreeing_blocks(blocks_for(classes.count(), most_bits), most_bits)
    bits = F.col("bits")
    keys = F.array(*[F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])
    distances = [F.shiftleft(F.bit_count(bits.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("long"), 7 * i)
                 for i in range(pivots)]
    table = reduce(Column.bitwiseOR, distances)  # the distances to the pivots, seven bits each
    keyed = classes.select("bits", table.alias("table"), F.explode(keys).alias("key"))
    seen = keyed.where(F.pmod(F.xxhash64("bits"), F.lit(WATCHED)) == 0)
    crowded = stored(seen.groupBy("key").count().where(F.col("count") * WATCHED >= crowd).select("key"), "crowded-keys")
    sparse = keyed
    if not crowded.isEmpty():
        sparse = keyed.join(crowded, "key", "left_anti")
    left, right = sparse.alias("l"), sparse.alias("r")

    def within(i: int) -> Column:
        to = [F.shiftright(F.col(f"{side}.table"), 7 * i).bitwiseAND(F.lit(127)) for side in "lr"]
        return F.abs(to[0] - to[1]) <= most_bits

    near = reduce(Column.__and__, map(within, range(pivots)))
    exact = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= most_bits
    pairs = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.bits") < F.col("r.bits")) & near & exact)
             .select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b")).distinct())
    if sparse is keyed:
        return pairs
    dense = keyed.join(crowded, "key", "left_semi").select("bits").distinct()
    return pairs.union(midpoint_links(dense, most_bits))


def fingerprint_groups(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``bits, group, component_id`` for every fingerprint of ``marked`` (``doc_id, bits``).

    ``group`` is the smallest fingerprint that can be reached over links of at most
    ``most_bits`` differing bits, ``component_id`` the group's smallest ``doc_id``.
    """
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    linked = connected_components(close_links(classes, most_bits))
    groups = stored(classes.join(linked, classes["bits"] == linked["node"], "left")
                    .select("bits", "id", F.coalesce("component", "bits").alias("group")), "fingerprint-groups")
    names = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    return stored(groups.join(names, "group").select("bits", "group", "component_id"), "fingerprint-names")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``most_bits`` differing bits.  Null, empty and blank texts have fingerprint
    zero and are linked like others.  Repeated rows stay and share a component; rows
    without a ``doc_id`` can't name a component but link the others.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    return marked.join(fingerprint_groups(marked, most_bits), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` without the near-duplicates: of each component the smallest ``doc_id`` stays.

    Of a component in which no row has a ``doc_id``, one row stays.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    groups = fingerprint_groups(marked, most_bits)
    kept = marked.join(groups, "bits").where("doc_id = component_id").select(F.col("doc_id").alias("_doc")).distinct()
    named = docs.join(kept, F.col("doc_id") == F.col("_doc"), "left_semi")
    # Rows without a doc_id are told apart by their texts' hashes.
    nameless = docs.where("doc_id is null").withColumn("_text", F.xxhash64("text"))
    texts = fingerprints(nameless.select(F.col("_text").alias("doc_id"), "text"), shingle)
    alone = (texts.join(groups.where("component_id is null"), "bits")
             .groupBy("group").agg(F.min("doc_id").alias("_text")))
    one = nameless.join(alone, "_text", "left_semi").dropDuplicates(["_text"])
    return named.select(*docs.columns).union(one.select(*docs.columns))
