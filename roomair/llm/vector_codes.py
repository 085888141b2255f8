"""Compression of vectors to short codes, with Orchard's search for the nearest entries.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a codebook of its own.  Every entry keeps a list of all entries by their
distance from it.  A search walks along the list of the best entry so far, jumps to
the list of a better one as soon as it finds it, and stops where the listed entries
are more than twice as far from the best one as the vector is: none of them can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components beyond this count as this, so that all sums of squares are exact.
LARGEST = 1 << 24
#: Slices of a label's rows, for labels that hold a large part of the table.
SLICES = 16


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each of ``points`` and its squared distance, ties to the lower number.

    All points search at once, each at its own place of its own list.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    listed = np.argsort(apart, axis=1, kind="stable")
    best, place = np.zeros((2, len(points)), dtype=np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    active = np.arange(len(points))
    while len(active):
        entry = listed[best[active], place[active]]
        in_reach = apart[best[active], entry] <= 4 * distance[active]  # squares: twice the distance
        active, entry = active[in_reach], entry[in_reach]
        place[active] += 1
        new = ~seen[active, entry]
        point, entry = active[new], entry[new]
        seen[point, entry] = True
        found = ((points[point] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
        moved = point[better]
        best[moved], distance[moved], place[moved] = entry[better], found[better], 0
        active = active[place[active] < len(entries)]
    return best, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), -1)


def _part_sums(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the vectors' parts by their nearest entry: one row per component and entry of each task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.cumsum([0] + [c.shape[1] for c in codebooks])
        totals = np.zeros((2, len(codebooks[0]), edges[-1]), dtype=np.int64)
        for batch in batches:
            points = _matrix(batch.column("vector"))
            for entries, low, high in zip(codebooks, edges, edges[1:]):
                entry, _ = nearest_entries(points[:, low:high], entries)
                np.add.at(totals[0, :, low:high], entry, points[:, low:high])
                totals[1, :, low:high] += np.bincount(entry, minlength=len(entries))[:, None]
        entry, component = np.nonzero(totals[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (entry, component, *totals[:, entry, component])],
            ["entry", "component", "total", "n"])

    return add_up


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook per part, trained on all of ``vectors`` (``vec_id, width, vector``).

    They start as the parts of the vectors with the smallest ids.  Each round puts every
    entry at the mean, rounded down, of the parts that it is nearest to; unused entries stay.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector", "width").collect()
    chosen = np.array([row.vector for row in first if row.width == first[0].width], dtype=np.int64)
    codebooks = np.array_split(chosen, parts, axis=1)
    same = vectors.where(F.col("width") == first[0].width).select("vector")
    for _ in range(rounds):
        sums = same.mapInArrow(_part_sums(codebooks), "entry long, component long, total long, n long")
        means = np.concatenate(codebooks, axis=1)
        for row in sums.groupBy("entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            means[row.entry, row.component] = row.total // row.n
        codebooks = np.array_split(means, parts, axis=1)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits per part, and the squared distance to what they stand for."""
    fields = "vec_id long, label string, code string, error long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.cumsum([0] + [c.shape[1] for c in codebooks])
        for batch in batches:
            points = _matrix(batch.column("vector"))
            found = [nearest_entries(points[:, low:high], entries)
                     for entries, low, high in zip(codebooks, edges, edges[1:])]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    width = F.col("width") == sum(c.shape[1] for c in codebooks)
    others = vectors.where(~width).select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                                          F.lit(None).cast("long").alias("error"))
    return vectors.where(width).select("vec_id", "label", "vector").mapInArrow(encode, fields).union(others)


def decode_vector(code: str, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that ``code`` stands for, in the scale of the input."""
    return np.concatenate([entries[number] for entries, number in zip(codebooks, bytes.fromhex(code))]) / SCALE


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 over all components of all entries, part by part."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel()).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``: the error summed over all rows of the same label, null being a label too."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("_slice"))
    part = F.pmod(F.xxhash64("vec_id", "code"), F.lit(SLICES))
    return coded.join(totals, (part == F.col("_slice")) & F.col("label").eqNullSafe(F.col("_label"))).drop("_slice", "_label")


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors of ``embeddings`` (``vec_id, embedding, label``), and the codebooks.

    Components are scaled by 4096 and rounded down.  Vectors that are null or hold null
    or non-finite components are left out.  With fewer than 16 vectors there are as many
    entries; a length that 8 doesn't divide gives parts that differ by one.  Vectors of
    another length than the first one have a null code and error.  Repeated rows are
    coded each for itself; an empty table gives no rows and no codebooks.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(F.greatest(F.least(SCALE * x, F.lit(float(LARGEST))),
                                                             F.lit(-float(LARGEST)))).cast("int"))
    vectors = stored(embeddings.where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.size("embedding").alias("width"), scaled.alias("vector")), "vectors-to-code")
    codebooks = train_codebooks(vectors) if vectors.take(1) else []
    return stored(encode_vectors(vectors, codebooks), "vector-codes"), codebooks
