"""Mixture-controlled packing of documents into training sequences.

Documents are dealt into groups of a few megabytes of text.  Each source's documents
are laid out in random order and cut into equal parts, one per group; what a source
lacks in one group, because documents stay whole here, it gives to the next.  A group
holds one queue per source and fills every sequence by deficit round-robin: each source
is owed its share of every sequence, and the one that is owed most puts in its next
tokens.  Small sources wait until a piece of a useful length is due, and what is owed
is carried from sequence to sequence.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.llm.common import running_total, stored
from roomair.llm.tokens import encoder

WIDTH = 1024
#: The id that ends every document.
END_ID = 0
GROUP_BYTES = 2 << 20
#: Pieces are shorter than this only where their document or sequence ends.
LEAST_PIECE = 64
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long, source string")


def sequence_widths(left: int, width: int = WIDTH) -> list[int]:
    """Lengths of the sequences for ``left`` tokens: full ones, then powers of two, so none is padded."""
    return [width] * (left // width) + [1 << bit for bit in range(width.bit_length() - 1, -1, -1)
                                       if left % width >> bit & 1]


def fill_sequences(queues: list[list[int]], width: int = WIDTH,
                   least: int = LEAST_PIECE) -> list[tuple[int, int, int, int, int, int, int]]:
    """Fill sequences from ``queues``, lists of the documents' token counts, to the queues' proportions.

    Gives a row per piece: queue, document, start in it, length, sequence, offset,
    and the sequence's length.
    """
    shares = np.array([sum(q) for q in queues], dtype=np.int64)
    total, owed = int(shares.sum()), np.zeros(len(queues), dtype=np.int64)
    document, served, pieces = [0] * len(queues), [0] * len(queues), []
    for sequence, size in enumerate(sequence_widths(total, width)):
        owed += size * shares  # in fractions of a token, ``total`` to the whole
        at = 0
        while at < size:
            source = int(owed.argmax())
            length, start = queues[source][document[source]], served[source]
            part = min(length - start, size - at, max(least, int(owed[source]) // total))
            if at and pieces[-1][:2] == (source, document[source]):
                *same, before, _, offset, _ = pieces.pop()
                pieces.append((*same, before + part, sequence, offset, size))
            else:
                pieces.append((source, document[source], start, part, sequence, at, size))
            at += part
            owed[source] -= part * total
            served[source] += part
            if served[source] == length:
                document[source] += 1
                served[source] = 0
    return pieces


def group_numbers(sizes: DataFrame, groups: int) -> DataFrame:
    """``name, mixed, part``: the group of every document in ``sizes`` (``name, mixed, bytes``).

    ``mixed`` orders the documents of the source ``name``; each group gets an equal part of its bytes.
    """
    slices = F.shiftright("mixed", 60 - groups.bit_length())
    totals = stored(sizes.groupBy("name").agg(F.sum("bytes").alias("total")), "pack-totals")
    middle = F.col("before") + F.col("bytes") / 2
    return running_total(sizes, "name", slices, ["mixed"], "bytes", "before").join(totals, "name").select(
        "name", "mixed", F.floor(middle / F.col("total") * groups).alias("part"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, width: int = WIDTH, group_bytes: int = GROUP_BYTES,
                   least: int = LEAST_PIECE, seed: int = 5) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id, text, source``) into sequences of at most ``width``.

    One row per piece: where it starts in its document, its length, the checksum of
    its ids, the document's tokens (its ids and the ending id), the sequence, its
    offset there and the sequence's length.  A group's last tokens go to sequences
    whose lengths are powers of two, so nothing is padded.  A null or empty text has
    only the ending id; a null source is a source; repeated rows are packed each for
    itself; an empty table gives no rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    place = [F.coalesce("source", F.lit("")).alias("name"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("mixed")]
    sizes = stored(docs.select(*place, size.alias("bytes")).groupBy("name", "mixed").agg(F.sum("bytes").alias("bytes")),
                   "pack-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    parts = group_numbers(sizes, max(1, -(-total // group_bytes)))

    def pack(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        encode = encoder(tokenizer_dir).encode
        end = END_ID.to_bytes(4, "little")
        queues: dict[str, list[tuple[int, bytes, str | None]]] = {
            name: [] for name in sorted(texts.column("name").unique().to_pylist())}
        order = np.argsort(texts.column("mixed").to_numpy(), kind="stable").tolist()
        for row in order:
            ids = encode(texts.column("text")[row].as_py()) + end
            queues[texts.column("name")[row].as_py()].append(
                (texts.column("doc_id")[row].as_py(), ids, texts.column("source")[row].as_py()))
        documents = list(queues.values())
        rows = []
        for source, document, start, length, sequence, offset, size in fill_sequences(
                [[len(ids) // 4 for _, ids, _ in queue] for queue in documents], width, least):
            doc_id, ids, name = documents[source][document]
            rows.append((doc_id, start, length, zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)]),
                         len(ids) // 4, (key[0].as_py() << 32) + sequence, offset, size, name))
        columns = list(zip(*rows)) or [()] * 9
        return pa.table([pa.array(c, pa.int64()) for c in columns[:8]] + [pa.array(columns[8], pa.string())],
                        names=[field.split()[0] for field in PIECES.split(", ")])

    return (docs.select("doc_id", "text", "source", *place).join(parts, ["name", "mixed"])
            .groupBy("part").applyInArrow(pack, PIECES))
