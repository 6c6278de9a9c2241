"""Pack tokenised documents into training sequences of a fixed length.

A document is its token ids and one end id.  One that is longer than a sequence
is cut into full pieces; what is left over becomes its first piece.  Full pieces
are sequences of their own.  The other pieces are dealt out over tasks, longest
first within a task, and each goes where the sum of the squared numbers of open
sequences per remaining gap becomes smallest, or into a new sequence if it fits
nowhere.  That keeps gaps of every size in stock for the shorter pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.tokens import BLOCK_BYTES, TextEncoder
from amity.llm.words import binary_column, text_slices
from amity.sources import store

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES_PER_TASK = 50_000    # enough to fill sequences to the last token or two


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``length`` tokens.

    Takes ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored, and repeated rows are documents of their own.  Returns ``doc_id,
    piece`` (from 0)``, start`` (tokens of the document before it)``, length``
    and ``ids`` (little-endian unsigned 32-bit values).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, block_bytes=BLOCK_BYTES):
                ids, at = encoder.encode(part.column("text"))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                size = np.diff(at)
                pieces = -(-size // length)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                rest = size - (pieces - 1) * length
                start = np.where(piece == 0, 0, rest[doc] + (piece - 1) * length)
                sizes = np.where(piece == 0, rest[doc], length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(sizes),
                     binary_column(ids, np.append(at[doc] + start, at[-1]))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece, by least sum of squares."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_with: list[list[int]] = [[] for _ in range(length + 1)]    # sequences by remaining gap
    count = np.zeros(length + 1, np.int64)
    used = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = sizes[i]
        gaps = size + np.flatnonzero(count[size:])
        if len(gaps):
            left = gaps - size
            change = np.where(left > 0, 2 * (count[left] - count[gaps]) + 2, 1 - 2 * count[gaps])
            gap = gaps[change.argmin()]
            sequence[i] = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap = length
            sequence[i] = used
            used += 1
        offset[i] = length - gap
        if gap > size:
            open_with[gap - size].append(sequence[i])
            count[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a column ``length``."""
    tasks = pieces.count() // PIECES_PER_TASK + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            sequence, offset = place(table.column("length").to_numpy(), length)
            sequence += TaskContext.get().partitionId() << 40
            yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)) \
                .combine_chunks().to_batches(10_000)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(tasks).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``token_pieces`` gives the ids that belong there; ``ids_crc32`` identifies
    them.  An empty table gives an empty result.
    """
    work = store.new_workspace(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer_file, length, end_id) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(store.store_table(pieces, f"{work}/pieces"), length)


def sequence_ids(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """Token ids of whole sequences, for writing training files: ``sequence_id, ids array<binary>``.

    ``placed`` comes from :func:`pack_documents`, ``pieces`` from
    :func:`token_pieces` over the same documents; document ids must be unique.
    A sequence holds at most its length in tokens, so groups are small.
    """
    found = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return found.groupBy("sequence_id").agg(ordered["ids"].alias("ids"))
