"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Each task tokenises its documents and packs them in pools of bounded size, so token ids are never
shuffled and memory usage is independent of partition size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletgrade.functions.workers import map_rows
from walletgrade.llm.differencing import fit_windows
from walletgrade.llm.texts import select_id_and_text
from walletgrade.llm.tokens import (
    ID_BYTES,
    encoder,
    serialize_token_ids,
    read_vocabulary,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_SEQUENCES_PER_PARTITION = 2**32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    @property
    def is_whole(self) -> bool:
        """Whether this piece covers the entire document."""
        return self.length == self.doc_tokens

    def cut(self, offsets: Iterable[int]) -> list[Piece]:
        """Split into non-empty pieces at the given token offsets."""
        return [
            self._replace(
                start=self.start + lo,
                length=hi - lo,
                ids=self.ids[lo * ID_BYTES : hi * ID_BYTES],
            )
            for lo, hi in pairwise(sorted({0, *offsets, self.length}))
        ]


def _pack_pool(
    pool: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack pieces into windows, splitting pieces and retrying while too many windows are used.

    Differencing needs small pieces to balance the windows. The tails of already split documents
    are split first, so short documents stay intact as long as possible.
    """
    min_windows = -(-sum(piece.length for piece in pool) // capacity)
    while True:
        windows = fit_windows([piece.length for piece in pool], capacity)
        excess_windows = len(windows) - min_windows
        packed = [[pool[index] for index in sorted(indices)] for _, indices in windows]
        if excess_windows <= max(1, max_padding * len(windows)):
            return packed
        pool = sorted(
            pool, key=lambda p: (8 * p.length <= capacity, p.is_whole, p.length)
        )
        next_pool = pool[4 * excess_windows :]
        for piece in pool[: 4 * excess_windows]:
            next_pool += piece.cut(piece.length // divisor for divisor in (32, 10, 4))
        if len(next_pool) == len(pool):
            return packed
        pool = next_pool


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_padding: float, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into sequences. Full-length pieces bypass the pool."""
    pool: list[Piece] = []
    for document in documents:
        for piece in document.cut(range(capacity, document.length, capacity)):
            if piece.length == capacity:
                yield [piece]
            else:
                pool.append(piece)
        # Keep half a pool buffered so the final pool is never too small to pack well.
        if len(pool) >= 1.5 * pool_size:
            yield from _pack_pool(pool[:pool_size], capacity, max_padding)
            del pool[:pool_size]
    yield from _pack_pool(pool, capacity, max_padding)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    max_padding: float = 0.01,
    pool_size: int = 400,
    special_as_text: bool = False,
) -> DataFrame:
    """Return one row per packed document piece, with its token ``ids`` and sequence ``offset``.

    Each document is tokenised and terminated with ``eos_id``; null or empty text yields only that
    id. Every token belongs to exactly one piece, and a sequence's pieces are emitted in order,
    contiguous from offset 0. Documents are split at multiples of ``capacity``, and elsewhere only
    while a pool wastes more than one sequence and more than the ``max_padding`` fraction of its
    sequences. All rows are packed, including duplicates and rows with a null id. Sequence ids are
    unique but not consecutive, and are stable across task retries regardless of input row order.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    def encode_rows(rows: Iterable[tuple]) -> Iterator[Piece]:
        encode = encoder(vocabulary.value, special_as_text)
        for _, doc_id, text in rows:
            ids = [*encode(text), eos_id]
            yield Piece(doc_id, 0, len(ids), serialize_token_ids(ids), len(ids))

    def pack_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition, partition_rows in groupby(rows, itemgetter(0)):
            sequences = pack_stream(
                encode_rows(partition_rows), capacity, max_padding, pool_size
            )
            for sequence_id, pieces in enumerate(
                sequences, partition * _SEQUENCES_PER_PARTITION
            ):
                offset = 0
                for piece in pieces:
                    yield *piece, sequence_id, offset
                    offset += piece.length

    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return map_rows(
        sorted_docs.select(F.spark_partition_id(), "doc_id", "text"),
        pack_rows,
        PIECES_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, padded to ``capacity`` ids, with its ``piece_lengths``.

    The lengths give a trainer the attention mask boundaries and the start of the padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(serialize_token_ids([pad_id]))
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded, F.col("pieces.length").alias("piece_lengths")
    )
