"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for
bin packing", 2006) is online: it keeps the partly filled windows (bins) spread over many fill
levels, so that a later document is likely to complete one of them. Each task therefore packs its
documents as it tokenises them. No shuffle is needed, and a task holds only its open windows.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtree.errors import InputError
from firmtree.functions.columns import limit_arrow_batch_size
from firmtree.llm.batches import WorkerCachedBroadcast
from firmtree.llm.tokens import TOKEN_DTYPE, TextEncoder

_SEQUENCE_SCHEMA = (
    "n_tokens BIGINT, ids BINARY, pieces ARRAY<STRUCT<"
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, offset BIGINT>>"
)
_SEQUENCES_PER_BATCH = 512
_INFEASIBLE_COST = 1 << 60


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    *,
    smallest_filled_gap: int = 16,
    most_open: int = 4096,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    Documents stay whole where possible. An oversized document is split into full sequences, and
    its remainder is packed like any other document. When a task ends, or has more than
    ``most_open`` windows open, the emptiest windows are split to fill gaps of at least
    ``smallest_filled_gap`` tokens in the others; set that to ``capacity`` to pad instead.

    Returns a unique ``sequence_id``, ``n_tokens``, the unpadded ``ids`` as little-endian 32-bit
    integers, and ``pieces``: each a run of ``length`` ids from position ``start`` of a document of
    ``doc_tokens`` ids, at ``offset`` in the sequence. Output is deterministic for the same input
    partitions.

    A null or empty text encodes to just the end-of-text token. Every row is packed, including rows
    with null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if min(capacity, smallest_filled_gap, most_open) < 1:
        raise InputError(
            "The capacity, the gap and the number of open windows must be positive."
        )
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = WorkerCachedBroadcast(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, smallest_filled_gap, most_open)
        documents = broadcast_encoder.get().documents(batches)
        windows = packer.pack(
            Piece(doc_id, len(ids), 0, ids) for doc_id, ids in documents
        )
        while rows := [
            window.as_row() for window in islice(windows, _SEQUENCES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(docs.sparkSession)
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, schema
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def pad_sequences(sequences: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Right-pad ``ids`` to ``capacity``, unless the token count is already a power of two."""
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    padded = F.rpad("ids", F.lit(capacity * TOKEN_DTYPE.itemsize), padding)
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and own ``ids``."""
    first_byte = F.col("offset") * TOKEN_DTYPE.itemsize + 1
    n_bytes = F.col("length") * TOKEN_DTYPE.itemsize
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", F.col("ids").substr(first_byte.cast("int"), n_bytes.cast("int"))
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, currently holding ``level`` tokens."""

    pieces: list[Piece] = field(default_factory=list)
    level: int = 0

    def add(self, piece: Piece) -> "Window":
        """Append a copy of ``piece``, so that an open window does not keep a whole batch alive."""
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.level += len(piece.ids)
        return self

    def as_row(self) -> dict:
        """Return the packed sequence as an output row."""
        piece_metadata, offset = [], 0
        for piece in self.pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        ids = b"".join(piece.ids for piece in self.pieces)
        return {"n_tokens": self.level, "ids": ids, "pieces": piece_metadata}


class SumOfSquaresPacker:
    """Places each piece so as to minimise the sum of squared window counts per fill level."""

    def __init__(self, capacity: int, smallest_filled_gap: int, most_open: int):
        self._capacity = capacity
        self._smallest_filled_gap = smallest_filled_gap
        self._most_open = most_open
        self._windows_at: dict[int, list[Window]] = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open = 0

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Yield each window as soon as it is full, and flush the remaining ones at the end."""
        for piece in pieces:
            while len(piece.ids) > self._capacity:
                head, piece = piece.cut(self._capacity)
                yield Window().add(head)
            window = self._take(self.best_level(len(piece.ids))).add(piece)
            if window.level == self._capacity:
                yield window
            else:
                self._put(window)
            if self._open > self._most_open:
                yield from self._close_all()
        yield from self._close_all()

    def best_level(self, n_tokens: int) -> int:
        """Return the fill level of the best window for ``n_tokens`` tokens, or 0 for a new window.

        Removing one of n windows from a level changes the sum by 1 - 2n, and adding one to n by
        1 + 2n. Empty and full windows do not count. Ties are broken by the highest level.
        """
        source_counts = self._counts[: len(self._counts) - n_tokens]
        target_counts = self._counts[n_tokens:]
        removal_cost = np.where(
            source_counts > 0, 1 - 2 * source_counts, _INFEASIBLE_COST
        )
        insertion_cost = 1 + 2 * target_counts
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def _take(self, level: int) -> Window:
        if level == 0:
            return Window()
        self._counts[level] -= 1
        self._open -= 1
        return self._windows_at[level].pop()

    def _put(self, window: Window) -> None:
        self._counts[window.level] += 1
        self._open += 1
        self._windows_at[window.level].append(window)

    def _close_all(self) -> Iterator[Window]:
        """Flush all open windows.

        The emptiest windows are redistributed into the largest gaps as long as that saves a sequence.
        """
        underfilled: deque[Window] = deque()
        for level in np.repeat(np.arange(len(self._counts)), self._counts).tolist():
            if self._capacity - level >= self._smallest_filled_gap:
                underfilled.append(self._take(level))
            else:
                yield self._take(level)
        free_capacity = sum(self._capacity - window.level for window in underfilled)
        source_windows = [
            underfilled.popleft() for _ in range(free_capacity // self._capacity)
        ]
        for piece in (piece for window in source_windows for piece in window.pieces):
            while len(piece.ids):
                head, piece = piece.cut(self._capacity - underfilled[0].level)
                if underfilled[0].add(head).level == self._capacity:
                    yield underfilled.popleft()
        yield from underfilled
