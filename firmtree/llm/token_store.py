"""Store a corpus as entropy-coded token ids, and read it back in parallel.

A store is a directory of two Parquet tables, so Spark handles commits, file splitting and pruning.

``segments``
    One row per range of documents, sorted by ``doc_id`` across files. A segment has one frequency
    table, computed over all its tokens, and a few independent rANS blocks that share it. A block
    holds whole documents with their ids and lengths, and checkpoints with checksums.
``index``
    The starting token offset of each partition. It is written last and marks the store as complete.

Using a frequency table per segment rather than per corpus lets a task tokenise its texts only once.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtree.errors import InputError
from firmtree.filesystem import is_complete
from firmtree.llm import rans
from firmtree.llm.batches import (
    WorkerCachedBroadcast,
    to_binary_array,
    lengths_to_offsets,
)
from firmtree.llm.corpus import DOCUMENT_KEY, select_with_document_key
from firmtree.llm.tokens import TextEncoder

_SEGMENT_SCHEMA = """
    first_doc_id BIGINT, last_doc_id BIGINT, n_tokens BIGINT, frequencies BINARY,
    blocks ARRAY<STRUCT<
        start BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, n_tokens BIGINT,
        checkpoints ARRAY<STRUCT<word_no BIGINT, states BINARY, checksum BIGINT>>, words BINARY
    >>"""
_INDEX_SCHEMA = "part INT, part_start BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

# Rows are already compressed and megabytes in size, so Parquet must check its size after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class _DocumentBatch(NamedTuple):
    """Consecutive documents beginning at token offset ``start`` within their partition."""

    start: int
    doc_ids: list[int | None]
    lengths: list[int]
    ids: np.ndarray


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    encoder: TextEncoder,
    *,
    block_tokens: int = 1 << 20,
    blocks_per_segment: int = 4,
) -> None:
    """Tokenise full texts and write the token ids to a new ``store_dir``, sorted by ``doc_id``.

    A block ends at the first document boundary at or past ``block_tokens``. Null or empty text is
    encoded as just the EOS token. Every row is stored: null ids sort first, and duplicate ids are
    ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = WorkerCachedBroadcast(spark, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_batches = _batch_documents(
            broadcast_encoder.get().documents(batches), block_tokens
        )
        while segment_batches := list(islice(doc_batches, blocks_per_segment)):
            yield pa.RecordBatch.from_pylist(
                [_encode_segment(segment_batches)], arrow_schema
            )

    # Break ties by input partition id to spread heavily duplicated rows over files and avoid skew.
    sort_cols = [*DOCUMENT_KEY, "origin"]
    keyed_docs = select_with_document_key(
        docs, F.spark_partition_id().alias("origin"), "text"
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs = sorted_docs.select(F.col("doc_id").cast("long"), "text")
    segments = sorted_docs.mapInArrow(encode, schema).withColumn(
        "part", F.spark_partition_id()
    )
    segments.write.options(**_FILE_OPTIONS).parquet(f"{store_dir}/segments")
    partition_sizes = dict(
        sorted(
            _read_segments(spark, store_dir).groupBy("part").sum("n_tokens").collect()
        )
    )
    partition_starts = [0, *accumulate(partition_sizes.values())][:-1]
    index = pa.table({"part": list(partition_sizes), "part_start": partition_starts})
    spark.createDataFrame(index, _INDEX_SCHEMA).coalesce(1).write.parquet(
        f"{store_dir}/index"
    )


def read_tokens(
    spark: SparkSession, store_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents in a store, or only those in the inclusive id range ``between``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the token
    ``ids`` as little-endian 32-bit integers. A corrupt block fails the job.
    """
    if not is_complete(spark, f"{store_dir}/index"):
        raise InputError(f"There is no complete token store at {store_dir}.")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from _decode_documents(
                    batch.slice(row_idx, 1).to_pylist()[0], between
                )

    segments = _read_segments(spark, store_dir)
    if between:
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        segments = segments.where(
            (last_id >= between[0]) & (first_id.isNull() | (first_id <= between[1]))
        )
    # The index is small enough to broadcast: one row per partition of the job that wrote the store.
    index = F.broadcast(spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index"))
    blocks = segments.join(index, "part").select(
        "part_start", "frequencies", F.inline("blocks")
    )
    return blocks.mapInArrow(decode, _DOCUMENT_SCHEMA)


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"part INT, {_SEGMENT_SCHEMA}").parquet(
        f"{store_dir}/segments"
    )


def _batch_documents(
    documents: Iterable[tuple[int | None, np.ndarray]], target_tokens: int
) -> Iterator[_DocumentBatch]:
    start = 0
    doc_ids = []
    token_arrays = []
    n_tokens = 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        token_arrays.append(ids)
        n_tokens += len(ids)
        if n_tokens >= target_tokens:
            yield _DocumentBatch(
                start,
                doc_ids,
                list(map(len, token_arrays)),
                np.concatenate(token_arrays),
            )
            start = start + n_tokens
            doc_ids = []
            token_arrays = []
            n_tokens = 0
    if token_arrays:
        yield _DocumentBatch(
            start, doc_ids, list(map(len, token_arrays)), np.concatenate(token_arrays)
        )


def _encode_segment(doc_batches: list[_DocumentBatch]) -> dict:
    table = rans.FrequencyTable.fit([batch.ids for batch in doc_batches])
    return {
        "first_doc_id": doc_batches[0].doc_ids[0],
        "last_doc_id": doc_batches[-1].doc_ids[-1],
        "n_tokens": sum(len(batch.ids) for batch in doc_batches),
        "frequencies": table.to_bytes(),
        "blocks": [
            (*metadata, *rans.encode(ids, table)) for *metadata, ids in doc_batches
        ],
    }


def _decode_documents(
    row: dict, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    """Decode a block's requested documents, which are contiguous because their ids are sorted."""
    doc_indices = [
        i
        for i, doc_id in enumerate(row["doc_ids"])
        if between is None
        or (doc_id is not None and between[0] <= doc_id <= between[1])
    ]
    if not doc_indices:
        return
    offsets = lengths_to_offsets(row["lengths"])[doc_indices[0] : doc_indices[-1] + 2]
    checkpoints = [rans.Checkpoint(**checkpoint) for checkpoint in row["checkpoints"]]
    block = rans.Block(row["n_tokens"], checkpoints, row["words"])
    table = rans.FrequencyTable.from_bytes(row["frequencies"])
    ids = rans.decode(block, table, int(offsets[0]), int(offsets[-1]))
    yield pa.record_batch(
        {
            "doc_id": pa.array([row["doc_ids"][i] for i in doc_indices], pa.int64()),
            "start": row["part_start"] + row["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets - offsets[0]).cast(pa.binary()),
        }
    )
