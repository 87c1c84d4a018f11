"""Read and write WARC files as tables of chunks, so no record has to fit in one row or allocation.

Each chunk row has ``record_id``, a zero-based ``chunk_no``, ``is_last``, the record's WARC
``headers`` and ``http_head``, and a slice of its payload in ``data``. Both reads and writes are
streamed. Tasks access files through Arrow filesystems, so the directory may be on a shared mount,
HDFS or an object store.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmtree.errors import InputError
from firmtree.filesystem import exists, is_complete, get_fs_and_path, require_path
from firmtree.llm import warc_stream
from firmtree.operators.joins import skew_join
from firmtree.scratch import materialize, measure

CHUNK_BYTES = 1 << 20

_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "headers", "http_head", "data"]
_READ_SCHEMA = """
    archive STRING, record_id STRING, chunk_no BIGINT, is_last BOOLEAN, headers MAP<STRING, STRING>,
    http_head BINARY, data BINARY, payload_bytes BIGINT, payload_digest STRING"""
_MANIFEST_SCHEMA = "name STRING, n_records BIGINT, n_bytes BIGINT"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2048


def page_chunks(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) to a chunked record dated ``captured_at``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the response, and the others become revisit
    records with no payload. Null ids sort lowest, and rows that match on all three columns produce
    identical records. A null or empty URL becomes ``about:blank``, and whitespace in URLs is
    escaped. Other columns are ignored. Payloads are shuffled only if there are too many duplicated
    payloads to broadcast their hashes.
    """
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    uri = F.regexp_replace(F.nullif("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(uri, F.lit("about:blank")).alias("uri"),
        content.alias("content"),
        # The WARC digest uses SHA-1, which has known collisions and is unsafe for deduplication.
        F.unhex(F.sha2(content, 256)).alias("content_key"),
    ).withColumn("page", F.struct("page_id", "uri"))
    originals = (
        hashed_pages.where(F.length("content") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    records = skew_join(
        hashed_pages, measure(originals.drop("copies")).for_join(), ["content_key"]
    )
    return _split_into_chunks(
        _to_warc_records(records, captured_at or datetime.now(UTC)), chunk_bytes
    )


def order_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a shuffle, as ``write_archives`` requires."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, directory: str, *, file_bytes: int = 1 << 30, gzip_level: int = 4
) -> None:
    """Stream chunks into ``archives/*.warc.gz``, of about ``file_bytes``, in the new ``folder``.

    The chunks of a record must follow each other within a partition. Every attempt of a task names
    its files anew, and Spark commits the list of them as the table ``manifest``. Files of a lost or
    repeated attempt are therefore never read. No chunks give no files.
    """
    spark = chunks.sparkSession
    if exists(spark, directory):
        raise InputError(f"There is already something at {directory}.")
    hadoop_fs, hadoop_path = get_fs_and_path(spark, f"{directory}/archives")
    hadoop_fs.mkdirs(hadoop_path)
    target_uri = _qualified_uri(spark, f"{directory}/archives")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _get_arrow_filesystem(target_uri)
        rows = _rows(batches)
        first_chunk = next(rows, None)
        while first_chunk:
            name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            with fs.open_output_stream(f"{root}/{name}", None, _BATCH_BYTES) as stream:
                n_records = n_bytes = 0
                while first_chunk and (n_bytes < file_bytes or not n_records):
                    warc_stream.write_record(stream, first_chunk, rows, gzip_level)
                    first_chunk, n_records, n_bytes = (
                        next(rows, None),
                        n_records + 1,
                        stream.tell(),
                    )
            yield pa.record_batch(
                {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    chunks.select(*_WRITE_COLUMNS).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{directory}/manifest")


def read_archives(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in ``directory`` as chunks, limited to those in its manifest if it has one.

    Each chunk also has its source ``archive``, plus the cumulative ``payload_bytes`` and base32
    SHA-1 ``payload_digest`` through that chunk. A record without a payload has one empty chunk.
    Each archive is read by a single task, and a corrupt archive fails the job.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_archive_chunks(archive: str) -> Iterator[dict]:
        fs, path = _get_arrow_filesystem(archive)
        with io.BufferedReader(fs.open_input_stream(path), 1 << 16) as stream:
            for chunk in warc_stream.read_chunks(stream, chunk_bytes):
                yield {"archive": archive, **chunk}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _to_record_batches(
                read_archive_chunks(row["archive"]), arrow_schema
            )

    archives = _list_archive_files(spark, directory)
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_partition, schema
    )


def summarize_pages(chunks: DataFrame) -> DataFrame:
    """Summarize chunks from ``read_archives`` into one row per response or revisit record.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` (the original response's page id), ``url`` and ``record_id``. If
    a revisit's response is missing from the input, the columns derived from it are null.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.where(
            F.col("is_last") & headers["WARC-Type"].isin("response", "revisit")
        ).select(
            headers["WARC-Page-ID"].try_cast("long").alias("page_id"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Target-URI"].alias("url"),
            F.coalesce(headers["WARC-Refers-To"], "record_id").alias("response_id"),
            "record_id",
            "payload_bytes",
            "payload_digest",
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    metadata = F.struct("payload_bytes", "payload_digest", "page_id")
    responses = (
        records.where(~is_revisit)
        .groupBy("response_id")
        .agg(F.max(metadata).alias("response"))
    )
    resolved_metadata = F.when(is_revisit, F.col("response")).otherwise(metadata)
    return skew_join(records, responses, ["response_id"]).select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
        "record_id",
    )


def _to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build ``headers``, ``http_head`` and ``payload`` for pages with an ``original`` column."""
    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    records = pages.select(
        "*",
        F.when(is_revisit, F.col("original")).alias("revisited"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("content")).alias("payload"),
        F.concat(F.lit(_HTTP_HEAD), F.length("content"), F.lit("\r\n\r\n")).alias(
            "http_head"
        ),
        F.sha1("content").alias("sha1"),
    )
    is_revisit = F.isnotnull("revisited")
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("revisited"))),
        "WARC-Refers-To-Target-URI": F.col("revisited.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("long") + F.length("payload"),
    }
    values = F.array(*(value.cast("string") for value in fields.values()))
    headers = F.map_from_arrays(F.lit(list(fields)), values)
    return records.select(
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        F.col("http_head").cast("binary"),
        "payload",
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_index = F.greatest(F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0))
    chunk_no = F.col("chunk_no")
    first_byte = (chunk_no * chunk_bytes + 1).cast("int")
    return records.select(
        "*", F.explode(F.sequence(F.lit(0), last_index)).alias("chunk_no")
    ).select(
        F.col("headers")["WARC-Record-ID"].alias("record_id"),
        chunk_no,
        (chunk_no == last_index).alias("is_last"),
        "headers",
        "http_head",
        F.col("payload").substr(first_byte, F.lit(chunk_bytes)).alias("data"),
    )


def _record_id(page: Column) -> Column:
    """Derive a name-based UUID from a page and its content, so task retries write the same id."""
    digest = F.md5(F.concat_ws(" ", F.hex("content_key"), page["uri"], page["page_id"]))
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten hex digits at a time."""
    groups = (
        F.lpad(F.conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _list_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    if not exists(spark, f"{directory}/manifest"):
        options = {"pathGlobFilter": "*.warc{,.gz}", "recursiveFileLookup": "true"}
        files = spark.read.load(require_path(spark, directory), "binaryFile", **options)
        return files.select(F.col("_metadata.file_path").alias("archive"))
    if not is_complete(spark, f"{directory}/manifest"):
        raise InputError(f"The archives in {directory} were not written to the end.")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    root = F.lit(_qualified_uri(spark, f"{directory}/archives"))
    return manifest.select(F.concat_ws("/", root, "name").alias("archive"))


def _qualified_uri(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = get_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping s3a and s3n to Arrow's s3."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        step = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pandas().to_dict("records")


def _to_record_batches(
    chunks: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for chunk in chunks:
        rows.append(chunk)
        size += len(chunk["data"])
        if size >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
