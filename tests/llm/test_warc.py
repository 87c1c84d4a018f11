"""Tests for reading and writing WARC archives in bounded-size chunks. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.llm import warc
from firmtree.llm.corpus import SCHEMAS
from firmtree.llm.warc_stream import ArchiveError, read_chunks, write_record
from tests.support import collect_multiset

LONG_HTML = "<p>é𠀋</p>\r\n\r\nWARC/1.1\r\n" * 300
PAGES = [
    (1, "https://example.org/a", LONG_HTML),
    (9, "https://example.org/b c\r\nWARC-Type: x", LONG_HTML),
    (None, None, LONG_HTML),
    (2, "", None),
    (3, "https://example.org/é", ""),
    (4, "https://example.org/d", "twice"),
    (4, "https://example.org/d", "twice"),
    (4, "https://example.org/d", "x" * 1000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    conflicting_cols = dict.fromkeys(
        ["content", "headers", "page", "record_id"], F.lit("extra")
    )
    return (
        spark.createDataFrame(rows, SCHEMAS["pages"])
        .withColumns(conflicting_cols)
        .coalesce(2)
    )


def read_page_summaries(spark, folder):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=333)
    return collect_multiset(warc.summarize_pages(chunks_df).drop("url", "record_id"))


@pytest.fixture
def written(spark, tmp_path):
    folder = tmp_path / "a crawl é"
    chunks_df = warc.page_chunks(pages(spark, PAGES), chunk_bytes=500)
    warc.write_archives(chunks_df, str(folder), file_bytes=600)
    return folder


@pytest.mark.usefixtures("either_size")
def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, written):
    long = (len(LONG_HTML.encode()), digest(LONG_HTML.encode()))
    empty = (0, digest(b""))
    assert read_page_summaries(spark, written) == {
        (1, *long, "revisit", 9): 1,
        (9, *long, "response", None): 1,
        (None, *long, "revisit", 9): 1,
        (2, *empty, "revisit", 3): 1,
        (3, *empty, "response", None): 1,
        (4, 5, digest(b"twice"), "response", None): 2,
        (4, 1000, digest(b"x" * 1000), "response", None): 1,
    }


def test_output_conforms_to_warc_format(written):
    files = list(written.glob("archives/*.warc.gz"))
    type_counts = Counter()
    remaining = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        payload = remaining[:size].split(b"\r\n\r\n", 1)[1]
        assert (version, remaining[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        else:
            assert payload == b"" and "WARC-Profile" in fields
        type_counts[fields["WARC-Type"]] += 1
        remaining = remaining[size + 4 :]
    assert len(files) > 2 and type_counts == {"response": 5, "revisit": 3}


def test_chunks_have_running_digest_and_can_be_rewritten(spark, written, tmp_path):
    chunks_df = warc.read_archives(spark, str(written), chunk_bytes=1000)
    page_chunks = (
        chunks_df.filter(F.col("headers")["WARC-Page-ID"] == "9")
        .orderBy("chunk_no")
        .collect()
    )
    prefixes = list(accumulate(chunk.data for chunk in page_chunks))
    assert (
        prefixes[-1] == LONG_HTML.encode()
        and max(len(chunk.data) for chunk in page_chunks) == 1000
    )
    assert [chunk[-2:] for chunk in page_chunks] == [
        (len(prefix), digest(prefix)) for prefix in prefixes
    ]

    reversed_df = chunks_df.dropDuplicates(["record_id", "chunk_no"]).orderBy(
        F.desc("chunk_no")
    )
    warc.write_archives(
        warc.order_chunks_by_record(reversed_df), str(tmp_path / "copy")
    )
    assert (
        read_page_summaries(spark, tmp_path / "copy").keys()
        == read_page_summaries(spark, written).keys()
    )


def test_ignores_uncommitted_files_and_rejects_overwrite(spark, written):
    before = read_page_summaries(spark, written)
    # Simulate a partial file left behind by a lost executor.
    (written / "archives" / "00000-lost.warc.gz").write_bytes(b"cut off")
    assert read_page_summaries(spark, written) == before
    with pytest.raises(InputError, match="already"):
        warc.write_archives(warc.page_chunks(pages(spark, [])), str(written))


def test_reads_external_archives_without_manifest(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\ncontent-length: 3\r\n"
    )
    record += b"\r\nabc\r\n\r\n"
    (tmp_path / "plain 1.warc").write_bytes(record)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(record * 2))
    (tmp_path / "notes.txt").write_text("no archive")
    headers = {"WARC-Type": "resource", "X-Note": "a b", "Content-Length": "3"}
    chunks_df = warc.read_archives(spark, str(tmp_path)).select(
        "headers", "http_head", "data"
    )
    assert chunks_df.collect() == [(headers, None, b"abc")] * 3


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    chunks_df = warc.page_chunks(pages(spark, rows), min_revisit_bytes=3)
    warc.write_archives(chunks_df, str(tmp_path / "some"))
    assert {
        row[0]: row[-1]
        for row in read_page_summaries(spark, tmp_path / "some")
        if row[-1]
    } == {3: 4}
    warc.write_archives(warc.page_chunks(pages(spark, [])), str(tmp_path / "none"))
    assert not read_page_summaries(spark, tmp_path / "none")


def generate_chunks(count: int, size: int):
    common = {
        "record_id": "r",
        "headers": {"Content-Length": str(count * size)},
        "http_head": None,
    }
    for chunk_no in range(count):
        yield {
            **common,
            "chunk_no": chunk_no,
            "is_last": chunk_no == count - 1,
            "data": bytes(size),
        }


def test_large_record_streams_with_bounded_memory(tmp_path):
    chunks = generate_chunks(1024, 1 << 16)
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        write_record(stream, next(chunks), chunks, level=1)
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        size = max(chunk["payload_bytes"] for chunk in read_chunks(stream, 1 << 16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 2 << 20


def test_rejects_missing_chunks_and_corrupt_archives():
    first, _, third = generate_chunks(3, 1)
    with pytest.raises(ArchiveError, match="Chunk 1"):
        write_record(io.BytesIO(), first, iter([third]), level=1)
    # Synthetic archives that are deliberately malformed.
    for corrupt in (
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc",
    ):
        with pytest.raises(ArchiveError):
            list(read_chunks(io.BytesIO(corrupt), 2))
