"""Test writing and reading WARC files. The pages, third-party archive and corruption are all synthetic."""

import gzip
import hashlib
import io
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds

from fleetmeter.llm import queries, queries_sql
from fleetmeter.llm.warc import archive_pages, read_archived_pages, read_warc
from fleetmeter.llm.warc_records import CorruptArchiveError, encode_record, read_records
from fleetmeter.llm.warc_source import WarcReader, WarcWriter
from tests.builders import at, create_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, nothing_broadcast, with_clashing_columns

RANDOM_BYTES = random.Random(1).randbytes(100_000)
NESTED_RECORDS = encode_record(
    {"WARC-Type": "resource"}, b"inner", False
) + encode_record({}, RANDOM_BYTES[:999], True)
BLOCKS = [b"", b"\r\n\r\n", NESTED_RECORDS, RANDOM_BYTES, b"last"]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: request\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Length: 3\r\n\r\nGET\r\n\r\n"
    b"WARC/1.0\nWARC-Type: response\nWARC-Date: 2024-01-01T00:01:00Z\nWARC-Target-URI: http://b.example/\n"
    b"Note: two\n  lines\nContent-Type: application/http\nContent-Length: 24\n\nHTTP/1.1 200 OK\r\n\r\nhello\n\n"
    b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Date: never\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def archive(form: str) -> bytes:
    records = [
        encode_record({"Number": str(n)}, block, form == "sized")
        for n, block in enumerate(BLOCKS)
    ]
    members = map(gzip.compress, records) if form == "members" else records
    return gzip.compress(b"".join(records)) if form == "whole" else b"".join(members)


def read_blocks(data: bytes, wanted) -> list[bytes]:
    records = read_records(io.BytesIO(data), 0, len(data))
    return [
        record.read_block()
        for record in records
        if int(record.headers["number"]) in wanted
    ]


def read_partitions_without_spark(
    directory: Path, *filters: ds.Filter, **options: str
) -> list[list[dict]]:
    """Return the rows of each partition by calling WarcReader directly, without a Spark session."""
    schema = pa.schema(
        {"record_id": pa.string(), "payload": pa.binary(), "error": pa.string()}
    )
    reader = WarcReader({"path": str(directory), **options}, schema)
    assert not reader.pushFilters(list(filters))
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("form", ["plain", "sized", "members", "whole"])
def test_any_block_subset_round_trips_and_truncated_file_raises(form):
    data = archive(form)
    for mask in range(1 << len(BLOCKS)):
        selected_indices = [index for index in range(len(BLOCKS)) if mask >> index & 1]
        assert read_blocks(data, selected_indices) == [
            BLOCKS[index] for index in selected_indices
        ]
        with pytest.raises(CorruptArchiveError):
            read_blocks(data[: len(data) // 2], selected_indices)


def test_skipped_payload_is_not_decompressed():
    corrupt_data = archive("sized").replace(RANDOM_BYTES[50_000:50_100], bytes(100))
    assert read_blocks(corrupt_data, [2, 4]) == [NESTED_RECORDS, b"last"]
    with pytest.raises(CorruptArchiveError, match="damaged gzip member"):
        read_blocks(corrupt_data, [3])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_splits_large_files_coalesces_small_files_and_ignores_uncommitted_writes(
    tmp_path, compression
):
    rows = [
        {
            "record_type": "resource",
            "record_id": f"{n:03}",
            "date": at(0),
            "payload": NESTED_RECORDS,
        }
        for n in range(300)
    ]
    options = {
        "path": str(tmp_path),
        "compression": compression,
        "fileBytes": "150000",
        "partitionBytes": "5000",
    }
    writer = WarcWriter(options)
    orphaned, aborted, committed = (
        writer.write(iter([pa.RecordBatch.from_pylist(rows)])) for _ in range(3)
    )
    writer.abort([aborted, None])
    writer.commit([committed])
    assert len(list(tmp_path.glob("part-*.starts"))) == 3 and len(
        list(tmp_path.glob("_*"))
    ) == len(orphaned.names)
    for min_partitions in (1, 12):
        partitions = read_partitions_without_spark(
            tmp_path,
            ds.EqualTo(("record_type",), "resource"),
            minPartitions=str(min_partitions),
        )
        actual = sorted(
            (row["record_id"], row["payload"])
            for partition in partitions
            for row in partition
        )
        assert actual == [(row["record_id"], NESTED_RECORDS) for row in rows]
        assert (
            abs(len(partitions) - min_partitions) <= min_partitions // 6
            and max(map(len, partitions)) < 1.3 * 300 / min_partitions
        )


def test_corrupt_file_raises_or_reports_error_after_valid_records(tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC + b"<html>\r\n\r\n")
    with pytest.raises(CorruptArchiveError, match="cut.warc: no WARC header"):
        read_partitions_without_spark(tmp_path)
    (rows,) = read_partitions_without_spark(tmp_path, onError="report")
    assert [row["payload"] for row in rows] == [
        b"GET",
        b"hello",
        b"",
        None,
    ] and "no WARC header" in rows[-1]["error"]


def test_header_predicate_pushdown_follows_sql_semantics(spark, tmp_path):
    (tmp_path / "foreign.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    pushdown_cases = {
        "NOT startswith(target_uri, 'http://a') AND record_type IN ('response', 'metadata')": [
            "response"
        ],
        "date < timestamp'2024-01-01 00:00:30Z' AND content_length >= 3": ["request"],
        "target_uri IS NULL AND NOT content_type <=> 'text/plain'": ["metadata"],
    }
    for predicate, expected in pushdown_cases.items():
        records_df = read_warc(spark, str(tmp_path), predicate)
        assert [
            record_type for (record_type,) in values(records_df, "record_type")
        ] == expected
        assert not re.search(
            r"\bFilter\b", records_df._jdf.queryExecution().executedPlan().toString()
        )

    records_df = read_warc(
        spark, str(tmp_path / "foreign.warc.gz"), "length(payload) > 0"
    )
    response_df = records_df.filter("record_type = 'response'")
    assert values(response_df, "date", "headers['note']", "payload") == [
        (60, "two lines", b"hello")
    ]
    assert (
        response_df.union(records_df.filter("record_type = 'request'")).count()
        == records_df.count()
        == 2
    )


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = "<p>\r\n\r\nWARC/1.1\r\n" * 400_000
    rows = [
        (n, f"http://a.example/{n}", large_html if n < 60 else small_html)
        for n in range(63)
    ]
    rows += [
        rows[0],
        rows[59],
        (None, None, large_html),
        (70, "a b\r\nWARC-Type: x", None),
    ]
    rows += [(71, "", ""), (72, "", long_text)]
    with nothing_broadcast(spark):
        archive_pages(create_pages_df(spark, rows), str(tmp_path), captured_at=at(0))
        pages = read_archived_pages(spark, str(tmp_path), with_payloads=True).collect()

    def build_expected(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 59)
            if html == large_html and page_id != 59
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
            payload,
        )

    actual = [(*page[:5], bytes(page.payload)) for page in pages]
    assert sorted(actual, key=repr) == sorted(
        (build_expected(page_id, html) for page_id, _, html in rows), key=repr
    )
    assert {page.url for page in pages} >= {
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20x",
        "",
        "http://a.example/7",
    }
    raw_warc = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        raw_warc.count(large_html.encode()) == 2
        and raw_warc.count(b"WARC-Refers-To-Date: 2024-01-01T00:00:00Z\r\n") == 61
    )


def test_empty_input_writes_archive_with_no_pages(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path / "archives"))
    assert read_archived_pages(spark, str(tmp_path / "archives")).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.page_archive(spark, data_dir).toArrow(),
        run_corpus_sql(data_dir, queries_sql.PAGE_ARCHIVE),
    )
