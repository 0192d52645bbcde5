"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from haulbook.llm import jobs, warc, warc_format
from haulbook.llm.page_archive import write_page_archives, page_index
from tests.comparisons import sort_rows, collect_sorted_rows
from tests.llm.corpora import add_clashing_columns, prose, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_index_row(
    page_id, url, html, record_type="response", refers_to=None
) -> tuple:
    payload = (html or "").encode()
    return page_id, len(payload), digest(payload), record_type, refers_to, url


def make_warc_record(block: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"Content-Length: %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def test_job_round_trips_pages(spark, sample_data):
    pages = read_table_rows(sample_data, "pages", "page_id", "url", "html")
    max_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    expected = [
        (
            expected_index_row(*page)
            if max_id_by_html[page[2] or ""] == page[0]
            else expected_index_row(*page, "revisit", max_id_by_html[page[2] or ""])
        )
        for page in pages
    ]
    assert collect_sorted_rows(jobs.archived_pages(spark, sample_data)) == sort_rows(
        expected
    )


def test_handles_revisits_ties_and_edge_case_rows(spark, tmp_path):
    warc_like_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    long_html = prose(1, 400_000)
    expected = [
        (1, "a", warc_like_html, "revisit", 3),
        (3, "c", warc_like_html),
        (3, "c", warc_like_html, "revisit", 3),
        (3, "b", warc_like_html, "revisit", 3),
        (None, "d", warc_like_html, "revisit", 3),
        (4, "e", None, "revisit", 5),
        (5, "f", ""),
        (6, "g", long_html, "revisit", 7),
        (7, "ü", long_html),
        (None, "h", "alone"),
    ]
    rows = [row[:3] for row in expected] + [
        (8, None, "no url"),
        (9, "x\r\nPage-ID: 1", "broken url"),
    ]
    expected += [(8, "about:blank", "no url"), (9, "x%0D%0APage-ID: 1", "broken url")]
    pages = add_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "sha1", "page"
    )
    chunks = warc.read_archives(
        write_page_archives(pages, f"file:{tmp_path}/an archive", chunk_bytes=100_000),
        70_000,
    )
    assert collect_sorted_rows(page_index(chunks)) == sort_rows(
        expected_index_row(*row) for row in expected
    )


def test_small_payloads_are_not_deduplicated_and_records_are_well_formed(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (2, "b", "long"), (3, "c", "long")], PAGES_SCHEMA
    )
    manifest = write_page_archives(
        pages, str(tmp_path / "archive"), min_revisit_bytes=4
    ).collect()
    stream = io.BytesIO(
        b"".join(gzip.open(row.path.removeprefix("file:")).read() for row in manifest)
    )
    records = []
    while stream.readline() == b"WARC/1.1\r\n":
        fields = dict(
            line.decode().rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        fields["payload"] = stream.read(int(fields["Content-Length"])).partition(
            b"\r\n\r\n"
        )[2]
        assert stream.read(4) == b"\r\n\r\n"
        records.append(fields)
    records.sort(key=lambda fields: fields["Page-ID"])
    types_and_payloads = [
        (fields["WARC-Type"], fields["payload"]) for fields in records
    ]
    assert types_and_payloads == [
        ("response", b"x"),
        ("response", b"x"),
        ("revisit", b""),
        ("response", b"long"),
    ]
    assert (
        len({fields["WARC-Record-ID"] for fields in records})
        == sum(row.records for row in manifest)
        == 4
    )
    assert records[2]["WARC-Refers-To"] == records[3]["WARC-Record-ID"]


def test_archives_roll_over_and_chunks_include_running_digests(spark, tmp_path):
    payload = b"0123456789"
    rows = [
        (
            f"<{n}>",
            make_warc_record(payload, b"WARC-Record-ID: <%d>" % n)[: -len(payload) - 4],
            payload,
        )
        for n in range(3)
    ]
    records = spark.createDataFrame(
        rows, "record_id string, head binary, payload binary"
    ).coalesce(1)
    manifest = warc.write_archives(
        warc.split_into_chunks(records, 3), str(tmp_path / "archive"), archive_bytes=1
    )
    assert manifest.count() == 3
    columns = (
        "record_id",
        "chunk_number",
        "is_last",
        "data",
        "bytes_so_far",
        "digest_so_far",
    )
    assert collect_sorted_rows(warc.read_archives(manifest, 5), *columns) == [
        (
            f"<{n}>",
            chunk_number,
            end == 10,
            payload[end - 5 : end],
            end,
            digest(payload[:end]),
        )
        for n in range(3)
        for chunk_number, end in enumerate((5, 10))
    ]


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    payload_chunk = bytes(1 << 20)
    path = tmp_path / "large.warc.gz"
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (64 << 20)
    tracemalloc.start()
    with path.open("wb") as stream:
        chunks = (
            (
                chunk_number,
                chunk_number == 64,
                payload_chunk if chunk_number else header,
            )
            for chunk_number in range(65)
        )
        stream.writelines(data for data, _ in warc_format.compress_records(chunks, 1))
    with gzip.open(path) as stream:
        cumulative_bytes = [
            chunk.bytes_so_far for chunk in warc_format.read_chunks(stream, 1 << 20)
        ]
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_bytes[-1] == 64 << 20 and peak_memory < 8 << 20


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record(b"payload")[:-8],
        b"not an archive",
        b"WARC/1.1\r\nContent-Length: x\r\n\r\n",
    ],
)
def test_malformed_archive_raises(damaged):
    with pytest.raises(warc_format.MalformedArchiveError):
        list(warc_format.read_chunks(io.BytesIO(damaged), 4))


def test_page_index_raises_on_digest_mismatch(spark, tmp_path):
    path = tmp_path / "plain.warc"
    path.write_bytes(
        make_warc_record(
            b"x",
            b"WARC-Type: response",
            b"WARC-Record-ID: <1>",
            b"WARC-Payload-Digest: sha1:AAAA",
        )
    )
    with pytest.raises(PySparkException, match="digest of <1>"):
        page_index(
            warc.read_archives(spark.createDataFrame([(str(path),)], "path string"))
        ).collect()


def test_empty_input(spark, tmp_path):
    assert (
        page_index(
            warc.read_archives(
                write_page_archives(
                    spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
                )
            )
        ).count()
        == 0
    )
