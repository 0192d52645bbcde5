"""Write web pages to WARC archives with payload deduplication, and index those archives."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm import warc
from haulbook.operators.groups import repeat_rows
from haulbook.operators.summaries import union_by_name
from haulbook.sources.workspace import Scratch, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
BASE32_DIGITS = string.ascii_uppercase + "234567"


def write_page_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    chunk_bytes: int = warc.CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as
    a response record and the rest as revisit records. Null ids sort lowest and ties are broken by URL. Among exact
    duplicate rows, only one becomes the response. A null ``html`` is written as an empty payload and a null URL as
    ``about:blank``. Other columns are ignored, and empty input produces an empty manifest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page = F.struct("page_id", "url").alias("page")
    hashed = pages.select(
        page, payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1")
    )
    with Scratch(pages.sparkSession, "page-archive") as scratch:
        records = _with_headers(
            _flag_revisits(hashed, min_revisit_bytes, scratch), output_dir, date
        )
        return warc.write_archives(
            warc.split_into_chunks(records, chunk_bytes), output_dir
        )


def page_index(chunks: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per page.

    Sizes and digests are computed from the bytes actually read. A revisit inherits them from the response it refers
    to. The job fails if a computed digest does not match the digest declared in the record.
    """
    headers = F.col("headers")
    records = chunks.filter(
        F.col("is_last") & headers["warc-type"].isin("response", "revisit")
    ).select(
        "record_id",
        "bytes_so_far",
        "digest_so_far",
        headers["page-id"].cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-payload-digest"].alias("declared"),
    )
    records = materialize(records, "page-index")
    is_revisit = F.col("record_type") == "revisit"
    content = F.struct("page_id", "bytes_so_far", "digest_so_far").alias("content")
    responses = records.filter(~is_revisit)
    originals = responses.select(F.col("record_id").alias("original_id"), content)
    revisits = records.filter(is_revisit).join(originals, "original_id", "left")

    digest = F.col("content.digest_so_far")
    mismatch_error = F.raise_error(
        F.concat(F.lit("the payload does not match the digest of "), "record_id")
    )
    verified_digest = F.when(
        F.concat(F.lit("sha1:"), digest) == F.col("declared"), digest
    ).otherwise(mismatch_error)
    return (
        responses.select("*", content)
        .unionByName(revisits)
        .select(
            "page_id",
            F.col("content.bytes_so_far").alias("payload_bytes"),
            verified_digest.alias("payload_digest"),
            "record_type",
            F.when(is_revisit, F.col("content.page_id")).alias("refers_to"),
            "url",
        )
    )


def _flag_revisits(
    hashed: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add ``is_revisit``, which is null for unique payloads. Record types are chosen without shuffling payloads."""
    counts = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "page")
        .count()
    )
    groups = counts.groupBy("sha1").agg(
        F.max(F.struct("page", "count")).alias("last"), F.sum("count").alias("size")
    )
    originals = scratch.store(
        groups.filter("size > 1").selectExpr(
            "sha1", "last.page AS original", "last.count"
        )
    )
    flagged = hashed.join(originals, "sha1", "left").withColumn(
        "is_revisit", F.col("page") != F.col("original")
    )

    duplicates = originals.filter("count > 1").selectExpr(
        "sha1", "original AS page", "count - 1 AS surplus"
    )
    if duplicates.isEmpty():
        return flagged
    responses = scratch.store(
        hashed.join(duplicates, ["sha1", "page"], "left_semi")
    ).dropDuplicates(["sha1"])
    return union_by_name(
        [
            flagged.filter("is_revisit IS NOT FALSE OR count = 1"),
            responses.withColumn("is_revisit", F.lit(False)),
            repeat_rows(duplicates, "surplus").withColumn("is_revisit", F.lit(True)),
        ]
    )


def _original_uuid(output_dir: str) -> Column:
    """Derive the original response's UUID from the directory and payload digest, so revisits can compute it too."""
    md5_hex = F.md5(F.concat(F.lit(output_dir.encode()), "sha1"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _with_headers(records: DataFrame, output_dir: str, date: str) -> DataFrame:
    """Build the headers and return ``record_id``, ``head`` and ``payload``. Revisits get an empty payload."""
    is_revisit = F.col("is_revisit").eqNullSafe(True)
    response_payload = F.when(~is_revisit, F.col("payload"))
    payload = F.coalesce(response_payload, F.lit(b""))
    records = records.withColumn(
        "uuid",
        F.when(~F.col("is_revisit"), _original_uuid(output_dir)).otherwise(F.uuid()),
    )
    record_id = F.format_string("<urn:uuid:%s>", "uuid")
    url = F.replace(
        F.replace("page.url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length(response_payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.coalesce(url, F.lit(UNKNOWN_URL)),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), _encode_base32(F.col("sha1"))
            ),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(
                is_revisit, F.format_string("<urn:uuid:%s>", _original_uuid(output_dir))
            ),
            "Page-ID": F.col("page.page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header) + F.length(payload),
        },
    )
    return records.select(record_id, F.concat(warc_header, http_header), payload).toDF(
        "record_id", "head", "payload"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a binary header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _encode_base32(sha1: Column) -> Column:
    """Encode a SHA-1 digest as Base32, converting each five-byte group to eight characters."""
    groups = (
        F.lpad(F.conv(F.hex(F.substring(sha1, start, 5)), 16, 32), 8, "0")
        for start in range(1, 20, 5)
    )
    return F.translate(
        F.concat(*groups), (string.digits + string.ascii_uppercase)[:32], BASE32_DIGITS
    )
