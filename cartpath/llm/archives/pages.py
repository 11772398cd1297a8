"""Archiving a table of web pages, with each distinct payload stored once."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.archives.records import (
    format_header_fields,
    serialize_record,
    write_records,
)
from cartpath.plans.scratch import materialize

PAGE_ID_FIELD = "page-id"

# The standard's name for a revisit whose payload equals that of an earlier response.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The digits of base 32 as ``conv`` writes them, and as RFC 4648 does.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 0,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Among equal payloads
    of at least ``revisit_bytes``, the largest ``page_id`` gets the response and the others revisit
    it. The metadata record holds the id, and like the request is concurrent to the response.

    A null ``html`` is empty, a null ``url`` is ``about:blank``, and a null id counts as smallest.
    Record ids derive from a row's content, so repeated rows are read back as one capture. Pages of
    any length are stored whole, and an empty table leaves an empty folder.
    """
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    described = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        described.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max(_page_struct()).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    captures = (
        described.join(materialize(originals), "content", "left")
        .withColumn("sha1", F.sha1("payload"))
        .withColumns(
            {
                "digest": _hex_to_base32("sha1"),
                "id": _record_id("response", _page_struct()),
            }
        )
    )
    write_records(
        captures.select(_build_capture_records(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")),
        folder,
    )


def _build_capture_records(date: str) -> Column:
    """The three records of a capture."""
    page, original = _page_struct(), F.col("original")
    is_revisit = original.isNotNull() & ~original.eqNullSafe(page)

    def record(
        kind: Column | str, own_id: Column, headers: dict, block: Column
    ) -> Column:
        common = {
            "WARC-Record-ID": own_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
        }
        return serialize_record({"WARC-Type": kind, **common, **headers}, block)

    def companion(kind: str, content_type: str, block: Column) -> Column:
        headers = {"WARC-Concurrent-To": F.col("id"), "Content-Type": content_type}
        return record(kind, _record_id(kind, page), headers, block)

    def url_part(name: str) -> Column:
        return F.nullif(F.try_parse_url("url", F.lit(name)), F.lit(""))

    request_line = F.format_string(
        "GET %s HTTP/1.1", F.coalesce(url_part("FILE"), F.lit("/"))
    )
    request = _build_http_header(request_line, {"Host": url_part("HOST")})
    response_head = _build_http_header(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id("response", original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    response_headers = {
        **{name: F.when(is_revisit, value) for name, value in revisit_headers.items()},
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
    }
    kind = F.when(is_revisit, "revisit").otherwise("response")
    metadata = format_header_fields({PAGE_ID_FIELD: F.col("page_id")})
    return F.array(
        companion("request", "application/http; msgtype=request", request),
        record(kind, F.col("id"), response_headers, F.concat(response_head, body)),
        companion("metadata", "application/warc-fields", metadata),
    ).alias("records")


def _build_http_header(start_line: Column, fields: dict[str, Column | str]) -> Column:
    return F.concat_ws(
        "\r\n", start_line, format_header_fields(fields), F.lit("")
    ).cast("binary")


def _record_id(kind: str, page: Column) -> Column:
    """A name-based UUID for one record of a page with this row's payload."""
    name = F.concat_ws(
        " ", F.lit(kind), page["page_id"].cast("string"), "content", page["url"]
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(hex_digest: str) -> Column:
    """Forty hexadecimal digits in base32, ten of them making eight."""
    groups = (
        F.conv(F.substring(hex_digest, at, 10), 16, 32) for at in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _page_struct() -> Column:
    return F.struct("page_id", "url")
