"""Tests for writing, reading and assembling web archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib

import pytest

from cartpath.llm import queries
from cartpath.llm.archives.captures import assemble_captures, resolve_revisits
from cartpath.llm.archives.pages import archive_pages
from cartpath.llm.archives.records import read_records

PAGES_SCHEMA = "page_id long, url string, html string, payload string, content string"


def expected_report(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    original_ids = {
        payloads[page_id]: page_id
        for page_id in sorted(payloads, key=lambda n: n or -1)
    }
    return {
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if original_ids[payload] == page_id
                else ("revisit", original_ids[payload])
            ),
            1,
            1,
        )
        for page_id, payload in payloads.items()
    }


def assert_report(spark, folder, pages):
    rows = queries.archived_pages(spark, str(folder)).collect()
    assert len(rows) == len(set(pages)) and set(map(tuple, rows)) == expected_report(
        pages
    )


def create_pages_df(spark, pages):
    return spark.createDataFrame(
        [(*page, "clash", "clash") for page in pages], PAGES_SCHEMA
    )


def record(kind, name, *headers, block=b""):
    lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <{name}>", *headers]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_sample_pages_round_trip(spark, sample_corpus, sample_rows):
    assert_report(spark, sample_corpus, sample_rows("pages", "page_id", "url", "html"))


def test_handles_edge_cases_payload_skew_and_column_collisions(spark, tmp_path):
    injected = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n日本"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nWARC-Type: x", injected),
    ]
    pages += [(4, "not a url", "é" * 2_000_000), (None, "http://b.example", injected)]
    pages += [(n, "http://c.example/?q", "<p>copy</p>") for n in range(10, 400)]
    pages += pages[-2:]
    create_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert_report(spark, tmp_path, pages)


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert_report(spark, tmp_path, [])


def test_archives_declare_correct_digests_and_deduplicate_large_payloads(
    spark, tmp_path
):
    folder = tmp_path / "web archives"
    pages = create_pages_df(
        spark,
        [
            (n, "http://a.example/x?y", "long page" if n < 3 else "tiny")
            for n in range(5)
        ],
    )
    archive_pages(pages, str(folder), revisit_bytes=5)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in folder.iterdir())
    assert (content.count(b"long page"), content.count(b"tiny")) == (1, 2)
    assert content.count(b"GET /x?y HTTP/1.1\r\nHost: a.example\r\n\r\n") == 5
    responses = (
        read_records(spark, str(folder)).where("record_type = 'response'").collect()
    )
    assert [row.declared_digest for row in responses] == [
        f"sha1:{row.payload_digest}" for row in responses
    ]
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(folder))


def test_resolves_links_in_both_directions_and_across_files(spark, tmp_path):
    link = "WARC-Concurrent-To: <{}>".format
    content_type = "Content-Type: application/http"
    body = b"HTTP/1.1 200 OK\r\nServer: one\r\n two\r\n\r\nbody"
    first = [
        record("warcinfo", "i"),
        record("response", "a", link("a-req"), content_type, block=body),
    ]
    first += [
        record("request", "b-req", link("b")),
        record("metadata", "both", link("a"), link("b")),
    ]
    second = [
        record("request", "a-req"),
        record("metadata", "a-meta", link("a-req")),
        first[1],
    ]
    second += [
        record("revisit", "b", "WARC-Refers-To: <a>"),
        record("request", "c-req", link("c")),
    ]
    second += [record("revisit", "d", "WARC-Refers-To: <elsewhere>")]
    (tmp_path / "one.warc").write_bytes(b"".join(first))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))

    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    ).selectExpr(
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
        "original.response.payload",
        "original.response.fields.server",
    )
    assert sorted(map(tuple, captures.collect())) == [
        ("<a>", "response", ["<a-req>"], ["<a-meta>", "<both>"], b"body", "one two"),
        ("<b>", "revisit", ["<b-req>"], ["<both>"], b"body", "one two"),
        ("<c>", None, ["<c-req>"], [], None, None),
        ("<d>", "revisit", [], [], None, None),
    ]


@pytest.mark.parametrize("hub", ["response", "warcinfo"])
def test_splits_capture_with_many_linked_records_across_rows(spark, tmp_path, hub):
    metadata = [record("metadata", n, "WARC-Concurrent-To: <hub>") for n in range(600)]
    revisit_record = record("revisit", "again", "WARC-Refers-To: <hub>")
    (tmp_path / "crowd.warc").write_bytes(
        b"".join([record(hub, "hub"), revisit_record, *metadata])
    )
    captures = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=100
    )

    revisit, *parts = resolve_revisits(captures).orderBy("capture_id", "part").collect()
    assert (revisit.part, revisit.original.capture_id, revisit.original.part) == (
        0,
        "<hub>",
        0,
    )
    assert [(row.capture_id, row.part) for row in parts] == [
        ("<hub>", n) for n in range(7)
    ]
    assert [row.part for row in parts if row.response] == (
        [0] if hub == "response" else []
    )
    assert max(len(row.metadata) for row in parts) < 150
    metadata_ids = sorted(entry.record_id for row in parts for entry in row.metadata)
    assert metadata_ids == sorted(f"<{n}>" for n in range(600))


def test_decodes_chunked_payloads_only_when_declared_and_complete(spark, tmp_path):
    chunked = b"4;note=x\r\nWiki\r\nA\r\n\r\n0\r\npedia\r\n0\r\nExpires: never\r\n\r\n"
    cases = {
        "whole": (b"Chunked", chunked, b"Wiki\r\n0\r\npedia"),
        "empty": (b"chunked", b"0\r\n\r\n", b""),
        "joined-already": (b"chunked", b"face\nto face", b"face\nto face"),
        "cut-off": (b"chunked", chunked[:22], chunked[:22]),
        "unannounced": (b"identity", chunked, chunked),
    }
    content_type = "Content-Type: application/http"
    header_template = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %s\r\n\r\n"
    records = (
        record("response", name, content_type, block=header_template % encoding + body)
        for name, (encoding, body, _) in cases.items()
    )
    (tmp_path / "chunks.warc").write_bytes(b"".join(records))
    payloads = dict(
        read_records(spark, str(tmp_path)).select("record_id", "payload").collect()
    )
    assert payloads == {f"<{name}>": payload for name, (_, _, payload) in cases.items()}


@pytest.mark.parametrize("damage", [slice(-8), slice(1, None)])
def test_corrupt_file_raises(spark, tmp_path, damage):
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "a", block=b"0123456789")[damage]
    )
    with pytest.raises(Exception, match="cut.warc has"):
        read_records(spark, str(tmp_path)).collect()
