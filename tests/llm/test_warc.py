"""WARC archive tests. The pages and the deliberately corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from daybook.llm import queries, warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_values


def make_pages(spark, htmls, ids=None, urls=None):
    docs_df = make_documents(spark, htmls, ids, url=urls or [None] * len(htmls))
    return with_conflicting_columns(
        docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"}),
        "payload",
        "archive",
    )


def round_trip(pages_df, output_dir, min_payload_bytes=0):
    manifest_df = warc.write_archives(pages_df, str(output_dir / "whole files"))
    warc.normalise_archives(
        manifest_df,
        str(output_dir / "indexed 100%"),
        warc.plan_revisits(manifest_df, min_payload_bytes),
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, str(output_dir / "indexed 100%"))
    )


def expected_records(htmls):
    first_id_by_payload, expected = {}, {}
    for page_id, html in sorted(htmls.items()):
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )
    return expected


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_edge_case_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    large_html = random.Random(0).randbytes(1_500_000).hex()
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        large_html,
        large_html,
        *["<p>copy</p>"] * 30,
    ]
    records_df = round_trip(make_pages(spark, htmls), tmp_path).selectExpr(
        "page_id", "* EXCEPT (page_id)"
    )
    actual = collect_by_id(
        records_df, "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert actual == expected_records(dict(enumerate(htmls)))
    for page_id, payload in collect_by_id(records_df, "payload").items():
        assert payload.decode() == (
            (htmls[page_id] or "") if actual[page_id][2] == "response" else ""
        )

    assert [
        len(list(iter_gzip_members(path.read_bytes())))
        for path in (tmp_path / "whole files").iterdir()
    ] == [1, 1, 1]
    members = [
        member
        for path in (tmp_path / "indexed 100%").glob("*.gz")
        for member in iter_gzip_members(path.read_bytes())
    ]
    assert len(members) == len(htmls) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )


def test_small_payloads_duplicate_rows_and_null_ids_remain_response_records(
    spark, tmp_path
):
    urls = ["http://a.example/é x\r\nWARC-Type: revisit", *[None] * 5]
    records_df = round_trip(
        make_pages(
            spark,
            ["long", "long", "long", "long", "s", "s"],
            [1, 1, 2, None, 3, 4],
            urls,
        ),
        tmp_path,
        2,
    )
    assert collect_rows(records_df, "page_id", "refers_to") == [
        (1, None),
        (1, None),
        (2, 1),
        (3, None),
        (4, None),
        (None, None),
    ]
    assert set(collect_values(records_df, "url")) == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(make_pages(spark, []), tmp_path).collect() == []


def test_normalises_external_archive_idempotently_and_names_truncated_file_in_error(
    spark, tmp_path
):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n line\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    resource = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: a:b\r\nContent-Length: 2\r\n\r\n\xff\x00\r\n\r\n"

    def normalise(filename, data):
        (tmp_path / filename).write_bytes(gzip.compress(data))
        return warc.normalise_archives(
            spark.sql("SELECT ? AS archive", [str(tmp_path / filename)]),
            str(tmp_path / "out"),
        )

    assert [
        normalise("sound.warc.gz", warcinfo + resource).first().n_records
        for _ in range(2)
    ] == [2, 2]
    with pytest.raises(
        Exception, match="cut.warc.gz: the archive ends inside a record"
    ):
        normalise("cut.warc.gz", warcinfo + resource[:-5])
    assert len(list((tmp_path / "out").iterdir())) == 2
    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "url = 'a:b'"
    )
    assert collect_rows(
        warc.read_records(filtered_index_df), "record_type", "payload"
    ) == [("resource", b"\xff\x00")]


def test_query_returns_expected_records_on_sample_data(spark, data_dir):
    htmls = {row["page_id"]: row["html"] for row in read_sample_rows(data_dir, "pages")}
    actual = collect_by_id(
        queries.archived_pages(spark, data_dir),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == expected_records(htmls)
