"""Test web archives: round trips, compatibility with Python's ZIP reader, and handling of corrupt packages."""

import base64
import gzip
import hashlib
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.archives.reader import find_packages, read_index, read_records
from tallyhouse.llm.archives.records import format_record, parse_record
from tallyhouse.llm.archives.writer import DEFAULT_CAPTURE_TIME, write_packages
from tallyhouse.llm.archives.zip_directory import ArchiveError, list_members, read_lines
from tallyhouse.llm.storage import open_file
from tests.llm.corpus import in_order, random_text, sorted_rows
from tests.support import LARGE_INPUT_CONF, settings

WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nPK\x05\x06"
PAGES = [
    (1, "https://www.example.org/a?b", "<p>same</p>"),
    (9, "https://example.org/new\r\nline é", "<p>same</p>"),
    (9, "https://example.org/again", "<p>same</p>"),
    (None, "https://example.net", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "no scheme", WARC_LIKE_TEXT),
    (None, "https://example.com/long", random_text(0, 100_000)),
]


def pages(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows],
        "page_id long, url string, html string, digest string",
    )


def write_third_party_package(path, index_name, archive_compression=zipfile.ZIP_STORED):
    """Write a package as another tool might: uncompressed records, string offsets, and a compressed index."""
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:a\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    entry = {
        "url": "urn:a",
        "filename": "a.warc",
        "offset": "7",
        "length": str(len(record)),
    }
    index = f'!meta 0 {{"format": "cdxj"}}\nurn:a 2020 {json.dumps(entry)}'.encode()
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", b"padding" + record, archive_compression)
        content = (
            gzip.compress(index[:40]) + gzip.compress(index[40:])
            if index_name.endswith(".gz")
            else index
        )
        package.writestr(f"indexes/{index_name}", content, zipfile.ZIP_DEFLATED)


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    packages_df = write_packages(
        pages(spark, PAGES).coalesce(2), str(tmp_path), max_bytes=700
    )
    records_df = read_records(read_index(packages_df), range_bytes=500)
    types_and_refs = [
        ("revisit", 9),
        ("response", None),
        ("response", None),
        ("revisit", 9),
        ("revisit", 3),
    ]
    expected = []
    for (page_id, _, html), (record_type, refers_to) in zip(
        PAGES, types_and_refs + [("response", None)] * 3
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                digest,
                None if refers_to else html or "",
            )
        )
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "string(payload)",
    )
    assert sorted_rows(records_df, *columns) == in_order(expected)

    filtered_df = read_records(read_index(packages_df).filter("url like '%line%'"))
    assert sorted_rows(filtered_df, "url") == [
        ("https://example.org/new%0D%0Aline%20%C3%A9",)
    ]

    package_rows = packages_df.collect()
    assert len(package_rows) > 2 and sum(row.records for row in package_rows) == len(
        PAGES
    )
    for row in package_rows:
        with zipfile.ZipFile(row.package) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_small_payloads_skip_deduplication_and_empty_input_yields_no_records(
    spark, tmp_path
):
    packages_df = write_packages(
        pages(spark, PAGES[:6]), str(tmp_path / "some"), min_revisit_bytes=1
    )
    assert sorted_rows(
        read_records(read_index(packages_df)).filter("record_type = 'revisit'"),
        "page_id",
    ) == [(1,), (None,)]
    assert (
        read_records(
            read_index(write_packages(pages(spark, []), str(tmp_path / "none")))
        ).collect()
        == []
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "a.zip"
    contents = {"tiny": b"x", "dir/é.txt": b"one\ntwo\n" * 50, "empty": b""}
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"a comment with PK\x05\x06 inside" * 3
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    with open_file(str(path)) as file:
        members = list(list_members(file))
        assert {
            member.name: file.read_at(member.size, member.offset) for member in members
        } == contents
        assert list(read_lines(file, members[1])) == [b"one", b"two"] * 50


def test_reads_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "plain.wacz", "index.cdx")
    write_third_party_package(tmp_path / "zipped.wacz", "index.cdx.gz")
    records_df = read_records(read_index(find_packages(spark, str(tmp_path))))
    assert (
        sorted_rows(records_df, "url", "record_type", "string(payload)")
        == [("urn:a", "resource", "hello")] * 2
    )


def test_error_names_archive_that_does_not_support_range_reads(spark, tmp_path):
    write_third_party_package(
        tmp_path / "deflated.wacz", "index.cdx", zipfile.ZIP_DEFLATED
    )
    with pytest.raises(
        PythonException, match="deflated.wacz: a.warc is missing, compressed"
    ):
        read_index(find_packages(spark, str(tmp_path))).collect()


def test_detects_corrupt_packages_and_records(tmp_path):
    write_third_party_package(tmp_path / "a.wacz", "index.cdx")
    for corrupted in (
        b"",
        Path(tmp_path / "a.wacz").read_bytes()[:-5],
        Path(tmp_path / "a.wacz").read_bytes()[9:],
    ):
        with pytest.raises(ArchiveError):
            list(list_members(pa.BufferReader(corrupted)))
    page = {"page_id": 1, "url": "u", "payload": b"payload", "is_revisit": False}
    record = gzip.decompress(format_record(page, DEFAULT_CAPTURE_TIME)[0])
    for corrupted in (
        record.replace(b"\npayload", b"\nPayload"),
        record[:-9],
        record[3:],
    ):
        with pytest.raises(ArchiveError):
            parse_record(corrupted)


def test_revisits_match_reference_and_skewed_payload_is_spread_across_packages(
    spark, tmp_path
):
    rng, max_id_by_payload = random.Random(0), {}
    rows = [
        (page_id, "urn:a", rng.choice(["error", "é" * rng.randrange(60)]))
        for page_id in range(-200, 200)
    ]
    for page_id, _, html in rows:
        max_id_by_payload[html if len(html.encode()) >= 4 else page_id] = page_id
    originals = [
        (page_id, max_id_by_payload.get(html, page_id)) for page_id, _, html in rows
    ]
    expected = [
        (
            (page_id, "response", None)
            if page_id == original_id
            else (page_id, "revisit", original_id)
        )
        for page_id, original_id in originals
    ]
    with settings(
        spark,
        LARGE_INPUT_CONF
        | {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 8,
        },
    ):
        packages_df = write_packages(
            pages(spark, rows).coalesce(2), str(tmp_path), min_revisit_bytes=4
        )
    assert max(sorted_rows(packages_df, "records")) < (140,)
    assert sorted_rows(
        read_records(read_index(packages_df)), "page_id", "record_type", "refers_to"
    ) == in_order(expected)
