"""Tests that WARC archives round-trip losslessly and use the layout other readers expect."""

import io
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.warc import read_archive, read_warc, resolve_revisits, write_warc

# All pages and URLs are synthetic.
HTML_TEMPLATE = (
    f"<html><head><title>{generate_text(0, 150)}</title></head><body>{{}}</body></html>"
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def round_trip(spark, rows, folder) -> list[tuple]:
    write_warc(pages(spark, rows).repartition(3), str(folder))
    restored_df = resolve_revisits(read_warc(spark, str(folder)), "payload")
    return tuples(
        restored_df.select("page_id", "url", "payload", "record_type", "refers_to")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> bytes:
    folder = tmp_path_factory.mktemp("warc")
    rows = [
        (n, f"https://example.org/{n}", HTML_TEMPLATE.format(generate_text(n, 20)))
        for n in range(300)
    ]
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_warc(
        pages(spark, rows).coalesce(1),
        str(folder),
        captured_at=captured_at,
        sample_records=30,
    )
    (archive_path,) = folder.glob("*.warc.zst")
    return archive_path.read_bytes()


def test_archive_has_dictionary_frame_and_one_frame_per_record(archive):
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    dictionary_end = 8 + int.from_bytes(archive[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(archive[8:dictionary_end])
    remaining = archive[dictionary_end:]
    records = []
    while remaining:
        frame_params = zstandard.get_frame_parameters(remaining)
        assert (
            frame_params.has_checksum
            and frame_params.dict_id == dictionary.dict_id() != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == 301 and b"WARC-Type: warcinfo" in records[0]
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert len(archive) < sum(len(zstandard.compress(record)) for record in records) / 3


def test_rejects_truncated_archive(archive):
    with pytest.raises(ValueError, match="cut short"):
        list(read_archive(io.BytesIO(archive[:-20])))


def test_large_duplicates_become_revisits_of_highest_page_id(spark, at_scale, tmp_path):
    # The size threshold is in bytes: 500 two-byte characters reach it, but 999 bytes do not.
    large_html, small_html = "é" * 500, "s" * 999
    rows = [(n, "u", large_html) for n in range(100)] + [
        (100, "u", small_html),
        (101, "u", small_html),
    ]
    expected = [(n, "u", large_html.encode(), "revisit", 99) for n in range(99)]
    expected += [
        (n, url, html.encode(), "response", None) for n, url, html in rows[99:]
    ]
    assert_same_rows(
        round_trip(spark, [*rows, rows[0], rows[99]], tmp_path),
        [*expected, expected[0], expected[99]],
    )


def test_edge_case_pages_round_trip_as_documented(spark, tmp_path):
    # These values deliberately mimic WARC record boundaries and header fields.
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    long_html = generate_text(1, 700_000)
    rows = [
        (-1, None, None),
        (2, "a b\r\nWARC-Type: x", warc_like_html),
        (3, "", long_html),
        (4, "ü\xa0", ""),
    ]
    assert_same_rows(
        round_trip(spark, [*rows, (None, "u", "no id")], tmp_path / "odd 100% ü"),
        [
            (-1, "about:blank", b"", "response", None),
            (2, "a%20b%0D%0AWARC-Type:%20x", warc_like_html.encode(), "response", None),
            (3, "", long_html.encode(), "response", None),
            (4, "ü\xa0", b"", "response", None),
        ],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path) == []
