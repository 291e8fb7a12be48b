"""Tests for WARC archives: lossless round trips, files from other writers, and corrupt files."""

import io
import struct
from random import Random

import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.records import columns, tuples
from wardlake.llm.warc import (
    ArchiveError,
    frames,
    page_id_of,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wardlake.llm.warc.records import format_record, labelled_digest, parse_record
from wardlake.sources.scratch import materialize


def make_warc_record(index: int) -> bytes:
    payload = generate_prose(Random(index), 80).encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:example:{index}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{index}",
        "WARC-Payload-Digest": labelled_digest(payload),
    }
    return format_record(headers, payload)


RECORDS = [make_warc_record(index) for index in range(200)]
DICTIONARY = frames.train_dictionary(RECORDS)
FRAMES = [
    frames.create_compressor(DICTIONARY, 3).compress(record) for record in RECORDS[:3]
]


def make_pages_df(spark, rows: list[tuple]):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark, table)


def read_record_contents(archive: bytes, max_bytes: int = 10_000) -> list[bytes | None]:
    decoded_frames = frames.read_frames(archive, max_bytes)
    return [
        None if isinstance(content, ArchiveError) else content
        for *_, content in decoded_frames
    ]


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spread_spark, tmp_path
):
    rng = Random(1)
    html_pages = [
        generate_prose(rng, 100) if i % 3 else "<p>a third of all pages"
        for i in range(300)
    ]
    html_pages += [None, "", "é😀\0\r\n\r\nWARC/1.1\r\n", generate_prose(rng, 300_000)]
    rows = [(i, f"https://example.org/{i}", html) for i, html in enumerate(html_pages)]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_pages_df(spread_spark, rows).repartition(2),
        str(archive_dir),
        archive_bytes=40_000,
    )

    payloads = [(html or "").encode() for html in html_pages]
    response_id_by_payload = {payload: i for i, payload in enumerate(payloads)}
    expected = [
        (
            (i, url, len(payload), "response", None, payload)
            if response_id_by_payload[payload] == i
            else (
                i,
                url,
                len(payload),
                "revisit",
                response_id_by_payload[payload],
                None,
            )
        )
        for (i, url, _), payload in zip(rows, payloads)
    ]
    selected_columns = (
        "url",
        "payload_bytes",
        "record_type",
        page_id_of("refers_to"),
        "payload",
    )
    records_df = read_archives(spread_spark, str(archive_dir))
    assert tuples(records_df, page_id_of("record_id"), *selected_columns) == expected
    resolved_df = resolve_revisits(materialize(records_df))
    assert tuples(resolved_df, page_id_of("record_id"), "payload") == list(
        enumerate(payloads)
    )

    archives = [path.read_bytes() for path in archive_dir.glob("*.warc.zst")]
    assert len(archives) > 2
    decompressed = b""
    for archive in archives:
        magic_number, size = struct.unpack_from("<II", archive)
        assert magic_number == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        decompressed += decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
    assert decompressed.count(b"WARC-Record-ID") == len(rows)


def test_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    rows = [(1, None, "tiny"), (2, "a b\r\nc", "tiny"), (None, "", "large")]
    rows += [(-3, "u", "large"), (-3, "u", "large"), (4, "u", "large")]
    write_archives(
        make_pages_df(spark, rows), str(tmp_path / "odd"), revisit_from_bytes=5
    )
    records_df = read_archives(spark, str(tmp_path / "odd"))
    assert tuples(
        records_df, page_id_of("record_id"), "url", page_id_of("refers_to")
    ) == [
        (None, "about:blank", None),
        *[(-3, "u", 4)] * 2,
        (1, "about:blank", None),
        (2, "a%20b%0D%0Ac", None),
        (4, "u", None),
    ]
    write_archives(make_pages_df(spark, []), str(tmp_path / "empty"))
    assert read_archives(spark, str(tmp_path / "empty")).isEmpty()


def test_resolve_revisits_preserves_rows_and_leaves_unmatched_payloads_null(spark):
    records_df = columns(
        spark,
        offset=list(range(7)),
        record_type=[*["response"] * 3, *["revisit"] * 3, None],
        payload_digest=["twice", "twice", None, "twice", "lost", None, None],
        payload=[b"a", b"a", b"b", None, None, None, None],
    )
    resolved_df = resolve_revisits(records_df)
    assert resolved_df.columns == records_df.columns
    expected = [b"a", b"a", b"b", b"a", None, None, None]
    assert tuples(resolved_df, "offset", "payload") == list(enumerate(expected))


def test_dictionary_may_be_uncompressed_compressed_or_absent():
    uncompressed_frame = struct.pack("<II", 0x184D2A5D, len(DICTIONARY)) + DICTIONARY
    extension_frame = struct.pack("<II", 0x184D2A5F, 3) + b"abc"
    for dictionary_frame in (
        uncompressed_frame,
        frames.build_dictionary_frame(DICTIONARY),
    ):
        assert (
            read_record_contents(dictionary_frame + extension_frame.join(FRAMES))
            == RECORDS[:3]
        )
    assert read_record_contents(b"".join(map(zstandard.compress, RECORDS))) == RECORDS
    assert read_record_contents(b"") == []


def test_reader_recovers_after_corrupt_frame():
    dictionary_frame, (first, second, third) = (
        frames.build_dictionary_frame(DICTIONARY),
        FRAMES,
    )
    bit_flipped = second[:40] + bytes([second[40] ^ 1]) + second[41:]
    for corrupt_frame in (
        bit_flipped,
        second[:-9],
        b"junk",
        zstandard.compress(b"0" * 10**6),
    ):
        assert read_record_contents(
            dictionary_frame + first + corrupt_frame + third
        ) == [RECORDS[0], None, RECORDS[2]]
    assert read_record_contents(dictionary_frame + first + second[:-1]) == [
        RECORDS[0],
        None,
    ]
    assert (
        read_record_contents(first)
        == read_record_contents(dictionary_frame[:-1])
        == [None]
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date: 2024", b"WARC-Date: last", "warc-date cannot be"),
        (b"WARC-Date", b"X-Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"X-Target", "warc-target-uri is missing"),
        (b"WARC-Type: resource", b"WARC-Type: a\r\nwarc-type: b", "repeated"),
        (b"WARC-Type:", b"WARC Type", "not a header field"),
        (b"Content-Length: ", b"Content-Length: 1", "Content-Length of"),
        (b"Content-Length: ", b"Content-Length: -", "content-length cannot be"),
        (b".\r\n\r\n", b".\r\n\r\n" + RECORDS[1], "Content-Length of"),
        (b".\r\n\r\n", b"!\r\n\r\n", "warc-block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "warc-payload-digest"),
        (b"\r\n\r\n", b"\r\n", "does not end"),
    ],
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORDS[0].replace(old, new))


def test_headers_support_line_folding_and_are_case_insensitive():
    record = parse_record(RECORDS[0].replace(b"WARC-Type: ", b"warc-TYPE:\r\n\t"))
    assert record == parse_record(RECORDS[0])


def test_corrupt_record_raises_when_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORDS[0])
    corrupt_frame = zstandard.compress(RECORDS[1][:-1])
    (tmp_path / "a.warc.zst").write_bytes(valid_frame + corrupt_frame + valid_frame)
    with pytest.raises(Exception, match=f"a.warc.zst at byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert tuples(records_df.selectExpr("offset", "error IS NULL", "record_id")) == [
        (0, True, "<urn:example:0>"),
        (len(valid_frame), False, None),
        (len(valid_frame + corrupt_frame), True, "<urn:example:0>"),
    ]
