"""Test WARC round trips and per-record error reporting on synthetically corrupted archives."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from cupel.llm.warc import records_to_pages, read_archives, write_archives
from cupel.llm.warc_format import (
    compute_digest,
    format_record,
    read_records,
    start_archive,
)
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import START_TIME, collect_sorted_values

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-31T00:00:00Z",
}
VALID_RECORD = format_record(HEADERS, b"sound")


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return add_conflicting_columns(pages_df, "payload", "content", "refers_to")


def compress_to_frames(*records):
    dict_frame, compressor = start_archive([VALID_RECORD], level=3)
    return [dict_frame, *map(compressor.compress, records)]


def read_payloads_or_errors(*frames):
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(b"".join(frames)))
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "salted"]
)
def test_pages_round_trip_and_payloads_are_deduplicated(large, tmp_path, limits):
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        "é\r\n\r\nWARC/1.1\r\n\x00",
        prose(0, 200_000),
        *["<p>the same</p>"] * 40,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[7],
        rows[45],
        (None, None, htmls[7]),
        (-1, "http://example.org/a b\r\nWARC-Type: forged", "x"),
    ]
    folder = tmp_path / "with spaces, 100%"
    write_archives(
        make_pages_df(large, rows),
        str(folder),
        START_TIME,
        min_revisit_bytes=5,
        **limits,
    )
    actual = records_to_pages(read_archives(large, str(folder), strict=True)).collect()

    def make_expected_row(page_id, _url, html):
        payload = (html or "").encode()
        record_fields = (
            (None, "revisit", 45)
            if page_id in range(6, 45)
            else (html or "", "response", None)
        )
        return (
            page_id,
            *record_fields,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    assert Counter((row.page_id, *row[2:]) for row in actual) == Counter(
        make_expected_row(*row) for row in rows
    )
    urls = {row.page_id: row.url for row in actual}
    assert (urls[0], urls[None]) == (rows[0][1], "about:blank")
    assert urls[-1] == "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert {file.read_bytes()[:4] for file in folder.iterdir()} == {
        struct.pack("<I", 0x184D2A5D)
    }
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(large, rows), str(folder), START_TIME)


def test_empty_input_writes_no_records(large, tmp_path):
    write_archives(make_pages_df(large, []), str(tmp_path / "out"), START_TIME)
    assert read_archives(large, str(tmp_path / "out")).isEmpty()


def test_handles_compressed_uncompressed_or_missing_dictionary():
    dict_frame, frame = compress_to_frames(VALID_RECORD)
    raw_dict = zstandard.decompress(dict_frame[8:])
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert (
        read_payloads_or_errors(dict_frame, frame, skippable_frame, frame)
        == [b"sound"] * 2
    )
    assert read_payloads_or_errors(
        dict_frame[:4], struct.pack("<I", len(raw_dict)), raw_dict, frame
    ) == [b"sound"]
    assert read_payloads_or_errors(zstandard.compress(VALID_RECORD)) == [b"sound"]
    assert "ictionary" in read_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "missing: warc-date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -4"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (
            format_record(
                {**HEADERS, "WARC-Payload-Digest": compute_digest(b"other")}, b"sound"
            ),
            "warc-payload-digest",
        ),
        (
            format_record(
                {**HEADERS, "WARC-Block-Digest": compute_digest(b"other")}, b"sound"
            ),
            "warc-block-digest",
        ),
    ],
)
def test_invalid_record_does_not_affect_adjacent_records(record, complaint):
    before, error, after = read_payloads_or_errors(
        *compress_to_frames(VALID_RECORD, record, VALID_RECORD)
    )
    assert before == after == b"sound"
    assert complaint in error


def test_reader_resumes_after_corrupt_frame_unless_strict(large, tmp_path):
    dict_frame, frame = compress_to_frames(VALID_RECORD)
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    (tmp_path / "damaged.warc.zst").write_bytes(
        b"".join([dict_frame, corrupt_frame, b"?" * 20_000, frame, frame[:-3]])
    )
    actual = collect_sorted_values(
        read_archives(large, str(tmp_path)), "offset", "payload", "error"
    )
    assert [payload for _, payload, _ in actual] == [None, b"sound", None]
    assert "checksum" in actual[0][2] and "cut off" in actual[2][2]
    with pytest.raises(PythonException, match=f"at byte {len(dict_frame)}"):
        read_archives(large, str(tmp_path), strict=True).collect()
