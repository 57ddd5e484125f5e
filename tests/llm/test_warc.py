"""Test that pages round-trip through WARC archives regardless of how the files are split."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_df
from tunetie.llm.warc_reader import read_archives
from tunetie.llm.warc_records import encode_record
from tunetie.llm.warc_writer import page_id_of, write_archives

# Synthetic payload that looks like a WARC record.
FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: decoy\r\nContent-Length: 2\r\n\r\nhi"
PAGES = [
    (1, "http://a.example/", "<p>é😀</p>"),
    (9, "http://b.example/\r\nContent-Length: 0", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (-2, "", None),
    (3, "http://c.example/ü", ""),
    (4, "http://d.example/", FAKE_RECORD * 20),
    (4, "http://d.example/", FAKE_RECORD * 20),
    (5, "http://e.example/", random.Random(1).randbytes(600_000).hex()),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def resource(
    block: bytes, gzip_level: int | None, record_type: str = "resource"
) -> bytes:
    return encode_record({"WARC-Type": record_type}, block, gzip_level)


@pytest.mark.parametrize(
    ("gzip_level", "least", "originals"),
    [(6, 0, {1: 9, None: 9, -2: 3}), (None, 1, {1: 9, None: 9})],
)
def test_round_trip_with_revisits(spark, tmp_path, gzip_level, least, originals):
    output_dir = f"{tmp_path}/my archives é"
    written_count = write_archives(
        pages(spark, PAGES), output_dir, gzip_level=gzip_level, min_revisit_bytes=least
    )
    records = read_archives(spark, output_dir, split_bytes=100_000).select(
        *map(page_id_of, ["record_id", "refers_to"]),
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        stored = ("revisit", None) if page_id in originals else ("response", payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, originals.get(page_id), *stored, len(payload), digest)
        )
    assert written_count == len(PAGES) and to_multiset(records) == to_multiset(expected)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), output_dir)


def test_archives_are_standard_gzip_files(spark, tmp_path, nothing_fits_a_broadcast):
    write_archives(pages(spark, PAGES[:2]), f"{tmp_path}/out")
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\n") == 2
        and content.count("<p>é😀</p>\r\n\r\n".encode()) == 1
    )
    assert b"WARC-Target-URI: http://b.example/%0D%0AContent-Length:%200\r\n" in content


@pytest.mark.parametrize("split_bytes", [397, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    expected = []
    for name, level in (("plain.warc", None), ("stored.warc.gz", 0)):
        inner = resource(b"inner", level, "decoy")
        blocks = [
            inner * 8,
            b"",
            (inner * 2)[:-4],
            b"WARC/1.1\r\n" * 9,
            b"\x1f\x8b\x08" * 9,
            inner,
        ]
        (tmp_path / name).write_bytes(
            b"".join(resource(block, level) for block in blocks)
        )
        expected += [("resource", block) for block in blocks]
    records = read_archives(spark, str(tmp_path), split_bytes)
    assert to_multiset(records.select("record_type", "payload")) == to_multiset(
        expected
    )


def test_corrupt_records_are_never_silently_skipped(spark, tmp_path):
    # These files are corrupted on purpose.
    plain = resource(b"content", None)
    compressed = resource(b"content", 6)
    (tmp_path / "cut.warc.gz").write_bytes(compressed + compressed[:-3])
    (tmp_path / "garbled.warc").write_bytes(
        plain.replace(b"content", b"CONTENT") + plain
    )
    (tmp_path / "headless.warc").write_bytes(b"x" + plain)
    records = read_archives(spark, str(tmp_path), split_bytes=100, strict=False)
    truncated_rows = [(0, None), (len(compressed), "no whole record")]
    bad_digest_rows = [(0, "wrong block digest"), (len(plain), None)]
    assert to_multiset(records.select("offset", "damage")) == to_multiset(
        [*truncated_rows, *bad_digest_rows, (0, "no whole record")]
    )
    with pytest.raises(
        PythonException, match=f"no whole record at byte {len(compressed)}"
    ):
        read_archives(spark, f"{tmp_path}/cut.warc.gz").collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), f"{tmp_path}/out") == 0
    assert read_archives(spark, f"{tmp_path}/out").isEmpty()
