import gzip
import hashlib
from random import Random

import pytest
from pyspark.errors import PythonException

from meterhouse import plain_sql
from meterhouse.llm import queries, warc
from meterhouse.llm.tables import SCHEMAS
from meterhouse.sources.tables import literal_table
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import row_multiset, random_text, with_clashing_columns

LARGE_TEXT = random_text(Random(0), 40_000)
# Synthetic pages: duplicates on both sides of the revisit size threshold, and text mimicking a WARC record.
PAGES = [
    (1, "http://a.example/", LARGE_TEXT),
    (9, None, LARGE_TEXT),
    (4, "http://b.example/é", LARGE_TEXT),
]
PAGES += [
    (2, "http://c.example/\r\nWARC-Type: x", None),
    (3, "", ""),
    (-5, "u", "é" * 500),
]
PAGES += [(6, "u", "é" * 500), (7, "u", "x" * 999), (8, "u", "x" * 999)]
PAGES += [(10, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")]
THIRD_PARTY_WARC_HEADER = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\n"
)
THIRD_PARTY_WARC_HEADER += b"Content-Length: 5\r\n\r\nhello\r\n\r\n"


def make_warc_chunks(spark, pages):
    pages_df = with_clashing_columns(
        literal_table(spark, pages, SCHEMAS["pages"]).coalesce(2)
    )
    return warc.to_chunks(warc.build_page_records(pages_df), 4096)


@pytest.mark.parametrize("pages", [PAGES, []])
def test_round_trip_matches_plain_sql(spark, tmp_path, pages):
    pages_df = literal_table(spark, pages, SCHEMAS["pages"])
    pages_df.coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(plain_sql.load_statement("archived_pages"), str(tmp_path))
    assert_same_table(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_out_of_order_chunks_round_trip_with_running_digests(spark, tmp_path):
    shuffled_chunks = make_warc_chunks(spark, PAGES).orderBy("data")
    manifest = warc.write_archives(
        shuffled_chunks, f"{tmp_path}/with space", archive_bytes=500
    )
    chunks = (
        warc.read_chunks(manifest, 10_000)
        .filter("source_id = 9")
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(row.data for row in chunks) == LARGE_TEXT.encode()
    assert [row.is_last for row in chunks] == [False] * (len(chunks) - 1) + [True]
    for row in chunks:
        assert len(row.data) <= 10_000
        assert (
            row.running_digest
            == hashlib.sha1(LARGE_TEXT.encode()[: row.running_bytes]).hexdigest()
        )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(LARGE_TEXT.encode()) == 1 and decompressed.count(
        b"\r\nWARC-Type: "
    ) == len(PAGES)


def test_handles_null_and_duplicate_ids_and_ignores_orphan_files(spark, tmp_path):
    pages = [
        (None, None, LARGE_TEXT),
        (1, "u", LARGE_TEXT),
        (1, "u", LARGE_TEXT),
        (1, "u", "other"),
    ]
    (tmp_path / "from-a-lost-task.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC_HEADER)
    )
    manifest = warc.write_archives(
        make_warc_chunks(spark, pages), str(tmp_path), in_order=True
    )
    records = warc.summarise_records(warc.read_chunks(manifest))
    expected = [(None, "revisit", "1", True), *[("1", "response", None, True)] * 3]
    actual = records.select("source_id", "record_type", "refers_to_source", "intact")
    assert row_multiset(actual) == row_multiset(expected)


def test_reads_third_party_archives_up_to_corruption(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC_HEADER * 2)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC_HEADER)
        + gzip.compress(THIRD_PARTY_WARC_HEADER)[:40]
    )
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    rows = warc.read_chunks(warc.find_archives(spark, str(tmp_path))).collect()
    actual = [
        (row.archive.rpartition("/")[2], row.url, row.data, bool(row.error))
        for row in rows
    ]
    expected = [
        (name, "a b", b"hello", False) for name in ["plain.warc"] * 2 + ["cut.warc.gz"]
    ]
    expected += [(name, None, None, True) for name in ("cut.warc.gz", "junk.warc")]
    assert row_multiset(actual) == row_multiset(expected)


def test_writer_rejects_record_with_missing_chunk(spark, tmp_path):
    with pytest.raises(PythonException, match="do not add up"):
        warc.write_archives(
            make_warc_chunks(spark, PAGES[:1]).filter("chunk_no != 2"), str(tmp_path)
        )


def test_reader_resumes_after_malformed_record(spark, tmp_path):
    # Deliberately corrupted: stray lines, a non-numeric Content-Length and an invalid Base32 digest.
    bad_length = THIRD_PARTY_WARC_HEADER.replace(
        b"Content-Length: 5", b"Content-Length: five"
    )
    bad_digest = THIRD_PARTY_WARC_HEADER.replace(
        b"warc-", b"WARC-Payload-Digest: sha1:%b\r\nwarc-" % (b"!" * 32)
    )
    records = [
        THIRD_PARTY_WARC_HEADER,
        b"stray\r\nlines\r\n",
        THIRD_PARTY_WARC_HEADER,
        bad_length,
        bad_digest,
        THIRD_PARTY_WARC_HEADER,
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    chunks = warc.read_chunks(warc.find_archives(spark, str(tmp_path)))
    actual = [bool(row.error) or row.data for row in chunks.collect()]
    assert actual == [b"hello", True, b"hello", True, b"hello", b"hello"]
    assert row_multiset(
        warc.summarise_records(chunks).select("intact")
    ) == row_multiset([(False,), *[(None,)] * 3])
