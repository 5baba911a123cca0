"""Test WARC round trips, and test the fixity audit with injected corruption."""

import gzip
import io
import random
import shutil
from datetime import UTC, datetime

import pytest

from joulebook.llm import fixity, warc
from joulebook.llm.tables import CORPUS_SCHEMAS
from tests.llm.samples import EDGE_CASE_TEXTS, make_df_with_extra_columns
from tests.support import make_df, collect_rows

PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def record(number, size=3_000):
    block = random.Random(number).randbytes(size)
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:n:{number:04d}>\r\nContent-Length: {size}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


def write_replicas(base_dir, *replica_files):
    for index, files in enumerate(replica_files):
        (base_dir / f"copy {index}" / "2025").mkdir(parents=True)
        for name, content in files.items():
            (base_dir / f"copy {index}" / name).write_bytes(content)
    return [str(base_dir / f"copy {index}") for index in range(len(replica_files))]


def collect_findings(spark, replicas):
    rows = collect_rows(fixity.audit_replicas(spark, replicas))
    return sorted(
        (
            row["archive"],
            row["offset"],
            row["replica"],
            row["finding"],
            row["record_id"],
        )
        for row in rows
    )


def test_written_pages_are_readable_by_offset_and_replicas_are_identical(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n",
        random.Random(0).randbytes(3_000_000).hex(),
    ] * 2
    rows = [
        {
            "page_id": 1,
            "url": "http://a.example/\r\nForged: 1" if text else None,
            "html": text,
        }
        for text in texts
    ]
    pages = make_df_with_extra_columns(spark, rows, ["archive", "a.b"], PAGES_SCHEMA)
    archive_names = [
        row["archive"]
        for row in collect_rows(
            warc.write_archives(pages, f"{tmp_path}/a", CAPTURED_AT, 1_000)
        )
    ]
    blocks, record_ids = [], set()
    for name in archive_names:
        content = (tmp_path / "a" / name).read_bytes()
        for extent in warc.scan_archive(io.BytesIO(content), is_gzipped=True):
            blocks.append(
                gzip.decompress(content[extent.offset :][: extent.length]).partition(
                    b"\r\n\r\n"
                )[2][:-4]
            )
            record_ids.add(extent.fields["warc-record-id"])
            assert "forged" not in extent.fields
    assert sorted(blocks) == sorted((text or "").encode() for text in texts)
    assert len(record_ids) == len(texts) > len(archive_names) > 2

    shutil.copytree(tmp_path / "a", tmp_path / "b")
    expected = [(name, 0, None, "identical", None) for name in sorted(archive_names)]
    assert collect_findings(spark, [f"{tmp_path}/a", f"{tmp_path}/b"]) == expected
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{tmp_path}/a", CAPTURED_AT)


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_flipped_byte_affects_only_its_own_record(store):
    first, second, third = (store(record(number, 40)) for number in range(3))
    before = list(
        warc.scan_archive(io.BytesIO(first + second + third), store is gzip.compress)
    )
    for offset in range(len(second)):
        after = list(
            warc.scan_archive(
                io.BytesIO(first + flip_byte(second, offset) + third),
                store is gzip.compress,
            )
        )
        assert [old == new for old, new in zip(before, after, strict=True)] == [
            True,
            False,
            True,
        ]


def test_audit_reports_offset_and_replica_for_each_corruption_type(spark, tmp_path):
    uncompressed = b"".join(map(record, range(60)))
    record_size = len(record(0))
    gzip_members = [gzip.compress(record(number)) for number in range(3)]
    intact_files = {
        "2025/plain.warc": uncompressed,
        "zipped.warc.gz": b"".join(gzip_members),
        "same.warc": uncompressed,
        "lost.warc": record(7),
    }
    replica_0 = intact_files | {
        "2025/plain.warc": flip_byte(uncompressed, 30 * record_size + 500),
        "lost.warc": b"",
    }
    replica_1 = intact_files | {"2025/plain.warc": uncompressed[: 58 * record_size + 9]}
    replica_2 = intact_files | {
        "2025/plain.warc": uncompressed + record(60),
        "zipped.warc.gz": flip_byte(b"".join(gzip_members), 4_000),
    }
    assert collect_findings(
        spark, write_replicas(tmp_path, replica_0, replica_1, replica_2)
    ) == [
        ("2025/plain.warc", 30 * record_size, 0, "altered", "<urn:n:0030>"),
        ("2025/plain.warc", 58 * record_size, 1, "unreadable", "<urn:n:0058>"),
        ("2025/plain.warc", 59 * record_size, 1, "missing", "<urn:n:0059>"),
        ("2025/plain.warc", 60 * record_size, 2, "unexpected", "<urn:n:0060>"),
        ("lost.warc", 0, 0, "missing", "<urn:n:0007>"),
        ("same.warc", 0, None, "identical", None),
        ("zipped.warc.gz", len(gzip_members[0]), 2, "unreadable", "<urn:n:0001>"),
    ]


@pytest.mark.parametrize("n_sound", [1, 2])
def test_records_after_deleted_or_inserted_bytes_are_reported_as_moved(
    spark, tmp_path, n_sound
):
    gzip_members = [gzip.compress(record(number)) for number in range(60)]
    intact_archive = b"".join(gzip_members)
    record_offset = sum(map(len, gzip_members[:10]))
    head = intact_archive[: record_offset + 500]
    tail = intact_archive[record_offset + 500 :]
    corrupted_files = {
        "longer.warc.gz": head + b"stray" + tail,
        "shorter.warc.gz": head + tail[5:],
    }
    findings = collect_findings(
        spark,
        write_replicas(
            tmp_path,
            *[dict.fromkeys(corrupted_files, intact_archive)] * n_sound,
            corrupted_files,
        ),
    )
    assert [row for row in findings if row[3] != "moved"] == [
        (name, record_offset, n_sound, "unreadable", "<urn:n:0010>")
        for name in corrupted_files
    ]
    assert {row[4] for row in findings if row[3] == "moved"} == {
        f"<urn:n:{number:04d}>" for number in range(11, 60)
    }


def test_merkle_tree_traversal_reaches_only_records_in_corrupted_range(spark, tmp_path):
    uncompressed = b"".join(map(record, range(2_000)))
    record_size = len(record(0))
    replicas = write_replicas(
        tmp_path,
        {"a.warc": uncompressed},
        {"a.warc": flip_byte(uncompressed, 1_500 * record_size + 500)},
    )
    mismatched_leaves = collect_rows(
        fixity.find_mismatched_leaves(fixity.build_merkle_trees(spark, replicas), 2)
    )
    assert {row["offset"] // fixity.RANGE_BYTES[0] for row in mismatched_leaves} == {
        1_500 * record_size // fixity.RANGE_BYTES[0]
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            warc.write_archives(
                make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/a", CAPTURED_AT
            )
        )
        == []
    )
    assert collect_findings(spark, [f"{tmp_path}/a"] * 2) == []
