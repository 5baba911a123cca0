"""Tests for loading, validating, fingerprinting and exporting CSV files."""

import hashlib
import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest

from joulebook.plans import ingestion
from joulebook.plans.cleaning import scope_filter
from joulebook.schema import NULL_TOKENS, SOURCE_COLUMNS, source_column_names
from joulebook.sources.csv_export import export_csv, read_export
from joulebook.sources.csv_files import REQUIRED_HEADERS
from joulebook.sources.history import read_history
from joulebook.sources.tables import read_reports
from tests import plain
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_df,
    collect_rows,
    read_table_rows,
)

# Synthetic CSV files with deliberately malformed content.
EDGE_CASE_FILES = [
    "",
    "\r\n\n",
    "City\n",
    '\N{ZERO WIDTH NO-BREAK SPACE}"City",YearBuilt\r\n\r\n"A, ""B""\r\nC",1985.0\r\nD\\,1985.5',
    "City,City,Unheard\nfirst,second,x\ntoo,few\ntoo,many,by,one\n,,\n",
    'City\n""\n"NA"\n NA\n \n""""\n',
    "OSEBuildingID,DataYear\n9223372036854775807,2147483647\n9223372036854775808,2147483648\n"
    "9007199254740993,-2147483648\n 6.1E+9 ,1e-400000\n9007199254740993.5,1e400000\n",
    "DefaultData,Latitude\nTRUE,1d\nyes,inf\n true,-0.0\nfAlSe,1e-3\n",
    'Comments,City\n"' + 'say ""hi"",\n' * 5000 + '",Long\n',
    'PropertyName,City\n5" pipe,Stray\nnext,Fine\n',
]


@pytest.fixture(scope="module")
def deliveries(small_dir):
    metadata = {
        "portfolio": "odd",
        "file_name": "odd.csv",
        "received_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    edge_cases = [
        {**metadata, "delivery_id": -index, "csv_text": text}
        for index, text in enumerate(EDGE_CASE_FILES)
    ]
    return read_table_rows(small_dir, "report_files") + edge_cases


@pytest.fixture(scope="module")
def data_dir(small_dir, deliveries, tmp_path_factory):
    directory = tmp_path_factory.mktemp("files")
    append_table_file(directory, "report_files", deliveries)
    shutil.copy(f"{small_dir}/source_columns.parquet", directory)
    return str(directory)


def test_ingestion_casts_records_and_quarantines_rejects(
    spark, data_dir, deliveries, workspace
):
    expected = [
        record for delivery in deliveries for record in plain.parse_delivery(delivery)
    ]
    assert_same_rows(
        ingestion.ingest_report_files(spark, data_dir, workspace.root),
        expected,
        tolerance=0,
    )
    rejected_df = workspace.read("records").where("NOT accepted AND delivery_id <= 0")
    assert sorted(
        map(
            tuple,
            rejected_df.select("delivery_id", "record_no", "rejected_text").collect(),
        )
    ) == [
        (-4, 2, "too,few"),
        (-4, 3, "too,many,by,one"),
    ]


def test_rejected_records_are_listed(spark, data_dir, deliveries):
    expected = {}
    for delivery in deliveries:
        header, records = plain.parse_csv(delivery["csv_text"])
        malformed = {
            n: record
            for n, record in enumerate(records, start=1)
            if len(record) != len(header)
        }
        expected |= {
            (delivery["delivery_id"], record_no): record
            for record_no, record in malformed.items()
        }
    rejected = ingestion.rejected_records(spark, data_dir).collect()
    assert {
        (r.delivery_id, r.record_no): plain.parse_csv(r.rejected_text)[0]
        for r in rejected
    } == expected


def test_every_delivery_is_validated(spark, data_dir, deliveries):
    types = {column.header: column.data_type for column in SOURCE_COLUMNS}
    expected = []
    for delivery in deliveries:
        header, records = plain.parse_csv(delivery["csv_text"])
        accepted = [record for record in records if len(record) == len(header)]
        fields = [
            (r[header.index(name)], types[name])
            for r in accepted
            for name in types
            if name in header
        ]
        missing_headers = ",".join(
            name for name in REQUIRED_HEADERS if name not in header
        )
        expected.append(
            {
                "delivery_id": delivery["delivery_id"],
                "missing_headers": missing_headers,
                "n_unknown": sum(name not in types for name in header),
                "n_accepted": len(accepted),
                "n_rejected": len(records) - len(accepted),
                "n_unreadable": sum(
                    f not in NULL_TOKENS and plain.cast_field(f, t) is None
                    for f, t in fields
                ),
                "usable": bool(accepted) and not missing_headers,
            }
        )
    assert_same_rows(ingestion.validate_report_files(spark, data_dir), expected)


def test_fingerprints_match_iff_contents_match(spark, data_dir, deliveries):
    fingerprints = {
        row["delivery_id"]: row
        for row in collect_rows(ingestion.content_fingerprints(spark, data_dir))
    }
    pairs = set()
    for delivery in deliveries:
        records = [
            tuple(record[name] for name in source_column_names())
            for record in plain.parse_delivery(delivery)
        ]
        assert fingerprints[delivery["delivery_id"]]["n_rows"] == len(records)
        pairs.add(
            (
                frozenset(Counter(records).items()),
                fingerprints[delivery["delivery_id"]]["fingerprint"],
            )
        )
    assert (
        len({content for content, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
        == len(pairs)
    )
    assert len(pairs) < len(deliveries)


def test_csv_directory_is_unioned_by_header_name(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "a.csv").write_text(
        "OSEBuildingID,City\n1,Café\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("YearBuilt,OSEBuildingID\n1990,99\n")
    (tmp_path / "notes.txt").write_text("OSEBuildingID\n5\n")
    loaded_df = ingestion.ingest_report_files(spark, "", csv_dir=str(tmp_path))
    rows = loaded_df.select("building_id", "city", "year_built").collect()
    assert sorted(map(tuple, rows)) == [(1, "Café", None), (99, None, 1990)]


def test_read_reports_accepts_single_csv_file(spark, tmp_path):
    text = 'YearBuilt,Unheard,Comments,PropertyGFABuilding(s)\n1985.0,x,"a ""b""\nc", 12 \nN/A,y,null,many\n'
    (tmp_path / "download.csv").write_text(text)
    expected = plain.parse_delivery({"delivery_id": 0, "csv_text": text})
    reports_df = read_reports(spark, str(tmp_path / "download.csv"))
    assert_same_rows(
        reports_df.selectExpr(
            "0 AS delivery_id", "report_id AS record_no", *source_column_names()
        ),
        expected,
    )


@pytest.mark.parametrize("range_bytes", [61, 10**6])
def test_load_csv_file_is_independent_of_split_size(
    spark, tmp_path, workspace, range_bytes
):
    # Synthetic file with multiline fields, an unescaped quote and records with the wrong field count.
    long_field = '"' + '1,x\r\n\n"",""\n' * 30 + '"'
    records = [
        "plain,1,a",
        f"{long_field},2,b",
        "too,few",
        '5" pipe,3,"\n"',
        '"x\n",4,"y\n",more',
    ]
    records += ["", "é,,\\", '"",5,""']
    header = '\N{ZERO WIDTH NO-BREAK SPACE}\n"Comments",YearBuilt,City\r\n'
    text = header + "\r\n".join(records) + "\n" + "\n".join(records)
    (tmp_path / "a [1].csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    try:
        loaded_df = ingestion.load_csv_file(
            spark, str(tmp_path / "a [1].csv"), workspace.root
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    file_metadata = {"file_hash": hashlib.md5(text.encode()).hexdigest(), "n_rows": 10}
    expected = [
        record | file_metadata
        for record in plain.parse_delivery({"delivery_id": 0, "csv_text": text})
    ]
    assert_same_rows(loaded_df.selectExpr("0 AS delivery_id", "*"), expected)
    rejected = dict(
        workspace.read("download")
        .where("NOT accepted")
        .select("record_no", "rejected_text")
        .collect()
    )
    assert rejected == {3: records[2], 5: records[4], 10: records[2], 12: records[4]}


def test_job_records_csv_input_in_history_only_when_changed(spark, tmp_path, workspace):
    for text in ("", "City,Unheard\nA,1\nshort\n", "City,Unheard\nA,1\nshort\n"):
        (tmp_path / "download.csv").write_text(text)
        scope_filter(spark, str(tmp_path / "download.csv"), workspace.root)
    history_df = read_history(workspace).where(
        "loaded_by != '' AND file_name = 'download.csv'"
    )
    actual = history_df.select("entry_no", "status", "n_rows", "n_columns").collect()
    assert sorted(map(tuple, actual)) == [(1, "created", 0, 0), (2, "modified", 1, 2)]


def test_missing_input_raises_file_not_found(spark, tmp_path, workspace):
    with pytest.raises(FileNotFoundError, match="report_files"):
        ingestion.ingest_report_files(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No CSV files"):
        ingestion.ingest_report_files(spark, "", csv_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_reports(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError, match="export"):
        read_export(workspace, "export")


def test_csv_export_round_trips(spark, workspace, tmp_path):
    texts = [
        'a,"b"',
        '"',
        '""',
        'end\\"',
        "\\",
        " pad\t",
        "a\r\nb",
        "a\rb",
        "\n",
        "007",
        "Café ≥",
        "#x",
        '"\n",',
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    rows = [
        {
            "text": text,
            "id": index,
            "x": numbers[index % len(numbers)],
            "flag": [True, None][index % 2],
        }
        for index, text in enumerate([*texts, *NULL_TOKENS, None])
    ]
    export_csv(
        workspace,
        "export",
        make_df(spark, rows, "text string, id bigint, x double, flag boolean"),
    )
    expected = [
        {**row, "text": row["text"] if row["text"] in texts else None} for row in rows
    ]
    assert_same_rows(read_export(workspace, "export"), expected, tolerance=0)

    csv_text = "".join(path.read_text("utf-8") for path in tmp_path.rglob("part-*.csv"))
    assert '"text","id","x","flag"\n' in csv_text
    assert '"007","9","",""\n' in csv_text
    (entry,) = read_history(workspace).collect()
    assert (entry.n_rows, entry.n_columns, entry.status) == (len(rows), 4, "created")
