"""Tests for reading and parsing raw exports. The malformed lines are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from staypower.plans import intake
from staypower.sources import schemas
from staypower.sources.exports import describe_files, parse_export, read_export
from staypower.sources.tables import read_table, create_local_df
from tests.odd_tables import HEADER
from tests.support import collect_sorted_rows, write_export_files

EXPECTED_STATUSES = {
    b"1,A,Mug,2,1/2/2011 3:04,2.5,7,France": "ok",
    b",,,,,,,": "ok",
    b'"","","","","","","",""': "ok",
    b'1,A,Mug,"-000000002","02/29/2012 23:59","-0.001","7.0",France': "ok",
    b"1,A,Mug,2,3/13/2011 2:30,2.5,7,France": "ok",
    b" ": "bad_fields",
    b"1,A,Mug,2,1/2/2011 3:04,2.5,7": "bad_fields",
    b"1,A,Mug,2,1/2/2011 3:04,2.5,7,France,": "bad_fields",
    b'1,A,"Mug",2,1/2/2011 3:04,2.5,7,France,': "bad_fields",
    b'1,A,"Mug,2,1/2/2011 3:04,2.5,7,France': "bad_fields",
    b'1,A,5" Mug,2,1/2/2011 3:04,2.5,7,France': "bad_fields",
    b'1,A,"Mug" ,2,1/2/2011 3:04,2.5,7,France': "bad_fields",
    HEADER: "bad_quantity",
    b"1,A,Mug, 2,1/2/2011 3:04,2.5,7,France": "bad_quantity",
    b"1,A,Mug,1000000000,1/2/2011 3:04,2.5,7,France": "bad_quantity",
    b"1,A,Mug,2\x85,1/2/2011 3:04,2.5,7,France": "bad_quantity",
    b"1,A,Mug,2,2/29/2011 3:04,x,x,France": "bad_date",
    b"1,A,Mug,2,1/2/2011 24:00,2.5,7,France": "bad_date",
    b"1,A,Mug,2,1/2/2011 3:60,2.5,7,France": "bad_date",
    b"1,A,Mug,2,1/2/2011 3:4,2.5,7,France": "bad_date",
    b"1,A,Mug,2,1/2/11 3:04,2.5,7,France": "bad_date",
    b"1,A,Mug,2,2011-01-02 03:04,2.5,7,France": "bad_date",
    b"1,A,Mug,2,1/2/2011 3:04,.5,x,France": "bad_price",
    b"1,A,Mug,2,1/2/2011 3:04,12345678,7,France": "bad_price",
    b"1,A,Mug,2,1/2/2011 3:04,2.5,7.5,France": "bad_customer",
    b"1,A,Mug,2,1/2/2011 3:04,2.5,1234567890123456789,France": "bad_customer",
}


def create_export_df(spark, raw_lines):
    numbered_lines = enumerate([HEADER, *raw_lines], start=1)
    return create_local_df(
        spark,
        [("shop.csv", line_no, raw_line) for line_no, raw_line in numbered_lines],
        schemas.EXPORT_LINES,
    )


def test_status_reports_first_validation_failure(spark):
    parsed = (
        parse_export(create_export_df(spark, EXPECTED_STATUSES))
        .orderBy("line_no")
        .collect()
    )
    assert (
        dict(zip(EXPECTED_STATUSES, (row.status for row in parsed), strict=True))
        == EXPECTED_STATUSES
    )


def test_fields_are_decoded_and_unquoted_but_not_trimmed(spark):
    raw_line = b'007, a ,"Caf\xe9, ""red"" \\",-2,1/2/2011 3:04,2.555,17850.0,""'
    row = (
        parse_export(create_export_df(spark, [raw_line]))
        .select(*schemas.INVOICE_COLUMNS)
        .first()
    )
    assert tuple(row) == (
        "007",
        " a ",
        'Café, "red" \\',
        -2,
        datetime(2011, 1, 2, 3, 4),
        Decimal("2.555"),
        17850,
        None,
    )


def test_large_quoted_field_is_not_truncated(spark):
    raw_line = b'1,A,"' + b'x,""' * 100_000 + b'",2,,2.5,7,France'
    assert (
        parse_export(create_export_df(spark, [raw_line])).first().description
        == 'x,"' * 100_000
    )


def test_malformed_lines_are_quarantined_with_raw_bytes(spark, tmp_path):
    intake.parse_and_quarantine(
        create_export_df(spark, [b"", b"caf\xe9", b",,,,,,,"]), str(tmp_path)
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        ("shop.csv", 3, b"caf\xe9", "bad_fields")
    ]


def test_line_numbers_are_preserved_across_file_splits(
    spark, configure, odd_dir, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    export_df = read_export(spark, str(write_export_files(odd_dir, tmp_path)))
    assert collect_sorted_rows(export_df) == collect_sorted_rows(
        read_table(spark, odd_dir, "invoice_export")
    )


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "shop.csv.gz").write_bytes(gzip.compress(HEADER + b"\n\xe9"))
    assert collect_sorted_rows(read_export(spark, str(tmp_path))) == [
        ("shop.csv.gz", 1, HEADER),
        ("shop.csv.gz", 2, b"\xe9"),
    ]


@pytest.mark.parametrize("pattern", ["", "/", "/*", "/*/*.csv"])
def test_file_names_are_relative_to_input_path(spark, tmp_path, pattern):
    for shop in ("a", "b+c d"):
        (tmp_path / shop).mkdir()
        (tmp_path / shop / "2011-01.csv").write_bytes(HEADER)
    file_names = collect_sorted_rows(
        read_export(spark, f"{tmp_path}{pattern}"), "file_name"
    )
    assert file_names == [("a/2011-01.csv",), ("b+c d/2011-01.csv",)]
    assert collect_sorted_rows(
        read_export(spark, f"{tmp_path}/a/2011-01.csv"), "file_name"
    ) == [("2011-01.csv",)]


def test_infers_most_common_date_format_per_file(spark):
    records_by_file = {
        "iso": [
            (2, "2011-03-13 02:30:05"),
            (2, "2011-02-30 00:00:00"),
            (2, "2011-3-13 02:30:05"),
            (2, ""),
        ],
        "mostly T": [
            (2, "2011-03-13T02:30:05"),
            (2, "2011-03-13T02:30:05"),
            (2, "3/13/2011 2:30"),
        ],
        "spoilt otherwise": [
            ("x", "3/13/2011 2:30"),
            ("x", "3/13/2011 2:30"),
            (2, "2011/03/13 02:30"),
        ],
        "tied": [(2, "2011/03/13 02:30"), (2, "2011-03-13 02:30:05")],
        "undated": [(2, "")],
    }
    lines = [
        (file_name, line_no, f"1,A,Mug,{quantity},{date},2.5,7,France".encode())
        for file_name, records in records_by_file.items()
        for line_no, (quantity, date) in enumerate(records, start=2)
    ]
    file_stats_df = describe_files(
        parse_export(
            create_local_df(spark, lines, schemas.EXPORT_LINES), date_format=None
        )
    )
    timestamp = datetime(2011, 3, 13, 2, 30, 5)
    assert collect_sorted_rows(
        file_stats_df,
        "file_name",
        "format_no",
        "readable_count",
        "unreadable_count",
        "last_date",
    ) == [
        ("iso", 1, 2, 2, timestamp),
        ("mostly T", 2, 2, 1, timestamp),
        ("spoilt otherwise", 3, 1, 2, timestamp.replace(second=0)),
        ("tied", 1, 1, 1, timestamp),
        ("undated", 0, 1, 0, None),
    ]


@pytest.mark.parametrize("date_format", ["yy-MM-dd", "MM/dd", "yyyy-MM-dd dd"])
def test_rejects_unsupported_date_format(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_export(create_export_df(spark, []), date_format)
