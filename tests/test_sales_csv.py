"""Tests for reading sales lines from CSV. All data is synthetic, and some records are deliberately malformed."""

import csv
import io
import random

import pyarrow.compute as pc
import pytest

from tests.support import (
    assert_same_rows,
    copy_tables,
    read_arrow,
    run_sql,
    write_arrow,
)
from tillcast.errors import InputError, MissingColumnsError
from tillcast.operators.cleaning import (
    count_validation_errors,
    find_invalid_lines,
    filter_valid_lines,
)
from tillcast.plans.periods import build_period_table
from tillcast.runtime import session_setting
from tillcast.sources.csv_files import write_csv
from tillcast.sources.csv_records import read_records
from tillcast.sources.outputs import latest
from tillcast.sources.sales_csv import read_lines_csv
from tillcast.sources.tables import read_lines

HEADER = "Date,Site_No,Item_No,Quantity"


def read_quantities_and_errors(spark, tmp_path, records, schema=None):
    (tmp_path / "lines.csv").write_text("\n".join([HEADER, *records]))
    lines_df = read_lines_csv(spark, str(tmp_path), schema)
    errors = [
        tuple(error)
        for row in find_invalid_lines(lines_df).collect()
        for error in row.faults
    ]
    return dict(
        filter_valid_lines(lines_df).groupBy("site_no").sum("quantity").collect()
    ), sorted(errors)


def test_read_without_schema_validates_records_and_keeps_codes_as_strings(
    spark, tmp_path
):
    records = [
        "2024-01-05 10:00:00,7,1,2",
        "2024-1-6,7,1,30",
        "2024-01-07T10:00,7,1,400",
        "2024-01-05,007,1,5",
        "2024-01-05,007,1,n/a",
        "2024-01-05,7,1",
        "2024-01-05,7,1,9,9",
    ]
    assert read_quantities_and_errors(spark, tmp_path, records) == (
        {"7": 2, "007": 5},
        [
            ("quantity", "invalid", "n/a"),
            ("record", "malformed", "2024-01-05,7,1"),
            ("record", "malformed", "2024-01-05,7,1,9,9"),
            ("sale_date", "invalid", "2024-01-07T10:00"),
            ("sale_date", "invalid", "2024-1-6"),
        ],
    )


def test_schema_violations_are_quarantined(spark, tmp_path):
    records = ["2024-02-29,7,1,1.5E1", "2024-02-30,7,1,30", "2024-03-01,seven,1,400"]
    assert read_quantities_and_errors(
        spark,
        tmp_path,
        records,
        "Date date, Site_No long, Item_No long, Quantity double",
    ) == (
        {7: 15},
        [("sale_date", "invalid", "2024-02-30"), ("site_no", "invalid", "seven")],
    )


def test_rejects_incomplete_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Site_No,Quantity\n")
    with pytest.raises(MissingColumnsError, match="item_no"):
        filter_valid_lines(read_lines_csv(spark, str(tmp_path)))
    (tmp_path / "b.csv").write_text(f"{HEADER}\n")
    with pytest.raises(InputError, match="share one header"):
        read_lines_csv(spark, str(tmp_path))


def test_csv_and_parquet_produce_same_table_and_validation_errors(
    spark, tiny_data, tmp_path
):
    table = read_arrow(tiny_data, "till_lines")
    for index, field in enumerate(table.schema):
        if field.type == "string":
            column = table[field.name]
            table = table.set_column(
                index, field.name, pc.if_else(pc.equal(column, ""), None, column)
            )
    write_arrow(tmp_path, "till_lines", table)
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    lines_df = read_lines(spark, str(tmp_path))
    write_csv(lines_df.repartition(2), f"{tmp_path}/csv")
    csv_options = {
        "lines_csv": f"{tmp_path}/csv",
        "csv_schema": lines_df.schema.toDDL(),
    }
    periods_df = build_period_table(
        spark, str(tmp_path), f"{tmp_path}/out", **csv_options
    )
    assert_same_rows(periods_df, run_sql("build_period_table", tmp_path))
    assert latest(spark, f"{tmp_path}/out").facts["faults"] == count_validation_errors(
        find_invalid_lines(lines_df)
    )


def test_multiline_records_across_partitions_match_csv_reader(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        "",
        "a",
        '5" pipe',
        '"a,b"',
        '"x\ny"',
        '"\n\n"',
        '"""\r\n"""',
        '",\n,"',
        '"' + "long\n" * 200 + '"',
    ]
    records = [",".join(rng.choices(fields, [9] * 8 + [1], k=3)) for _ in range(120)]
    text = "".join(record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records)
    (tmp_path / "many.csv").write_bytes(f"\ufeff\n{text}".encode())
    (tmp_path / "blank.csv").write_text("\n\n")
    assert len(
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    ) == len(records)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        headers_df, records_df = read_records(spark, str(tmp_path))
    assert {row.header_line for row in headers_df.collect()} == {records[0], None}
    assert (
        sorted(records_df.select("record_no", "record").collect())
        == list(enumerate(records))[1:]
    )
