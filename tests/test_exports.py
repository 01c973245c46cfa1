"""Tests for parsing store CSV exports, using Python's csv module as the reference."""

import csv
import io
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, copy_tables, day, read_arrow, write_arrow
from tillcast.errors import MissingInputError
from tillcast.functions.csv_text import split_fields, split_records
from tillcast.plans.ingest import (
    infer_export_schema,
    read_sales_csv,
    validate_export_files,
)
from tillcast.plans.periods import build_period_table_open_schema
from tillcast.sources import exports
from tillcast.sources.csv_files import column_names
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_exports, read_table
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_table

HEADER = "Date,Site_No,Item_No,Quantity"

# Synthetic file contents, including deliberately malformed headers and records.
EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff",
    "\n\r\n\n",
    " ",
    HEADER,
    f"\ufeff\r\n{HEADER}\r\n\r\n2024-01-05,007,1,2\r\n\r\n",
    '\ufeff"Date","Site_No","Item_No","Quantity","Item_Name"\n"2024-01-05","1","2","","a, ""b""\r\n\nc\\"',
    f'{HEADER},Item_Name\n2024-01-05,1,2,3,pipe 1/2" long\n2024-01-06,1,2,3," padded "\n2024-01-06,1,2,3,""""',
    f'{HEADER}\n2024-01-05,1,2\n2024-01-05,1,2,3,\n""\n \n,,,\n2024-01-05,"",2,3\n2024-01-05,1,2,-0.5',
    f'{HEADER}\n2024-02-30,1,2,3\n 2024-01-05,1,2,3\n"2024-01-05\n",1,2,3\n2024-01-05 24:00:00,1,2,3\n,1,2,x',
    f'{HEADER},PriceList\n2024-01-05,1,2,1e3,\n2024-01-05,1,2,,1.\n2024-01-05,1,2,"3\n",4\n2024-01-05,1,2,,',
    f"{HEADER},,Big,Empty\n2024-01-05 23:59:59,1,2,3,x,1234567890123456789,",
    f"{HEADER},Date\n2024-01-05,1,2,3,2024-01-05",
    "Date,Date,Site_No\n1,2,3",
    "date,Site_No ,Item_No,Quantity\n" + "2024-01-05,1,2,3\n" * 2500,
    f"{HEADER}\n" + "2024-01-05,1,2,3\n" * exports.RECORDS_PER_BLOCK,
    f"{HEADER}\n" + "".join(f"2024-01-05,1,{item},3\nshort\n" for item in range(1300)),
    f'{HEADER},Item_Name\n2024-01-05,1,2,3,"' + 'x"",\n' * 20_000 + '"',
]


def write_exports(folder, csv_texts, deliveries=1):
    files = pa.table(
        {"file_id": range(len(csv_texts)), "csv_text": pa.array(csv_texts, pa.string())}
    )
    write_arrow(folder, "export_files", pa.concat_tables([files] * deliveries))
    return str(folder)


@pytest.fixture(params=["given", "odd"])
def data(request, small_data, tmp_path):
    return (
        small_data
        if request.param == "given"
        else write_exports(tmp_path, EDGE_CASE_FILES, deliveries=2)
    )


def test_casts_valid_records_and_quarantines_invalid_records(spark, data, tmp_path):
    expected_valid, expected_rejected = [], []
    for file_id, (status, _, records) in brute_force.read_exports(data).items():
        if status != "accepted":
            expected_rejected.append({"file_id": file_id, "reason": status})
        for record_no, (error, record) in enumerate(records, start=1):
            key = {"file_id": file_id, "record_no": record_no}
            if error:
                expected_rejected.append(key | {"reason": error})
                continue
            row = key | {name.lower(): value for name, value in record.items() if value}
            numeric_fields = {
                "quantity": row.get("quantity"),
                "price_list": row.get("pricelist"),
            }
            parsed_fields = {
                name: text and float(text) for name, text in numeric_fields.items()
            }
            expected_valid.append(
                row | parsed_fields | {"sale_day": day(row["date"][:10])}
            )

    assert_same_rows(read_sales_csv(spark, data, f"{tmp_path}/out"), expected_valid)
    quarantine_df = read_table(
        spark, latest(spark, f"{tmp_path}/out").folder, "quarantine"
    )
    assert_same_rows(
        quarantine_df.select("file_id", "record_no", "reason"), expected_rejected
    )


def test_validation_report_matches_reference(spark, data):
    expected = []
    for file_id, (status, header, records) in brute_force.read_exports(data).items():
        outcomes = Counter(error or "good_records" for error, _ in records)
        counts = {
            name: outcomes[name] for name in (*exports.RECORD_PROBLEMS, "good_records")
        }
        missing = [name for name in brute_force.REQUIRED if name not in header]
        expected.append(
            {"file_id": file_id, "file_status": status, "missing_columns": missing}
            | counts
        )
    assert_same_rows(validate_export_files(spark, data), expected)


def test_inferred_schema_matches_reference(spark, data):
    file_counts = Counter()
    non_empty = defaultdict(list)
    for status, header, records in brute_force.read_exports(data).values():
        for name in header if status == "accepted" else ():
            file_counts[name] += 1
            non_empty[name] += [
                record[name] for error, record in records if not error and record[name]
            ]

    def infer_type(fields):
        if fields and all(re.fullmatch("-?[0-9]{1,18}", field) for field in fields):
            return "bigint"
        return "double" if all(map(brute_force.DECIMAL.fullmatch, fields)) else "string"

    expected = [
        (name, count, len(non_empty[name]), infer_type(non_empty[name]))
        for name, count in file_counts.items()
    ]
    assert sorted(infer_export_schema(spark, data).collect()) == sorted(expected)


@settings(max_examples=25, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(
            st.text(alphabet='a ,"\n\\é\U0001f6d2', max_size=6), min_size=1, max_size=4
        ),
        max_size=8,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_splitting_round_trips_csv_writer_output(spark, records, quoting, ending):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting, lineterminator=ending).writerows(records)
    assert (
        spark.range(1)
        .select(F.transform(split_records(F.lit(buffer.getvalue())), split_fields))
        .first()[0]
        == records
    )


def test_reads_exports_from_csv_folder(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north/a.CSV").write_bytes(
        f"\ufeff{HEADER}\r\n2024-01-05,007,1,2\r\n".encode()
    )
    (tmp_path / "b.csv").write_text("Quantity,Item_No,Site_No,Date\n3,1,8,2024-01-06\n")
    (tmp_path / "notes.txt").write_text(f"{HEADER}\n2024-01-07,9,1,2\n")
    records_df = read_sales_csv(spark, "unused", csv_folder=str(tmp_path))
    assert sorted(records_df.select("site_no", "quantity").collect()) == [
        ("007", 2.0),
        ("8", 3.0),
    ]
    with pytest.raises(MissingInputError, match="export folder"):
        read_sales_csv(spark, "unused", csv_folder=f"{tmp_path}/absent")


def test_unknown_columns_become_features(spark, tiny_data, tmp_path):
    csv_texts = [
        f"{HEADER},Net.Kg,Remark,Periodic_Disc_Percentage,category\n2024-01-01,007,1,2,1.5,,5%,x\n",
        f"{HEADER},Remark,REMARK,lag_1,Shelf `A`\n2024-01-20,007,1,3,late,other,9,4\n",
    ]
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    first, second = (
        build_period_table_open_schema(spark, write_exports(tmp_path, csv_texts))
        .sort("start_date")
        .collect()
    )
    assert (first.site_no, first.quantity, second.quantity, first.lag_1) == (
        "007",
        2.0,
        3.0,
        2 / 14,
    )
    assert "category" not in first
    for period in (first, second):
        assert (
            period["net.kg"],
            period["shelf `a`"],
            period.periodic_disc_percentage,
        ) == (1.5, 4, 0.05)
        assert {period.remark, period.remark_2, period.lag_1_2} == {
            "late",
            "other",
            9.0,
        }


def test_open_schema_table_preserves_quantity_totals(spark, small_data):
    periods_df = build_period_table_open_schema(spark, small_data)
    assert {"weight_kg", "remark", "price_list", "rolling_std_28"} <= set(
        periods_df.columns
    )
    records_df = read_sales_csv(spark, small_data)
    totals = [
        df.groupBy("site_no", "item_no").sum("quantity")
        for df in (periods_df, records_df)
    ]
    assert_same_rows(totals[0], totals[1].fillna(0))


def test_known_columns_survive_case_collisions_and_file_over_column_limit_is_rejected(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_OPEN_COLUMNS", 12)
    csv_texts = [
        f"{HEADER},Item_Name,PriceList,Periodic_Disc_Percentage\n2024-01-01,1,1,2,Tap,9.5,5%\n",
        *[f"{HEADER},ITEM_NAME,PRICELIST,PERIODIC_DISC_PERCENTAGE\n"] * 2,
        f"{HEADER},a,b,c,d\n2024-01-01,1,1,50,,,,\n2024-01-02,1,1,50,,,,\n",
    ]
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    (period,) = build_period_table_open_schema(
        spark, write_exports(tmp_path, csv_texts), f"{tmp_path}/out"
    ).collect()
    assert (period.quantity, period.item_name, period.price_list) == (2, "Tap", 9.5)
    assert period.periodic_disc_percentage == 0.05 and "a" not in period
    rejected_df = read_table(
        spark, latest(spark, f"{tmp_path}/out").folder, "rejected_exports"
    )
    assert [(len(row.header), row.reason) for row in rejected_df.collect()] == [
        (8, "too_many_columns")
    ]


def test_folder_and_table_sources_parse_identically(spark, data, tmp_path):
    csv_texts = {
        row["file_id"]: row["csv_text"]
        for row in read_arrow(data, "export_files").to_pylist()
    }
    csv_texts = {
        file_id: text
        for file_id, text in csv_texts.items()
        if text and text != "\ufeff"
    }
    (tmp_path / "files").mkdir()
    for file_id, text in csv_texts.items():
        (tmp_path / f"files/{file_id}.csv").write_bytes(text.encode())
    file_id = F.regexp_extract("file_id", r"(\d+)\.csv", 1).cast("long")
    folder_df = exports.parse_export_folder(spark, f"{tmp_path}/files").withColumn(
        "file_id", file_id
    )
    assert_same_rows(
        folder_df,
        exports.parse_exports(
            read_exports(spark, data).where(F.col("file_id").isin(*csv_texts))
        ),
    )


def test_headers_get_distinct_column_names():
    names = column_names(
        ["Date", "PriceList", "price_list", "", "Side"], reserved=["side"]
    )
    assert list(names.values()) == [
        "sale_date",
        "price_list",
        "price_list_2",
        "unnamed",
        "side_2",
    ]
