"""Parse store CSV exports, each with its own header, from a table of raw file contents or a folder of files.

``parse_exports`` validates every file and record once. The other functions derive their output from its result.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import DAY, ITEM, LINE_NO, LOADED_AT, QUANTITY, READ_ERRORS, SITE
from tillcast.functions.csv_text import split_fields, split_records
from tillcast.functions.parsing import is_plain_decimal, is_plain_integer, parse_day
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.sources.csv_files import column_names
from tillcast.sources.csv_records import read_records
from tillcast.sources.files import require_path
from tillcast.sources.tables import read_exports

REQUIRED_HEADERS = ("Date", "Site_No", "Item_No", "Quantity")
RECORD_PROBLEMS = ("bad_width", "bad_key", "bad_date", "bad_number")
ACCEPTED = "accepted"
RECORDS_PER_BLOCK = 1000
MAX_OPEN_COLUMNS = 2000

# Keep codes and names as strings even if they look numeric, to preserve leading zeros.
_TEXT_HEADERS = (
    "Date",
    "Site_No",
    "Item_No",
    "Vendor_No",
    "Site_Name",
    "Item_Name",
    "Vendor_Name",
)
_KNOWN_TYPES = dict.fromkeys(_TEXT_HEADERS, "string") | {
    "Quantity": "double",
    "PriceList": "double",
}


def parse_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV files under a folder like ``parse_exports``, using each file's path as its ``file_id``.

    Files are read in blocks, so there is no limit on file size.
    """
    require_path(spark, folder, "the export folder")
    headers, records = read_records(
        spark, folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    headers = Lookup.measure(headers, ["file_id"])
    accepted = _with_header(join_lookups(records, headers)).where(
        F.col("file_status") == ACCEPTED
    )
    other_files = _with_header(headers.table).join(
        accepted.where(F.col("record_no") == 1), "file_id", "left_anti"
    )
    parsed_df = accepted.withColumn("fields", split_fields(F.col("record")))
    return _validate_records(
        parsed_df.unionByName(other_files, allowMissingColumns=True)
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Return one row per record of each accepted file, and one row with a null ``record_no`` for every other file.

    Output columns: ``file_id``, ``header``, ``file_status``, ``record_no``, ``fields`` and ``problem``, which is null
    for valid records. Files delivered more than once are deduplicated.
    """
    parsed_records = F.when(
        F.col("file_status") == ACCEPTED, F.transform("records", split_fields)
    )
    records = _with_header(_split_into_distinct_blocks(files)).select(
        "file_id",
        "header",
        "file_status",
        "block_no",
        F.posexplode_outer(parsed_records).alias("position", "fields"),
    )
    record_no = (
        F.col("block_no").cast("long") * RECORDS_PER_BLOCK + F.col("position") + 1
    )
    records = records.where(F.col("position").isNotNull() | (F.col("block_no") == 0))
    return _validate_records(records.withColumn("record_no", record_no))


def parse_export_source(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> DataFrame:
    """Parse the files under ``csv_folder`` if given, otherwise the exports table in ``data_dir``."""
    return (
        parse_export_folder(spark, csv_folder)
        if csv_folder
        else parse_exports(read_exports(spark, data_dir))
    )


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records as typed sales lines with the commonly exported columns."""
    return parsed_df.where(_is_valid_record()).select(
        "file_id",
        "record_no",
        parse_day(_field("Date")).alias(DAY),
        _field("Site_No").alias(SITE),
        _field("Site_Name").alias("site_name"),
        _field("Item_No").alias(ITEM),
        _field("Item_Name").alias("item_name"),
        _field("Quantity").try_cast("double").alias(QUANTITY),
        _field("PriceList").try_cast("double").alias("price_list"),
        _field("Periodic_Disc_Percentage").alias("periodic_disc_percentage"),
    )


def get_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return skipped files (null ``record_no``) and invalid records, each with its rejection reason."""
    reason = F.coalesce("problem", F.nullif(F.col("file_status"), F.lit(ACCEPTED)))
    return parsed_df.select(
        "file_id", "record_no", reason.alias("reason"), "header", "fields"
    ).dropna(subset="reason")


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's status, missing required columns and record counts by validation result."""
    return parsed_df.groupBy(
        "file_id", "file_status", _missing_headers().alias("missing_columns")
    ).agg(
        *[
            F.count_if(F.col("problem") == problem).alias(problem)
            for problem in RECORD_PROBLEMS
        ],
        F.count_if(_is_valid_record()).alias("good_records"),
    )


def infer_schema(parsed_df: DataFrame) -> DataFrame:
    """Return the file count, non-empty value count and narrowest type for each column in the accepted files."""
    cells = parsed_df.where(F.col("file_status") == ACCEPTED).select(
        (F.coalesce("record_no", F.lit(1)) == 1).alias("opens_file"),
        F.when(_is_valid_record(), F.col("fields")).alias("fields"),
        F.posexplode("header").alias("position", "column_name"),
    )
    value = F.nullif(F.get("fields", F.col("position")), F.lit(""))
    inferred_type = (
        F.when(F.bool_and(is_plain_integer(value)), "bigint")
        .when(~F.bool_and(is_plain_decimal(value)), "string")
        .otherwise("double")
    )
    return cells.groupBy("column_name").agg(
        F.count_if("opens_file").alias("file_count"),
        F.count(value).alias("filled_values"),
        inferred_type.alias("inferred_type"),
    )


def enforce_column_limit(parsed_df: DataFrame) -> DataFrame:
    """Reject the widest files as ``too_many_columns`` until at most ``MAX_OPEN_COLUMNS`` distinct columns remain."""
    is_accepted = F.col("file_status") == ACCEPTED
    is_first_row = F.coalesce("record_no", F.lit(1)) == 1
    columns = parsed_df.where(is_accepted & is_first_row).select(
        F.size("header").alias("width"), F.explode("header")
    )
    widths = (
        columns.groupBy("col")
        .agg(F.min("width").alias("width"))
        .orderBy("width")
        .take(MAX_OPEN_COLUMNS + 1)
    )
    if len(widths) <= MAX_OPEN_COLUMNS:
        return parsed_df
    is_too_wide = is_accepted & (F.size("header") >= widths[-1].width)
    status = F.lit("too_many_columns").alias("file_status")
    skipped_files = parsed_df.where(is_too_wide & is_first_row).select(
        "file_id", "header", status
    )
    return parsed_df.where(~is_too_wide).unionByName(
        skipped_files, allowMissingColumns=True
    )


def open_schema_lines(parsed_df: DataFrame, reserved: Iterable[str] = ()) -> DataFrame:
    """Return the valid records as sales lines with the merged, inferred schema of all accepted files.

    ``parsed_df`` should come from ``enforce_column_limit``, which caps the column count. ``line_no`` orders lines by
    file and record. Headers never map to a ``reserved`` column name. If two headers map to the same name, the more
    frequent one keeps it.
    """
    column_stats = (
        infer_schema(parsed_df).orderBy(F.desc("file_count"), "column_name").collect()
    )
    types = dict.fromkeys(REQUIRED_HEADERS) | {
        row.column_name: row.inferred_type for row in column_stats
    }
    columns = [
        _field(header).try_cast(_KNOWN_TYPES.get(header, types[header])).alias(name)
        for header, name in column_names(
            types, (LINE_NO, LOADED_AT, READ_ERRORS, *reserved)
        ).items()
    ]
    return parsed_df.where(_is_valid_record()).select(
        F.struct("file_id", "record_no").alias(LINE_NO), *columns
    )


def _split_into_distinct_blocks(files: DataFrame) -> DataFrame:
    """Split files into record blocks so one shuffle both deduplicates deliveries and distributes large files."""
    lines = F.col("lines")
    block_starts = F.sequence(
        F.lit(2), F.greatest(F.size(lines), F.lit(2)), F.lit(RECORDS_PER_BLOCK)
    )
    blocks = F.transform(
        block_starts, lambda start: F.slice(lines, start, RECORDS_PER_BLOCK)
    )
    return (
        files.select("file_id", split_records(F.col("csv_text")).alias("lines"))
        .select("file_id", F.get(lines, 0).alias("header_line"), blocks.alias("blocks"))
        .select(
            "file_id",
            "header_line",
            F.posexplode_outer("blocks").alias("block_no", "records"),
        )
        .dropDuplicates(["file_id", "block_no"])
    )


def _with_header(rows: DataFrame) -> DataFrame:
    return rows.withColumn("header", split_fields(F.col("header_line"))).withColumn(
        "file_status", _file_status()
    )


def _validate_records(records: DataFrame) -> DataFrame:
    return records.select(
        "file_id",
        "header",
        "file_status",
        "record_no",
        "fields",
        _record_problem().alias("problem"),
    )


def _missing_headers() -> Column:
    return F.array_except(
        F.lit(list(REQUIRED_HEADERS)), F.coalesce("header", F.array())
    )


def _file_status() -> Column:
    return (
        F.when(F.col("header").isNull(), "empty")
        .when(F.size(_missing_headers()) > 0, "missing_columns")
        .when(F.size(F.array_distinct("header")) < F.size("header"), "repeated_column")
        .otherwise(ACCEPTED)
    )


def _field(header: str) -> Column:
    """Return a record's value for ``header``, or null if it is empty or the file has no such column."""
    position = F.array_position("header", header).cast("int") - 1
    return F.nullif(F.get("fields", position), F.lit(""))


def _record_problem() -> Column:
    return (
        F.when(F.col("fields").isNull(), None)
        .when(F.size("fields") != F.size("header"), "bad_width")
        .when(_field("Site_No").isNull() | _field("Item_No").isNull(), "bad_key")
        .when(parse_day(_field("Date")).isNull(), "bad_date")
        .when(
            ~is_plain_decimal(_field("Quantity"))
            | ~is_plain_decimal(_field("PriceList")),
            "bad_number",
        )
    )


def _is_valid_record() -> Column:
    return F.col("record_no").isNotNull() & F.col("problem").isNull()
