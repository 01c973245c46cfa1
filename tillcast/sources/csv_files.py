"""Read and write the CSV files (with headers) exchanged between jobs, and normalize point-of-sale (POS) headers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.columns import SALE_DATE
from tillcast.sources.files import require_path

# Spark's defaults trim whitespace and escape with backslashes; these options follow RFC 4180 and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Headers used in POS exports.
KNOWN_HEADERS = (
    "Date",
    "Site_No",
    "Site_Name",
    "Item_No",
    "Item_Name",
    "Vendor_No",
    "Vendor_Name",
    "Quantity",
    "PriceList",
    "Periodic_Disc_Percentage",
    "Periodic_Disc_CC_Percentage",
    "Discount_Tambahan_Percentage",
)

# Lowercase POS headers that map to a different internal column name.
_HEADER_ALIASES = {"date": SALE_DATE, "pricelist": "price_list"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new CSV directory. If it is sorted, file name order preserves the sort order."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, description: str
) -> DataFrame:
    """Read files written by ``write_csv``. Values round-trip unchanged, except that empty strings become null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    return reader.options(mode="FAILFAST", enforceSchema=False).csv(
        require_path(spark, path, description)
    )


def column_names(
    headers: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each POS header to a unique lowercase column name, preserving input order.

    Duplicate or reserved names get a numeric suffix. Known headers are assigned first, so they win name collisions.
    """
    names = dict.fromkeys(headers, "")
    used_names = set(reserved)
    for header in sorted(names, key=lambda header: header not in KNOWN_HEADERS):
        base_name = (
            _HEADER_ALIASES.get(header.lower(), header.lower()).lstrip("_") or "unnamed"
        )
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names[header] = name
    return names
