"""Strict parsers for the date, number and percentage strings in point-of-sale data.

Spark's own casts are lenient (they trim, and accept ``2024-3`` or ``1e3``), so each value must match a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_WITH_OPTIONAL_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_PLAIN_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_NUMBER_PATTERN = r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"


def parse_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a date. Any other input becomes null."""
    return F.when(
        text.rlike(_DATE_WITH_OPTIONAL_TIME_PATTERN),
        F.substring(text, 1, 10).try_cast("date"),
    )


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional minus sign and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def is_plain_integer(text: Column) -> Column:
    """Check whether the text is an optional minus sign and up to 18 ASCII digits, which always fits a ``bigint``."""
    return text.rlike(_PLAIN_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional exponent, as found in machine-generated CSV."""
    return text.rlike(_NUMBER_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double. Any other input becomes null."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def parse_percentage(text: Column) -> Column:
    """Parse a percentage such as ``2.5%`` or ``7`` as a fraction: 0 (no discount) if empty, null if malformed."""
    number = F.trim(F.rtrim(text, F.lit("%")))
    return F.when(text == "", 0.0).otherwise(parse_decimal(number) / 100)
