"""Expressions for parsing CSV text whose schema is not known in advance.

``from_csv`` requires one schema for all rows and pads or truncates records with the wrong field count, whereas every
store export has its own header and field count mismatches must be reported. All quantifiers are possessive, so matching
runs in linear time and cannot overflow the stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AND_COMMA_PATTERN = rf"\G({_QUOTED_PATTERN}[^,]*+),"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_CLOSED_FIELD_PATTERN})*+"{_QUOTED_CONTENT_PATTERN}\z'
_BYTE_ORDER_MARK = "\ufeff"


def split_records(text: Column) -> Column:
    """Split a file's text into records, including the header. Empty lines and a leading byte order mark are ignored."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, meaning its record continues on the next line."""
    pattern = (
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
        if starts_in_quotes
        else rf"\A{_UNCLOSED_QUOTE_PATTERN}"
    )
    return F.when(line.contains('"'), line.rlike(pattern)).otherwise(starts_in_quotes)


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
