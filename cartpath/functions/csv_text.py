"""Strict parsing of CSV text in a string column.

``from_csv`` pads short lines, truncates long ones and parses ``1299,00`` as 129900. Loads that
must reject such lines need the raw fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpath.functions.columns import ColumnOrName, as_column
from cartpath.schemas import AMOUNT, TIMESTAMP

_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_AMOUNT_PATTERN = r"\A-?\d{1,10}(\.\d{1,2})?\z"


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving whitespace and field count."""
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unbalanced_quotes(line: ColumnOrName) -> Column:
    """Check for an odd number of quotes, meaning the line starts or ends inside a quoted field."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def field_at(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_timestamp_strict(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp; return null for anything else."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_amount_strict(text: Column) -> Column:
    """Parse an optionally negative amount of up to 10 integer and 2 decimal digits, else null."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT))
