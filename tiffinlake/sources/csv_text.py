"""Strict CSV parsing of binary file content, using built-in Spark expressions.

Spark's CSV source is unsuitable here. It matches columns by position, so all files need the same
header, and it silently repairs malformed quoting and encoding when the whole file must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack growth, regardless of field length.
# Only quotes can make the text malformed, so the patterns scan quote to quote, not field by field.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,]*)'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_FIELD_START = r"(?:(?<![^,\r\n])|(?<=\A\x{FEFF}))"
_QUOTED_FIELD_OR_PLAIN_QUOTE = (
    rf'{_FIELD_START}"{_QUOTED_TEXT}"(?![^,\r\n])|(?!{_FIELD_START})"'
)
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED_FIELD_OR_PLAIN_QUOTE})*+'
_VALID_PREFIX = rf'\A(?:[^"]+|{_QUOTED_FIELD_OR_PLAIN_QUOTE})*+'
_WELL_FORMED = rf"{_VALID_PREFIX}\z"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}[\r\n]*+(?!\z)({_RECORD})"
_ENDS_INSIDE_QUOTES = rf'{_VALID_PREFIX}"{_QUOTED_TEXT}\z'
_REST_OF_QUOTED_RECORD = rf'\A{_QUOTED_TEXT}"(?![^,\r\n]){_RECORD}(?=[\r\n])'
_VALUE_WITHOUT_DOUBLED_QUOTES = r',"?+((?<=")[^"]*|[^,]*)'


def parse_csv_lines(content: ColumnOrName) -> Column:
    """Parse CSV content into an array of fields per record, header first, skipping empty lines.

    Returns null for invalid UTF-8, or if a quoted field is unterminated or has trailing text.
    """
    text = as_column(content).cast("string")
    records = F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)
    return F.when(
        F.is_valid_utf8(text) & text.rlike(_WELL_FORMED),
        F.transform(records, _split_fields),
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary is valid up to an unclosed quoted field."""
    return text.rlike(_ENDS_INSIDE_QUOTES)


def quoted_record_remainder_length(text: Column) -> Column:
    """Return the remaining record length for text that starts inside a quoted field.

    Returns null if the record does not end within `text`.
    """
    return F.length(F.regexp_substr(text, F.lit(_REST_OF_QUOTED_RECORD)))


def _split_fields(record: Column) -> Column:
    comma_prefixed = F.concat(F.lit(","), record)
    values = F.regexp_extract_all(
        comma_prefixed, F.lit(_VALUE_WITHOUT_DOUBLED_QUOTES), 1
    )
    raw_fields = F.regexp_extract_all(comma_prefixed, F.lit(f",({_FIELD})"), 1)
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(~record.contains('""'), values)
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
