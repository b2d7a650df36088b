"""Expressions for parsing CSV text into records and fields, and for strict field casts.

A record ends at an unquoted LF or CRLF, and a file may mix the two. A quote opens a quoted field
only at the start of the field, and only if it has a closing quote; any other quote is a literal,
like the inch mark in ``9" tray``. Quoted fields escape quotes by doubling and preserve line breaks.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space
regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"'
_STRICT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n|\z))++'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_document(document: Column) -> Column:
    """Split a file's contents into records, header first, stripping any byte order mark."""
    has_bom = document.startswith("\ufeff")
    return split_records(
        F.when(has_bom, F.substr(document, F.lit(2))).otherwise(document)
    )


def split_records(text: Column) -> Column:
    """Split text starting at a record boundary into records, dropping terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def ends_in_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    prefixed = F.concat(F.lit('"'), line) if starts_inside else line
    is_open = is_full_match(
        prefixed,
        rf'(?:[^"]++|(?<![^,]){_QUOTED_FIELD_PATTERN}|(?<=[^,])")*+"{_QUOTED_CONTENT_PATTERN}',
    )
    return F.when(line.contains('"'), is_open).otherwise(starts_inside)


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def parse_header(record: Column) -> Column:
    """Return trimmed, lowercase column names. Blank or duplicate names become ``_c<n>``."""
    names = F.transform(
        split_record(record), lambda field: F.lower(F.trim(unquote(field)))
    )

    def resolve_name(name: Column, index: Column) -> Column:
        is_valid = (name != "") & (F.array_position(names, name) == index + 1)
        return F.when(is_valid, name).otherwise(F.format_string("_c%d", index))

    return F.transform(names, resolve_name)


def split_line(line: Column, num_fields: int) -> Column:
    """Split a line, preserving quotes; null unless it has exactly ``num_fields`` valid fields."""
    is_valid = is_full_match(
        line,
        rf"{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN}){{{num_fields - 1}}}",
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_STRICT_FIELD_PATTERN}),"), 1
    )
    return F.when(is_valid, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & is_full_match(field, _QUOTED_FIELD_PATTERN)
    return F.when(is_quoted, F.when(field != '""', unescaped)).when(field != "", field)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values.

    A plain cast would also accept padding, exponents and partial dates. Decimals are rounded half
    away from zero to the scale of ``data_type``.
    """
    if isinstance(data_type, IntegralType):
        pattern = INTEGER
    elif isinstance(data_type, DecimalType):
        pattern = DECIMAL_PATTERN
    elif isinstance(data_type, TimestampNTZType):
        pattern = TIMESTAMP_PATTERN
    else:
        raise TypeError(f"no strict text form for {data_type.simpleString()}")
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))
