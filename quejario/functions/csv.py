"""CSV parsing expressions for files whose header is unknown until read time.

Spark's CSV reader applies one schema to all files, silently drops extra fields and reads a file
with quoted line breaks in a single task. These expressions parse the standard dialect instead:
commas delimit fields, and LF, CRLF or CR ends a record. A field that starts with a quote runs to
the next undoubled quote; all other quotes and all backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack at any field size.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_UNCLOSED_QUOTE = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_BYTE_ORDER_MARK = r"\x{FEFF}"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"


def split_records(content: Column) -> Column:
    """Split file content into records, skipping the byte order mark and blank lines."""
    pattern = rf"\G(?:\A{_BYTE_ORDER_MARK})?+{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)"
    return F.regexp_extract_all(content, F.lit(pattern))


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"))


def has_more_fields(record: Column, count: int) -> Column:
    """Check whether a record has more than `count` fields, without splitting it."""
    return F.concat(record, F.lit(",")).rlike(rf"\A(?:{_FIELD},){{{count + 1}}}+")


def split_values(record: Column) -> Column:
    """Split a record into unquoted field values."""
    return F.transform(split_fields(record), unquote)


def unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and tabs; a first-byte check usually skips the regex."""
    return (line < "!") & line.rlike(r"\A[ \t]*+\z")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text that starts a record ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf"\A{_UNCLOSED_QUOTE}")


def stays_quoted(text: Column) -> Column:
    """Check whether text that starts inside a quoted field also ends inside one."""
    return ~text.contains('"') | text.rlike(
        rf'\A{_QUOTED_CONTENT}(?:\z|"{_UNQUOTED_CONTENT},{_UNCLOSED_QUOTE})'
    )


def get_field_by_name(name: Column | str, header: Column, fields: Column) -> Column:
    """Return the field for the first header matching `name`, or null if the record is too short."""
    return F.get(fields, F.array_position(header, name).cast("int") - 1)
