"""Column expressions for splitting a delimited record into fields.

Spark's `from_csv` needs the number of fields in advance and silently repairs malformed quoting.
These expressions accept any number of fields and detect malformed quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetie.functions.text import empty_to_null


def _terminated_field_pattern(separator: str) -> str:
    """Return a regex matching one quoted or unquoted field (group 1) and its trailing separator."""
    escaped_sep = rf"\x{{{ord(separator):X}}}"
    return rf'("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+){escaped_sep}'


def split_raw_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_record = F.concat(record, F.lit(separator))
    field_pattern = F.lit(_terminated_field_pattern(separator))
    return F.when(
        has_valid_quoting(record, separator),
        F.regexp_extract_all(terminated_record, field_pattern, 1),
    )


def has_valid_quoting(record: Column, separator: str) -> Column:
    """Check whether every field that starts with a quote ends at its closing quote."""
    return F.concat(record, F.lit(separator)).rlike(
        rf"\A(?:{_terminated_field_pattern(separator)})++\z"
    )


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether `text`, parsed from the start of a record, ends inside a quoted field."""
    unclosed_field_pattern = '"(?:[^"]++|"")*+'
    return text.contains('"') & text.rlike(
        rf"\A(?:{_terminated_field_pattern(separator)})*+{unclosed_field_pattern}\z"
    )


def field_value(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. Whitespace is preserved, and empty fields become null."""
    unquoted = F.replace(
        F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(
        F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    )
