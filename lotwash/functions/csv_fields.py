"""Expressions that split a CSV line, unquote its fields and parse numbers.

Spark's CSV reader silently repairs malformed quoting and assumes one header for all files. Each
delivery line must be validated against its own file's header, so these expressions are used instead.

There are two parsing modes. Strict mode follows RFC 4180. Lenient mode matches pandas and
spreadsheets: a quote only opens at the start of a field, so ``17" alloys`` is plain text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INFINITY_PATTERN = r"\A[+-]?(?i:inf|infinity)\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_STRICT_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"|[^",]*+'
_STRICT_LINE_PATTERN = (
    rf"\A(?:{_STRICT_FIELD_PATTERN})(?:,(?:{_STRICT_FIELD_PATTERN}))*+\z"
)
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:{_LENIENT_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def split_fields(line: Column) -> Column:
    """Split a line into fields in strict mode, returning null if its quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_STRICT_LINE_PATTERN),
        F.transform(_extract_raw_fields(line, _STRICT_FIELD_PATTERN), _unquote),
    )


def split_fields_lenient(record: Column) -> Column:
    """Split a record into fields in lenient mode, returning null if a quote is unclosed."""
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        ~has_unclosed_quote(record),
        F.transform(
            _extract_raw_fields(record, _LENIENT_FIELD_PATTERN), _unquote_lenient
        ),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
    )


def is_invalid_continuation(line: Column) -> Column:
    """Check whether a line cannot continue a quoted field, as the quote would close mid-field."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"[^,\r\n]')


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and line terminators."""
    return ~line.contains(",") & line.rlike(r"\A[ \t\r\n]*+\z")


def _extract_raw_fields(line: Column, field: str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({field}),"), 1)


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), _unescape_quotes(content)).otherwise(field)


def _unquote_lenient(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'), F.concat(_unescape_quotes(content), suffix)
    ).otherwise(field)


def _unescape_quotes(content: Column) -> Column:
    return F.replace(content, F.lit('""'), F.lit('"'))


def replace_null_tokens(field: str) -> str:
    """Return SQL that replaces null tokens in the string expression ``field`` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({field} IN ({tokens}), NULL, {field})"


def parse_field(field: str, data_type: str) -> str:
    """Return SQL that parses ``field`` as string, bigint or double, yielding null on failure."""
    if data_type == "string":
        return field
    if data_type not in ("bigint", "double"):
        raise ValueError(f"CSV columns are string, bigint or double, not {data_type}.")
    pattern = INTEGER if data_type == "bigint" else DECIMAL_PATTERN
    return f"if({field} RLIKE r'{pattern}', try_cast({field} AS {data_type}), NULL)"
