"""Column expressions for parsing CSV lines and validating their fields.

Spark's CSV reader supports only one null token and does not report why it rejected a line. Fields
are therefore parsed as strings, and these expressions detect nulls and validate numbers.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    size,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and statistics packages.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
CORRUPT_RECORD_COLUMN = "_malformed"

_PARSER_COLUMN_LIMIT = 20_480
# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_FIELD_AND_COMMA_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_SIMPLE_FIELD_PATTERNS = {
    "string": r'(?:(?:"[^"]*+")++|[^,"]*+)',
    "bigint": r"(?:[0-9]{1,15}+|NA)?",
    "double": r"(?:[0-9]{1,15}+(?:\.[0-9]++)?|NA)?",
}


def file_name_matches(pattern: str) -> Column:
    """Match ``file_name`` against a case-sensitive glob in which ``*`` is the only wildcard."""
    literal_parts = (re.sub(r"([\\%_])", r"\\\1", part) for part in pattern.split("*"))
    return col("file_name").like("%".join(literal_parts))


def parse_record(line: Column, columns: Sequence[str]) -> Column:
    """Parse a line into a struct of strings. A wrong field count sets ``CORRUPT_RECORD_COLUMN``."""
    schema = ", ".join(f"`{name}` string" for name in (*columns, CORRUPT_RECORD_COLUMN))
    # Exceeding the parser's column limit fails the job, so substitute a short malformed line.
    may_exceed_limit = (octet_length(line) >= _PARSER_COLUMN_LIMIT) & (
        size(split_fields(line)) > len(columns)
    )
    safe_line = when(may_exceed_limit, "," * len(columns)).otherwise(line)
    return from_csv(
        safe_line,
        schema,
        {"escape": '"', "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Split a line with an unknown field count, such as a header, into unquoted fields."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def is_simple_record(line: Column, types: Sequence[str]) -> Column:
    """Check for the common fast path: every numeric field is plain digits, ``NA`` or empty."""
    return line.rlike(
        r"\A" + ",".join(_SIMPLE_FIELD_PATTERNS[dtype] for dtype in types) + r"\z"
    )


def is_number(field: Column) -> Column:
    """Check for a finite decimal, with optional sign, exponent and surrounding spaces."""
    return field.rlike(_DECIMAL_PATTERN) & (
        F.abs(field.try_cast("double")) < float("inf")
    )


def parse_bigint(field: Column) -> Column:
    """Parse the field as a bigint, accepting forms like ``2003.0``; null for non-integers."""
    number = field.try_cast("double")
    via_double = when(number == rint(number), number.try_cast("bigint"))
    return when(field.rlike("[.eE]"), via_double).otherwise(field.try_cast("bigint"))
