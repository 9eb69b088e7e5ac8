"""SQL expressions to decode and split CSV content stored in a column and parse numeric fields.

Spark's `from_csv` parses one record with a known field count, so whole files are split by regex.
All quantifiers are possessive, so matching takes linear time and constant stack for any field size.
"""

from __future__ import annotations

from threadmill.functions.literals import string

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\n]*+'
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# The byte range where Windows-1252 differs from ISO-8859-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def from_utf8(data: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({data} AS string))"


def from_windows_1252(data: str) -> str:
    """Decode bytes as Windows-1252, replacing undefined bytes with U+FFFD.

    Spark's closest supported charset is ISO-8859-1, so the characters that differ are remapped.
    """
    latin1_chars = string(_WINDOWS_BYTES.decode("latin-1"))
    cp1252_chars = string(_WINDOWS_BYTES.decode("cp1252", errors="replace"))
    return f"translate(decode({data}, 'ISO-8859-1'), {latin1_chars}, {cp1252_chars})"


def normalize_newlines(text: str) -> str:
    """Convert CRLF and CR line endings to LF."""
    return rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"


def split_file(text: str) -> str:
    """Split CSV text into records, including the header, each as an array of fields.

    Empty lines are skipped and empty fields become null. Whitespace is not trimmed.
    """
    records = f"regexp_extract_all({normalize_newlines(text)}, r'{_RECORD}', 0)"
    return f"transform({records}, line -> {split_record('line')})"


def split_record(record: str) -> str:
    """Split a CSV record into an array of unquoted fields."""
    quoted_pattern = rf"""r'\A"({_QUOTED_CONTENT})"?+'"""
    unescaped = f"""replace(regexp_extract(cell, {quoted_pattern}, 1), '""', '"')"""
    unquoted = f"concat({unescaped}, regexp_replace(cell, {quoted_pattern}, ''))"
    raw_fields = (
        f"""if(contains({record}, '"'), """
        f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1), split({record}, ','))"
    )
    return (
        f"""transform({raw_fields}, cell -> CASE WHEN cell IN ('', '"', '""') THEN NULL """
        f"""WHEN NOT startswith(cell, '"') THEN cell """
        f"""WHEN locate('"', cell, 2) = length(cell) THEN substring(cell, 2, length(cell) - 2) """
        f"""ELSE {unquoted} END)"""
    )


def to_integer(text: str) -> str:
    """Parse a field as a bigint, allowing a sign and surrounding spaces; null if invalid."""
    return f"try_cast(if({text} RLIKE r'{_INTEGER}', {text}, NULL) AS bigint)"


def is_malformed_integer(text: str) -> str:
    """Check whether a field fails to parse as an integer. An empty (null) field is valid."""
    return f"({text} IS NOT NULL AND {to_integer(text)} IS NULL)"


def is_decimal(text: str) -> str:
    """Check whether a field is numeric, with optional sign, fraction, exponent and spaces."""
    return f"{text} RLIKE r'{_DECIMAL}'"
