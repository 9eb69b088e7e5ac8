"""Build escaped SQL literals from data values."""

from __future__ import annotations

from collections.abc import Iterable

# "$" is escaped because Spark substitutes ${...} variables before it parses an expression.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def string(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"


def string_array(values: Iterable[str]) -> str:
    """Return an `array<string>` literal that keeps its type even when empty."""
    return f"CAST(array({', '.join(map(string, values))}) AS array<string>)"


def filter_allowed_values(array: str, values: Iterable[str]) -> str:
    """Filter a string array to the elements in `values`, using a hash lookup."""
    return f"filter({array}, element -> element IN ({', '.join(map(string, values)) or 'NULL'}))"
