"""Coerce raw values to a table's schema. Invalid values never cause a row to be dropped."""

from __future__ import annotations

from threadmill.schema import Field, FieldKind

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Enforce exact formats. Spark's cast alone would also accept partial and padded dates.
_FORMAT_PATTERNS = {
    FieldKind.DATE: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
    FieldKind.TIMESTAMP: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def repair_field(field: Field) -> str:
    """Build the expression that coerces a raw field to its declared type.

    Missing required numbers become 0 and missing required text becomes ''. Empty optional text
    becomes null. Integers are clamped to 32 bits, text is truncated to `max_length` if set, and
    invalid or incorrectly formatted dates become null.
    """
    value = field.name
    if field.kind in _FORMAT_PATTERNS:
        matches_format = f"{value} RLIKE r'{_FORMAT_PATTERNS[field.kind]}'"
        return f"try_cast(if({matches_format}, {value}, NULL) AS {field.kind.value})"
    if field.kind is FieldKind.TEXT:
        text = (
            f"substring({value}, 1, {field.max_length})" if field.max_length else value
        )
        return (
            f"if({value} = '', NULL, {text})"
            if field.optional
            else f"coalesce({text}, '')"
        )
    if field.kind is FieldKind.INTEGER:
        value = (
            f"CASE WHEN {value} < {INT_MIN} THEN {INT_MIN} "
            f"WHEN {value} > {INT_MAX} THEN {INT_MAX} ELSE {value} END"
        )
    number = f"CAST({value} AS {field.kind.value})"
    return number if field.optional else f"coalesce({number}, 0)"


def repair_conditions(field: Field) -> dict[str, str]:
    """Map each repair type that applies to a raw field to the SQL predicate that triggers it."""
    value = field.name
    if field.kind in _FORMAT_PATTERNS:
        return {"bad_date": f"{repair_field(field)} IS NULL"}
    conditions = {}
    if not field.optional:
        conditions["defaulted"] = (
            f"{value} IS NULL" if field.is_number else f"coalesce({value}, '') = ''"
        )
    if field.max_length:
        conditions["cut"] = f"length({value}) > {field.max_length}"
    if field.kind is FieldKind.INTEGER:
        conditions["clamped"] = f"{value} NOT BETWEEN {INT_MIN} AND {INT_MAX}"
    return conditions
