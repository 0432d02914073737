"""Validation of JSON values, which are parsed as VARIANT to distinguish `7`, `7.0` and `"7"`."""

from offermill.functions.numbers import DIGITS_PATTERN, NUMBER_PATTERN
from offermill.functions.sql import regex_full_match


def json_type(value: str) -> str:
    """Return `string`, `number`, `boolean`, `null`, `array` or `object`, or SQL NULL if missing."""
    return f"""CASE left(schema_of_variant({value}), 3)
        WHEN 'STR' THEN 'string'
        WHEN 'BIG' THEN 'number'
        WHEN 'DEC' THEN 'number'
        WHEN 'DOU' THEN 'number'
        WHEN 'BOO' THEN 'boolean'
        WHEN 'VOI' THEN 'null'
        WHEN 'ARR' THEN 'array'
        WHEN 'OBJ' THEN 'object' END"""


def json_text(value: str) -> str:
    """Cast any JSON value to STRING. JSON null becomes SQL NULL."""
    return f"try_cast({value} AS STRING)"


def json_string(value: str) -> str:
    """Return the value of a JSON string, or null for any other JSON type."""
    return (
        f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN {json_text(value)} END"
    )


def is_valid_supplier_id(value: str) -> str:
    """Check whether the value is a positive JSON integer or a digit string, and fits in BIGINT."""
    supplier_id = f"try_cast({json_text(value)} AS BIGINT)"
    return f"""(CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN {supplier_id} > 0
        WHEN 'STRING' THEN {regex_full_match(json_text(value), DIGITS_PATTERN)} AND {supplier_id} IS NOT NULL
        ELSE false END)"""


def is_valid_number(value: str) -> str:
    """Check whether the value is a JSON number or a numeric string, regardless of magnitude."""
    # A JSON number that overflows a double is read as 'Infinity', which the pattern rejects.
    matches_pattern = regex_full_match(json_text(value), NUMBER_PATTERN)
    return (
        f"coalesce({matches_pattern} OR schema_of_variant({value}) = 'DOUBLE', false)"
    )


def is_within_image_limit(entries: str, limit: int) -> str:
    """Check whether an image array is null or has at most `limit` entries, including duplicates."""
    return f"coalesce(array_size({entries}) <= {limit:d}, true)"
