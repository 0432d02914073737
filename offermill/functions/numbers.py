"""Parsers for supplier numeric strings, allowing padding, signs, decimal commas and exponents.

Input is validated with a regex because Spark's casts also accept `NaN`, `inf` and `15d`.
Every parser returns null if the input is not numeric or overflows the target type.
"""

from offermill.functions.sql import regex_full_match

DIGITS_PATTERN = r"\s*+[0-9]++\s*+"
INTEGER = r"\s*+[+-]?[0-9]++\s*+"
NUMBER_PATTERN = (
    r"\s*+[+-]?(?:[0-9]++(?:[.,][0-9]*+)?|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
)


def to_id(text: str) -> str:
    """Parse an integer string as BIGINT; `'007'` and `' 7 '` both yield 7."""
    return f"CASE WHEN {regex_full_match(text, INTEGER)} THEN try_cast({text} AS BIGINT) END"


def to_price(text: str) -> str:
    """Parse a numeric string as DECIMAL(15,2), rounding half away from zero."""
    return _to_decimal(text, "DECIMAL(15,2)")


def to_days(text: str) -> str:
    """Parse a numeric string as INT, truncating toward zero."""
    # The decimal cast would round a long run of fractional nines up into the integer part.
    # The twelfth consecutive nine is never in the integer part of an INT, so it is safe to zero.
    without_carry = f"replace({text}, '999999999999', '999999999990')"
    return f"""CASE
        WHEN {regex_full_match(text, INTEGER)} THEN try_cast({text} AS INT)
        ELSE try_cast({_to_decimal(without_carry, "DECIMAL(38,27)")} div 1 AS INT) END"""


def _to_decimal(text: str, decimal_type: str) -> str:
    # Check the magnitude as a double first to avoid expanding an extreme exponent.
    normalized = f"replace({text}, ',', '.')"
    magnitude = f"abs(try_cast({normalized} AS DOUBLE))"
    return f"""CASE
        WHEN NOT {regex_full_match(text, NUMBER_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-3 THEN CAST(0 AS {decimal_type})
        WHEN {magnitude} < 1e14 THEN try_cast({normalized} AS {decimal_type}) END"""
