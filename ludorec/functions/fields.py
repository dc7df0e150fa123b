"""Parsers for single text fields. Each returns the typed value, or null for malformed input.

Spark's casts are more lenient than the export format (they accept ``" 7"``, ``nan`` and ``inf``),
so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Field formats: a signed integer, a floating-point literal with optional padding and type suffix,
# and zero or more Unicode decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
FINITE_NUMBER_PATTERN = rf"^[\x00-\x20]*+[+-]?{DECIMAL_PATTERN}[\x00-\x20]*+\z"
NUMBER_PATTERN = (
    rf"^[\x00-\x20]*+[+-]?(?:NaN|Infinity|{DECIMAL_PATTERN})[\x00-\x20]*+\z"
)
DIGITS_PATTERN = r"^\p{Nd}*+\z"


def integer(field: Column) -> Column:
    """Parse a signed 32-bit integer. Whitespace is not allowed."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def quoted_integer(field: Column) -> Column:
    """Parse an integer after removing all double quotes."""
    return integer(replace(field, lit('"'), lit("")))


def number(field: Column) -> Column:
    """Parse a double, accepting ``NaN`` and ``Infinity``."""
    return when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def finite_number(field: Column) -> Column:
    """Parse a double, returning null for NaN, infinity or overflow."""
    value = field.try_cast("double")
    return when(
        field.rlike(FINITE_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def is_all_digits(field: Column) -> Column:
    """Check whether the field contains only Unicode decimal digits. True for an empty string."""
    return field.rlike(DIGITS_PATTERN)
