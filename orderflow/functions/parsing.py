"""Strict parsing of strings into schema types.

Spark's casts accept formats that the tables do not allow, such as exponents, tabs and partial dates, so
each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, isnull, length, lit, rlike, trim, when
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from orderflow.schema import Field

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
TYPE_PATTERNS = {
    IntegerType: INTEGER_PATTERN,
    LongType: INTEGER_PATTERN,
    DecimalType: r" *[+-]?[0-9]+(\.[0-9]+)? *",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
# Additional formats allowed in stored tables, matching what Spark writes.
STORED_TYPE_PATTERNS = TYPE_PATTERNS | {
    TimestampNTZType: r"[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    BooleanType: "(true|false)",
    DoubleType: r"( *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *|-?Infinity|NaN)",
}


def parse(text: Column, field: Field) -> Column:
    """Cast `text` to the field's type, returning null if invalid. Decimals are rounded half away from zero."""
    if isinstance(field.type, StringType):
        return text
    return when(_matches_type_pattern(text, field), trim(text).try_cast(field.type))


def parse_stored(text: Column, field: Field) -> Column:
    """Parse a value from a stored table. Like `parse`, but also accepts fractional seconds, booleans and doubles."""
    if isinstance(field.type, StringType):
        return text
    return when(
        _matches_type_pattern(text, field, STORED_TYPE_PATTERNS),
        trim(text).try_cast(field.type),
    )


def type_error_reason(text: Column, field: Field) -> Column:
    """Return the error code for `text`: 'too_long', 'bad_form' or 'out_of_range'. Null for valid or null input."""
    if isinstance(field.type, StringType):
        return when(length(text) > lit(field.max_length), "too_long")
    parse_failed = isnotnull(text) & isnull(parse(text, field))
    if isinstance(field.type, NumericType):
        return when(
            parse_failed,
            when(_matches_type_pattern(text, field), "out_of_range").otherwise(
                "bad_form"
            ),
        )
    return when(parse_failed, "bad_form")


def _matches_type_pattern(
    text: Column, field: Field, patterns: dict[type, str] = TYPE_PATTERNS
) -> Column:
    return rlike(text, lit(rf"\A{patterns[type(field.type)]}\z"))
