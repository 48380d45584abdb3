"""Strict casts from strings to numbers, dates and booleans. Invalid input becomes null.

Spark's built-in casts are too lenient for scraped data: they accept ``1994`` as a date, ``4f`` as a
float and ``yes`` as a boolean. Each cast here validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
)

from reelyard.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_NUMBER_WITHOUT_EXPONENT_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_NUMBER_OR_NAN_PATTERN = rf"{_NUMBER_PATTERN}|\ANaN\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"

# The regex that a CSV field must match for each declared type.
_PATTERN_BY_TYPE = {
    IntegralType: _INTEGER_PATTERN,
    FloatType: _NUMBER_OR_NAN_PATTERN,
    DoubleType: _NUMBER_OR_NAN_PATTERN,
    BooleanType: _BOOLEAN_PATTERN,
    DateType: _DATE_PATTERN,
}


def is_number(text: ColumnOrName) -> Column:
    """Check whether the string is numeric: digits with an optional sign, fractional part and exponent."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def to_float(text: ColumnOrName) -> Column:
    """Cast a numeric string to a 32-bit float."""
    return F.when(is_number(text), as_column(text).try_cast("float"))


def to_whole_number(text: ColumnOrName) -> Column:
    """Cast a numeric string to ``bigint``, truncating the fractional part. Return null on overflow."""
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(
            text.rlike(_NUMBER_WITHOUT_EXPONENT_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~is_number(text) | (magnitude >= 1e19), F.lit(None))
        .when(magnitude < 1, F.lit(0))
        .otherwise(text.try_cast("decimal(38,19)").try_cast("bigint"))
    )


def to_date(text: ColumnOrName) -> Column:
    """Cast a string to a date if it is a valid date in exactly the format ``yyyy-MM-dd``."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def cast_to_declared_type(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast a CSV field to the type declared in its table schema.

    Integers allow no fractional part or spaces, floats also accept ``NaN``, and booleans accept ``true`` or
    ``false`` (case-insensitive).
    """
    text = as_column(text)
    pattern = _get_type_pattern(data_type)
    return (
        F.when(text.rlike(pattern), text.try_cast(data_type))
        if pattern
        else text.try_cast(data_type)
    )


def build_cast_sql(text: str, data_type: DataType) -> str:
    """Build the SQL equivalent of :func:`cast_to_declared_type`, for use in a catalog view."""
    cast_sql = f"try_cast({text} AS {data_type.simpleString()})"
    pattern = _get_type_pattern(data_type)
    return f"if({text} RLIKE r'{pattern}', {cast_sql}, NULL)" if pattern else cast_sql


def _get_type_pattern(data_type: DataType) -> str | None:
    return next(
        (
            pattern
            for type_class, pattern in _PATTERN_BY_TYPE.items()
            if isinstance(data_type, type_class)
        ),
        None,
    )
