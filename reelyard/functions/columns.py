"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier with backticks, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if it satisfies the predicate, otherwise null.

    Unlike ``when(predicate(value), value)``, this evaluates an expensive expression only once.
    """
    return F.get(F.filter(F.array(value), predicate), 0)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for either infinity and for NaN (which Spark orders above infinity), and null for null."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def is_missing(value: ColumnOrName, data_type: DataType) -> Column:
    """Return true for null, a floating-point NaN, or the string ``NaN`` (case-insensitive)."""
    value = as_column(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    if isinstance(data_type, StringType):
        return value.isNull() | value.rlike(r"(?i)\A *nan *\z")
    return value.isNull()
