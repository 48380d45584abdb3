"""Row-level cleaning transformations. None requires a shuffle, and all work with ``DataFrame.transform``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.functions.columns import as_column, quoted
from reelyard.functions.text_values import (
    to_date,
    cast_to_declared_type,
    to_float,
    to_whole_number,
)

_CONVERTERS_BY_TYPE = {"bigint": to_whole_number, "float": to_float, "date": to_date}


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select the given columns in order. Pass a mapping to rename them as well."""
    aliases = columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    return df.select([as_column(name).alias(alias) for name, alias in aliases.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Raises ``ValueError`` for unknown columns or duplicate output names."""
    if unknown_columns := sorted(set(mapping) - set(df.columns)):
        raise ValueError(f"no such columns: {unknown_columns}")
    new_names = [mapping.get(name, name) for name in df.columns]
    if len({name.lower() for name in new_names}) < len(new_names):
        raise ValueError(f"renaming would repeat a column name: {new_names}")
    return df.toDF(*new_names)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows that match a predicate, given as a Column or a SQL expression."""
    return df.filter(predicate)


def exclude_ids(
    df: DataFrame, ids: Iterable[int | str], column: str = "id"
) -> DataFrame:
    """Drop rows whose id is null or in ``ids``. The ids are cast to the column's type for comparison."""
    is_excluded = as_column(column).isin(
        [F.lit(value).try_cast(df.schema[column].dataType) for value in ids]
    )
    return df.filter(
        as_column(column).isNotNull() & ~F.coalesce(is_excluded, F.lit(False))
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows that have a null in any of the given columns."""
    for name in columns:
        df = df.filter(as_column(name).isNotNull())
    return df


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and drop rows where any of them is null or NaN."""
    return project(df, columns).na.drop("any")


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, bool | int | float | str]
) -> DataFrame:
    """Replace nulls and NaNs with each column's fill value."""
    return df.na.fill({quoted(name): value for name, value in fill_values.items()})


def fill_empty_lists(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Replace values that exactly match the string ``[]`` with each column's placeholder."""
    return df.withColumns(
        {
            name: F.when(as_column(name) == "[]", placeholder).otherwise(
                as_column(name)
            )
            for name, placeholder in placeholders.items()
        }
    )


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``bigint``, ``float`` or ``date``. Invalid values become null.

    Casting to ``bigint`` accepts any number and truncates its fractional part.
    """
    if unsupported := sorted(set(types.values()) - set(_CONVERTERS_BY_TYPE)):
        raise ValueError(
            f"cannot convert to {unsupported}; choose from {sorted(_CONVERTERS_BY_TYPE)}"
        )
    current_types = dict(df.dtypes)
    casts = {
        name: dtype for name, dtype in types.items() if current_types[name] != dtype
    }
    return df.withColumns(
        {
            name: _CONVERTERS_BY_TYPE[dtype](as_column(name).cast("string"))
            for name, dtype in casts.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in the schema. Values that cannot be cast become null."""
    current_types = {field.name: field.dataType for field in df.schema}
    fields_to_cast = [
        field
        for field in schema
        if current_types.get(field.name, field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            f.name: cast_to_declared_type(as_column(f.name).cast("string"), f.dataType)
            for f in fields_to_cast
        }
    )
