"""Parse JSON-like string columns into maps and arrays, and flatten them into columns and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.functions.columns import ColumnOrName, as_column, quoted
from reelyard.functions.nested_text import concat_names, parse_entries, parse_object

CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"


def parse_json_map(
    df: DataFrame, column: str, output_column: str, normalize: bool = True
) -> DataFrame:
    """Parse a JSON object column into a map of strings. Malformed values become null."""
    return df.withColumn(output_column, parse_object(column, normalize))


def parse_json_array(
    df: DataFrame,
    column: str,
    schema: Sequence[str] | StructType,
    output_column: str,
    normalize: bool = True,
) -> DataFrame:
    """Parse a JSON array column into an array of structs. Malformed values become null."""
    return df.withColumn(output_column, parse_entries(column, schema, normalize))


def extract_field(
    df: DataFrame, column: str, field: str, output_column: str
) -> DataFrame:
    """Extract a field from a struct, or from every struct in an array, preserving order."""
    return df.withColumn(output_column, as_column(column)[field])


def join_names(
    df: DataFrame, column: str, output_column: str, sep: str = ","
) -> DataFrame:
    """Concatenate the names in an array of structs into a delimited string column."""
    return df.withColumn(output_column, concat_names(column, sep))


def explode_entities(
    df: DataFrame, column: ColumnOrName, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows with ``keep_columns``, a 1-based ``position`` and the struct's fields."""
    # posexplode_outer stops the optimizer from adding a non-empty filter that would parse the string again.
    entries = df.select(
        *keep_columns, F.posexplode_outer(as_column(column)).alias("_index", "_entry")
    )
    return entries.filter(F.col("_index").isNotNull()).select(
        *keep_columns, (F.col("_index") + 1).alias("position"), "_entry.*"
    )


def map_key_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows that contain each ``map_key`` (``row_count``) and have a non-null value (``filled_count``)."""
    keys = df.select(
        column, F.explode(F.array_distinct(F.map_keys(column))).alias("map_key")
    )
    return keys.groupBy("map_key").agg(
        F.count("*").alias("row_count"),
        F.count(as_column(column)[F.col("map_key")]).alias("filled_count"),
    )


def distinct_map_keys(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return one row per distinct ``key`` in a map column."""
    return df.select(F.explode(F.map_keys(as_column(column))).alias("key")).distinct()


def discover_map_keys(
    df: DataFrame, column: ColumnOrName, max_keys: int | None = None
) -> list[str]:
    """Collect the sorted keys of a map column. Set ``max_keys`` to raise rather than produce a very wide table."""
    keys_df = distinct_map_keys(df, column)
    keys = [
        row.key
        for row in (
            keys_df.collect() if max_keys is None else keys_df.take(max_keys + 1)
        )
    ]
    if max_keys is not None and len(keys) > max_keys:
        raise ValueError(
            f"the map has more than {max_keys} different keys; name the ones you need"
        )
    return sorted(keys)


def pivot_map(
    df: DataFrame,
    column: str,
    keys: Sequence[str] | None = None,
    allow_clashes: bool = False,
) -> DataFrame:
    """Replace a map column with one column per key, defaulting to every key in the data.

    A key that collides with another column's name raises an error unless ``allow_clashes`` is set. Name
    collisions are resolved by appending underscores. Names are compared case-insensitively unless the session
    is case-sensitive, and lowercase keys take precedence.
    """
    keys = discover_map_keys(df, column) if keys is None else keys
    normalize_case = (
        str if df.sparkSession.conf.get(CASE_SENSITIVE_CONF) == "true" else str.lower
    )
    other_columns = [name for name in df.columns if name != column]
    used_names = set(map(normalize_case, other_columns))
    aliases = {}
    if not allow_clashes and (
        collisions := [key for key in keys if normalize_case(key) in used_names]
    ):
        raise ValueError(f"map keys clash with column names: {collisions}")
    for key in sorted(keys, key=lambda key: key != key.lower()):
        aliases[key] = key
        while normalize_case(aliases[key]) in used_names:
            aliases[key] += "_"
        used_names.add(normalize_case(aliases[key]))
    return df.select(
        *map(quoted, other_columns),
        *[as_column(column)[key].alias(aliases[key]) for key in keys],
    )
