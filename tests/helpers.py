"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelyard.sources import schemas

NAN, INF = float("nan"), float("inf")

RAW_TABLES = (
    "ratings",
    "ratings_sample",
    "movies_metadata",
    "metadata_updates",
    "credits",
    "movie_keywords",
    "links",
    "csv_lines",
)

# Force large-table query plans on small inputs: no automatic broadcast joins and no shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def movie(id: int | None, **changes: object) -> dict:
    """Build a raw catalogue row that passes validation and does not duplicate another id's row."""
    list_defaults = {
        "genres": "[]",
        "production_companies": "[]",
        "production_countries": "[]",
    }
    return (
        dict.fromkeys(schemas.RAW_METADATA.names)
        | list_defaults
        | {"id": id, "title": f"Movie {id}"}
        | changes
    )


def make_catalogue_df(spark: SparkSession, *movies: dict) -> DataFrame:
    return table(spark, schemas.RAW_METADATA, [row.values() for row in movies])


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ratings DataFrame from (userid, movieid, rating) rows with an optional timestamp."""
    return table(spark, schemas.RATINGS, rows)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats match to nine digits."""
    actual, expected = (
        sorted(collect_rows(x) if isinstance(x, DataFrame) else x, key=_sort_key)
        for x in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL query run in DuckDB on the raw tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(
        *[zip(*result.to_pydict().values()) for result in (actual, expected)]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]
