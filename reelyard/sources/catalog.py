"""Helpers for databases and CSV-backed tables in the Spark catalog. Hive support is not required."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelyard.functions.columns import quoted as identifier
from reelyard.sources.csv_files import (
    LINE_SCHEMA,
    SENTINEL_TOKEN,
    WRITE_OPTIONS,
    get_line_reader_config,
    table_records_sql,
)
from reelyard.sources.csv_records import build_typed_projections
from reelyard.sources.filesystem import SharedPath
from reelyard.sources.scratch import create_scratch_folder

DEFAULT_DATABASE = "movies"

# Multiline CSV files are not splittable (one task per file), so cap the file size of CSV tables.
_RECORDS_PER_FILE = 250_000

# Spark reads every field equal to its nullValue option as null, even a quoted one. Setting the option
# to an unused sentinel means that only unquoted empty fields are read as null.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": SENTINEL_TOKEN}


class TableExistsError(RuntimeError):
    """Raised when a job would overwrite an existing catalog table."""


def ensure_database(
    spark: SparkSession, name: str = DEFAULT_DATABASE, location: str | None = None
) -> None:
    """Create the database if it does not exist, and set it as the current database."""
    location_clause = (
        ""
        if location is None
        else f" LOCATION {_sql_string_literal(SharedPath(spark, location).qualified())}"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)}{location_clause}")
    spark.catalog.setCurrentDatabase(identifier(name))


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Switch to a new database in scratch storage, and restore the previous current database on exit."""
    previous_database = spark.catalog.currentDatabase()
    name = f"reelyard_scratch_{uuid4().hex}"
    ensure_database(spark, name, create_scratch_folder(spark, "database"))
    try:
        yield name
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def require_table_absent(spark: SparkSession, name: str) -> None:
    """Raise :class:`TableExistsError` if the table already exists in the catalog."""
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    quoted: bool = True,
    multiline: bool = True,
    lossless: bool = False,
) -> DataFrame:
    """Register a directory of CSV files as a typed table in the current database, unless ``name`` already exists.

    Creates the external table ``<name>_lines`` over the directory, and a view ``name`` that parses and casts its
    records the same way as ``read_csv``. No data is copied, and dropping either one leaves the files in place. With
    ``quoted=False``, every comma is a delimiter and every line is a record.
    """
    view_name = _qualify_table_name(spark, name)
    lines_table = _qualify_table_name(spark, f"{name}_lines")
    if not spark.catalog.tableExists(view_name):
        require_table_absent(spark, lines_table)
        file_format, options = get_line_reader_config(multiline and quoted)
        spark.catalog.createTable(
            lines_table,
            SharedPath(spark, location).qualified(),
            file_format,
            LINE_SCHEMA,
            **options,
        )
        query = table_records_sql(lines_table, multiline and quoted)
        for projection in build_typed_projections(schema, quoted, lossless):
            query = f"(SELECT {', '.join(projection)} FROM {query})"
        spark.sql(f"CREATE VIEW {view_name} AS {query}")
    return spark.table(view_name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop the view and table created by :func:`register_external_table`, leaving the data files in place."""
    lines_table = _qualify_table_name(spark, f"{name}_lines")
    if spark.catalog.getTable(lines_table).tableType != "EXTERNAL":
        raise ValueError(f"{lines_table} is not an external table")
    spark.sql(f"DROP VIEW IF EXISTS {_qualify_table_name(spark, name)}")
    spark.sql(f"DROP TABLE {lines_table}")


def save_table(
    df: DataFrame, name: str, format: str = "csv", text_compression: str = "none"
) -> DataFrame:
    """Save the DataFrame as a new managed table and return it as read back from the catalog.

    CSV tables are comma-delimited and newline-terminated, have no header, and round-trip every value unchanged.
    ``text_compression`` sets the compression codec for their files.
    """
    spark = df.sparkSession
    require_table_absent(spark, name)
    csv_writer = df.write.format("csv").options(
        multiLine="true", maxRecordsPerFile=_RECORDS_PER_FILE, **WRITE_OPTIONS
    )
    csv_writer = csv_writer.option("compression", text_compression)
    if format != "csv":
        df.write.format(format).saveAsTable(name)
    elif len(df.columns) == 1:
        # With a single column, a null would become an empty line, which readers skip. Write the sentinel instead.
        csv_writer.options(**_KEEP_EMPTY_STRING_OPTIONS).saveAsTable(name)
    else:
        csv_writer.saveAsTable(name)
        spark.sql(
            f"ALTER TABLE {name} SET SERDEPROPERTIES ('nullValue' = {_sql_string_literal(SENTINEL_TOKEN)})"
        )
    return spark.table(name)


def _qualify_table_name(spark: SparkSession, name: str) -> str:
    """Qualify the table name with the current database, so that a temporary view cannot shadow it."""
    return f"{spark.catalog.currentDatabase()}.{identifier(name)}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
