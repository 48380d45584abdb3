"""CSV readers and writers.

Fields containing a comma, quote or line break are enclosed in double quotes, embedded quotes are doubled,
and backslash is not an escape character. Files written here also distinguish null (an empty field) from
the empty string (``""``), which readers preserve with ``lossless=True``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from reelyard.concurrency import map_concurrently
from reelyard.functions.columns import as_column
from reelyard.functions.text_values import cast_to_declared_type
from reelyard.operators.combining import union_all
from reelyard.sources.csv_records import (
    fields_sql,
    assign_chunks,
    annotate_lines_sql,
    records_sql,
    build_typed_projections,
    unquoted_sql,
)
from reelyard.sources.filesystem import SharedPath

# A value not expected to occur in any data, used to disable reader options that cannot be left empty.
SENTINEL_TOKEN = "~7c1e0b52a9d44f6e8b35d0c8f2a6e417"

WRITE_OPTIONS = {
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINE_SCHEMA = StructType().add("line", StringType())

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = (
    IntegerType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    StringType(),
)

# Every scan of the same files uses the same input splits, so line ids are stable across scans.
_LINE_POSITION_EXPRS = (
    "_metadata.file_block_start AS chunk",
    "monotonically_increasing_id() AS line_id",
)


def get_line_reader_config(multiline: bool = True) -> tuple[str, dict[str, str]]:
    """Return the format and options to read a directory tree as raw lines, splitting large files across tasks.

    With ``multiline=False``, Spark's CSV reader is used, which also skips headers and blank lines.
    """
    options = {"recursiveFileLookup": "true"}
    if multiline:
        return "text", options | {"lineSep": "\n"}
    return "csv", options | {"header": "true", "sep": SENTINEL_TOKEN, "quote": ""}


def table_records_sql(table: str, multiline: bool = True) -> str:
    """Build a query for each non-header ``record`` of a catalog table defined with :func:`get_line_reader_config`."""
    if not multiline:
        return f"(SELECT line AS record FROM {table})"
    lines_sql = f"(SELECT '' AS dataset, _metadata.file_path AS file_name, {', '.join(_LINE_POSITION_EXPRS)}, line FROM {table})"
    return f"(SELECT record FROM {records_sql(lines_sql, chunks_are_splits=True)} WHERE NOT is_header)"


def read_records(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read each dataset's directory into rows of ``dataset``, ``file_name``, ``is_header`` and the raw ``record``."""
    lines = union_all(
        _read_lines(spark, location).select(
            F.lit(dataset).alias("dataset"),
            _relative_file_path(SharedPath(spark, location).qualified()).alias(
                "file_name"
            ),
            *map(F.expr, _LINE_POSITION_EXPRS),
            "line",
        )
        for dataset, location in locations.items()
    )
    return spark.sql(records_sql("{lines}", chunks_are_splits=True), lines=lines)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    lossless: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, splitting large files across tasks. Parsing does not depend on file size.

    Without a schema, column names come from the first file's header and types are inferred in an extra full pass.
    Fields are matched by position: extra fields are ignored, and fields that are missing or fail to cast are null.

    Set ``multiline=False`` if no field can contain a line break. This saves a pass and skips whitespace-only lines.
    """
    if schema is None:
        schema = _infer_schema(read_records(spark, {"": path}))
    if multiline:
        records = read_records(spark, {"": path}).filter("NOT is_header")
    else:
        records = _read_lines(spark, path, multiline=False).toDF("record")
    return typed_records(records, schema, lossless=lossless)


def typed_records(
    records: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[str] = (),
    quoted: bool = True,
    lossless: bool = False,
) -> DataFrame:
    """Parse each raw ``record`` into the columns of the schema, followed by ``passthrough_cols``."""
    for projection in build_typed_projections(schema, quoted, lossless):
        records = records.selectExpr(*projection, *passthrough_cols)
    return records


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each raw ``record`` into one row per field, with a zero-based ``index`` and ``text`` (null if empty)."""
    fields = records.selectExpr(
        "*", f"posexplode({fields_sql('record')}) AS (index, text)"
    )
    return fields.withColumn("text", F.expr(unquoted_sql("text"))).drop("record")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. The rows round-trip through a ``lossless`` read.

    Infinity is written as ``1e999``, which overflows to infinity on read, because ``Infinity`` does not parse as a
    number.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    formatted = {
        name: F.replace(
            as_column(name).cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        for name in float_cols
    }
    df.withColumns(formatted).write.options(header="true", **WRITE_OPTIONS).csv(path)


def export_csv_folders(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Write each table to a new subdirectory named after it, and return the locations by table name."""
    locations = {name: f"{output_dir}/{name}" for name in tables}
    map_concurrently(
        spark, lambda name: write_csv(tables[name], locations[name]), tables
    )
    return locations


def restore_files(
    lines: DataFrame, output_dir: str, datasets: Sequence[str]
) -> dict[str, str]:
    """Rebuild the datasets' files from a table of lines in a new directory, and return each dataset's location.

    Large files are split at record boundaries into pieces that each repeat the header, so they are written in
    parallel. :func:`source_file_name` recovers the original file name.
    """
    spark = lines.sparkSession
    file_keys = ["dataset", "file_name"]
    annotated = spark.sql(
        annotate_lines_sql("{lines}"),
        lines=assign_chunks(lines.filter(F.col("dataset").isin(*datasets))),
    )
    columns = [*file_keys, "piece", "line_id", "line"]
    headers = (
        annotated.filter("is_header")
        .drop("piece")
        .join(annotated.select(*file_keys, "piece").distinct(), file_keys)
    )
    pieces = headers.select(columns).union(
        annotated.filter("NOT is_header").select(columns)
    )
    sorted_lines = pieces.repartition(*file_keys, "piece").sortWithinPartitions(
        *file_keys, "piece", "line_id"
    )
    sorted_lines.drop("line_id").write.partitionBy(*file_keys, "piece").text(output_dir)
    locations = {dataset: f"{output_dir}/dataset={dataset}" for dataset in datasets}
    for location in locations.values():
        SharedPath(spark, location).make_folder()
    return locations


def source_file_name() -> Column:
    """Return the original name of each row's source file, even for restored files. Only valid in a file scan."""
    restored_name = F.regexp_extract(
        _url_decode_path(F.col("_metadata.file_path")),
        r"/file_name=([^/]+)/piece=\d+/[^/]+$",
        1,
    )
    return _url_decode_path(
        F.coalesce(F.nullif(restored_name, F.lit("")), F.col("_metadata.file_name"))
    )


def _read_lines(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    file_format, options = get_line_reader_config(multiline)
    return spark.read.load(path, file_format, LINE_SCHEMA, **options)


def _infer_schema(records: DataFrame) -> StructType:
    """Infer a schema with names from the first file's header and the narrowest type that fits each column's values."""
    is_value = ~F.col("is_header") & F.col("text").isNotNull()
    cast_checks = [
        F.bool_and(F.when(is_value, cast_to_declared_type("text", dtype).isNotNull()))
        for dtype in _INFERRED_TYPES
    ]
    first_header = F.min(
        F.when(F.col("is_header"), F.struct("file_name", "text"))
    ).alias("heading")
    columns = (
        explode_fields(records)
        .groupBy("index")
        .agg(first_header, F.array(*cast_checks).alias("fits"))
    )
    columns = sorted(columns.filter("heading IS NOT NULL").collect())
    names = [
        column.heading.text or "_c"
        for column in columns
        if column.heading[0] == columns[0].heading[0]
    ]
    lowercase_names = [name.lower() for name in [*names, "_c"]]
    schema = StructType()
    for index, (name, column) in enumerate(zip(names, columns)):
        dtype = next(
            (
                dtype
                for dtype, castable in zip(_INFERRED_TYPES, column.fits)
                if castable
            ),
            StringType(),
        )
        schema.add(
            name if lowercase_names.count(name.lower()) == 1 else f"{name}{index}",
            dtype,
        )
    return schema


def _relative_file_path(base_dir: str) -> Column:
    """Return each row's file path relative to ``base_dir``. Only valid in a file scan."""
    relative_path = F.substr(
        _url_decode_path(F.col("_metadata.file_path")), F.lit(len(base_dir) + 2)
    )
    return F.coalesce(
        F.nullif(relative_path, F.lit("")),
        _url_decode_path(F.col("_metadata.file_name")),
    )


def _url_decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
