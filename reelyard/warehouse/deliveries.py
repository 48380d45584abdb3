"""Ingestion of CSV deliveries: table registration, schema inference and validation."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StructType

from reelyard.concurrency import map_concurrently
from reelyard.functions.text_values import cast_to_declared_type
from reelyard.operators.combining import union_with_labels
from reelyard.operators.profiling import null_counts
from reelyard.sources import schemas
from reelyard.sources.catalog import register_external_table
from reelyard.sources.csv_files import explode_fields
from reelyard.sources.csv_records import fields_sql, unquoted_sql
from reelyard.sources.scratch import materialize, materialize_partitions, scratch_scope
from reelyard.sources.store import Draft, TableStore

QUARANTINE = "quarantine"

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = {
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


def register_external_datasets(
    spark: SparkSession,
    locations: Mapping[str, str],
    single_line: Collection[str] = (),
    lossless: bool = False,
) -> dict[str, DataFrame]:
    """Register the five dataset directories as typed external tables in the current database.

    List datasets that have no multiline records in ``single_line`` to save a pass over their files.
    """
    return {
        name: register_external_table(
            spark,
            name,
            schema,
            locations[name],
            multiline=name not in single_line,
            lossless=lossless,
        )
        for name, schema in schemas.DECLARED_SCHEMAS.items()
    }


def count_column_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for each table and column."""
    return union_with_labels(
        {name: null_counts(df) for name, df in tables.items()}, "table_name"
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each dataset and header field.

    Column names come from the dataset's first file. Empty fields are ignored. A column falls back to ``string``
    if it has no values, or if no candidate type can parse every value.
    """
    fields_df = explode_fields(records).na.fill({"text": ""})
    is_value = ~F.col("is_header") & (F.col("text") != "")
    type_checks = {
        name: ~is_value | cast_to_declared_type("text", data_type).isNotNull()
        for name, data_type in _INFERRED_TYPES.items()
    }
    header_name = F.when(F.col("is_header"), F.col("text")).alias("heading")
    file_stats_df = fields_df.groupBy("dataset", "file_name", "index", header_name).agg(
        F.count_if(is_value).alias("values"),
        *[F.bool_and(check).alias(name) for name, check in type_checks.items()],
    )
    file_stats_df = materialize(file_stats_df, "field-types")

    first_files_df = file_stats_df.groupBy("dataset").agg(
        F.min("file_name").alias("first_file")
    )
    candidate_types = [
        F.when(F.bool_and(name) & (F.sum("values") > 0), name)
        for name in _INFERRED_TYPES
    ]
    return (
        file_stats_df.join(first_files_df, "dataset")
        .groupBy("dataset", (F.col("index") + 1).alias("position"))
        .agg(
            F.max(
                F.when(F.col("file_name") == F.col("first_file"), F.col("heading"))
            ).alias("column_name"),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.sum("values").alias("value_count"),
        )
        .filter(F.col("column_name").isNotNull())
    )


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate raw records against a schema, adding ``reason``, ``column_name``, ``field_count`` and ``row``.

    A valid record has a null ``reason`` and its typed fields in ``row``. For an invalid record, ``reason`` is
    ``too_few_fields``, ``too_many_fields``, or ``bad_value`` with the first failing column in ``column_name``.
    """
    records = records.withColumn("fields", F.expr(fields_sql("record")))
    raw_values = {
        column.name: F.expr(unquoted_sql(f"get(fields, {index})"))
        for index, column in enumerate(schema)
    }
    typed_columns = [
        cast_to_declared_type(raw_values[column.name], column.dataType).alias(
            column.name
        )
        for column in schema
    ]
    records = records.withColumns(
        {"field_count": F.size("fields"), "row": F.struct(*typed_columns)}
    )

    field_count = F.col("field_count")
    cast_failures = [
        F.when(raw_value.isNotNull() & F.col("row")[name].isNull(), name)
        for name, raw_value in raw_values.items()
    ]
    records = records.withColumn(
        "column_name", F.when(field_count == len(schema), F.coalesce(*cast_failures))
    )
    return records.withColumn(
        "reason", _rejection_reason(field_count, len(schema))
    ).drop("fields")


def load_delivery(
    store: TableStore,
    records: DataFrame,
    dataset_schemas: Mapping[str, StructType] = schemas.DECLARED_SCHEMAS,
) -> None:
    """Commit each dataset's valid records as a typed table, and the raw invalid records as ``quarantine``."""
    records = records.filter(
        F.col("dataset").isin(*dataset_schemas) & ~F.col("is_header")
    )
    records = records.select("dataset", "file_name", "record")
    with scratch_scope(), store.commit() as draft:
        dataset_dfs = dict(
            zip(
                dataset_schemas,
                materialize_partitions(
                    records, "dataset", list(dataset_schemas), "records"
                ),
            )
        )
        rejected_dfs = map_concurrently(
            store.spark,
            lambda name: _load_dataset(
                draft, name, dataset_dfs[name], dataset_schemas[name]
            ),
            dataset_schemas,
        )
        draft.write(
            QUARANTINE,
            union_with_labels(dict(zip(dataset_schemas, rejected_dfs)), "dataset"),
        )


def _load_dataset(
    draft: Draft, dataset: str, records: DataFrame, schema: StructType
) -> DataFrame:
    """Validate a dataset's records once, write the valid ones, and return the invalid ones."""
    validated_df = validate_records(records, schema)
    is_valid = F.col("reason").isNull()
    validated_df = materialize(
        validated_df.withColumn("record", F.when(~is_valid, F.col("record"))), "checked"
    )
    draft.write(dataset, validated_df.filter(is_valid).select("row.*"))
    return validated_df.filter(~is_valid).select(
        "file_name", "reason", "column_name", "field_count", "record"
    )


def _rejection_reason(field_count: Column, expected_count: int) -> Column:
    return (
        F.when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("column_name").isNotNull(), "bad_value")
    )
