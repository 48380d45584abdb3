"""Referential integrity checks. Rows are aggregated per id before joining, so no join here can fan out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.combining import union_all
from reelyard.sources.tables import TABLE_BY_DATASET

# Pairs of a child column and the parent column it references, each as (dataset, column).
FOREIGN_KEYS = (
    (("ratings", "movieid"), ("links", "movieid")),
    (("ratings", "movieid"), ("metadata", "id")),
    (("links", "tmdbid"), ("metadata", "id")),
    (("credits", "id"), ("metadata", "id")),
    (("keywords", "id"), ("metadata", "id")),
    (("metadata", "id"), ("credits", "id")),
)


def check_referential_integrity(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows whose key is null, orphaned, or matches multiple parent rows."""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("children"))), F.lit(0))

    is_orphan = F.col("id").isNotNull() & F.col("parents").isNull()
    metrics = [
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.col("id").isNull()).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
        count_rows_where(F.col("parents") > 1).alias("ambiguous_rows"),
    ]
    return union_all(
        _count_rows_per_id(datasets[child], child_key, "children")
        .join(_count_rows_per_id(datasets[parent], parent_key, "parents"), "id", "left")
        .agg(
            F.lit(f"{TABLE_BY_DATASET[child]}.{child_key}").alias("child"),
            F.lit(f"{TABLE_BY_DATASET[parent]}.{parent_key}").alias("parent"),
            *metrics,
        )
        for (child, child_key), (parent, parent_key) in FOREIGN_KEYS
    )


def audit_join_fanout(
    metadata: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the rated movies whose rating rows are dropped or duplicated by the wide table's join."""
    return (
        _count_rows_per_id(
            ratings.filter(F.col("movieid").isNotNull()), "movieid", "rating_rows"
        )
        .join(_count_rows_per_id(metadata, "id", "metadata_rows"), "id", "left")
        .join(_count_rows_per_id(credits, "id", "credits_rows"), "id", "left")
        .na.fill(0, ["metadata_rows", "credits_rows"])
        .withColumn(
            "joined_rows",
            F.col("rating_rows") * F.col("metadata_rows") * F.col("credits_rows"),
        )
        .filter(F.col("joined_rows") != F.col("rating_rows"))
        .withColumnRenamed("id", "movieid")
    )


def _count_rows_per_id(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("id")).agg(F.count("*").alias(count_column))
