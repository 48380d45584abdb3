"""Resumable pipeline from delivered rating files to published recommendations.

Each completed stage is committed as a version of the output folder. Rerunning the job with the same folder
resumes after the last completed stage, so a new delivery needs a new output folder and database.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelyard.ratings.selection import load_ratings
from reelyard.recommender.lists import USER_LISTS, recommend_for_users
from reelyard.recommender.model import USER_FACTORS, RatingModel
from reelyard.recommender.training import fit_als
from reelyard.sources import schemas
from reelyard.sources.catalog import (
    DEFAULT_DATABASE,
    ensure_database,
    register_external_table,
)
from reelyard.sources.csv_files import restore_files
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import TableStore

_RATING_FILES_DIR = "rating_files"


def recommend_from_lines(
    lines: DataFrame, output_dir: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Rebuild the rating files from their lines in the output folder, then run :func:`recommend_from_files`."""
    store = TableStore(lines.sparkSession, output_dir)
    if _RATING_FILES_DIR not in store.snapshot().properties:
        with scratch_scope(), store.commit() as txn:
            restore_dir = f"{store.folder}/{_RATING_FILES_DIR}/{uuid4().hex}"
            txn.properties[_RATING_FILES_DIR] = restore_files(
                lines, restore_dir, ["ratings"]
            )["ratings"]
    return recommend_from_files(
        store.spark,
        store.snapshot().properties[_RATING_FILES_DIR],
        output_dir,
        database,
    )


def recommend_from_files(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Register the files as the ``ratings`` table, train on the full table and publish per-user recommendations."""
    ensure_database(spark, database)
    register_external_table(
        spark, "ratings", schemas.RATINGS, ratings_dir, multiline=False
    )
    store = TableStore(spark, output_dir)
    if USER_FACTORS not in store.snapshot():
        with scratch_scope(), store.commit() as txn:
            fit_als(
                materialize(load_ratings(spark, f"{database}.ratings"), "ratings")
            ).write(txn)
    if USER_LISTS not in store.snapshot():
        model = RatingModel.read(store.snapshot())
        rating_counts = model.users.select("id", "rating_count").toDF(
            "userid", "user_ratings"
        )
        store.write(
            USER_LISTS, recommend_for_users(model).join(rating_counts, "userid")
        )
    return store.read(USER_LISTS)
