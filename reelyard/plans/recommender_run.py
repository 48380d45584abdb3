"""Recommender job: trains on a catalog table of ratings and writes the model, test metrics and both top-k tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.concurrency import map_concurrently
from reelyard.ratings.selection import load_ratings
from reelyard.recommender.evaluation import evaluate_holdout
from reelyard.recommender.lists import (
    MOVIE_LISTS,
    USER_LISTS,
    recommend_for_items,
    recommend_for_users,
)
from reelyard.recommender.model import AlsSettings
from reelyard.recommender.splitting import holdout_split
from reelyard.recommender.training import fit_als
from reelyard.sources.scratch import scratch_scope
from reelyard.sources.store import Snapshot, TableStore

METRICS_TABLE = "metrics"


def run_recommender(
    spark: SparkSession,
    table: str,
    output_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> Snapshot:
    """Split, train and evaluate, then commit the model, metrics and recommendations as a single version.

    ``settings.seed`` controls both the train/test split and the factor initialization.
    """
    store = TableStore(spark, output_dir)
    with scratch_scope(), store.commit() as txn:
        train, test = holdout_split(
            load_ratings(spark, table).select("userid", "movieid", "rating"),
            seed=settings.seed,
        )
        model = fit_als(train, settings).write(txn)
        output_builders = {
            METRICS_TABLE: lambda: evaluate_holdout(model, test),
            USER_LISTS: lambda: recommend_for_users(model),
            MOVIE_LISTS: lambda: recommend_for_items(model),
        }
        map_concurrently(
            spark,
            lambda name: txn.write(name, output_builders[name]()),
            output_builders,
        )
    return store.snapshot()


def summarize_run(snapshot: Snapshot) -> DataFrame:
    """Return a single row with the stored metrics and the row count of each recommendation table."""
    row_counts = {
        "user_list_rows": snapshot.read(USER_LISTS).count(),
        "movie_list_rows": snapshot.read(MOVIE_LISTS).count(),
    }
    return snapshot.read(METRICS_TABLE).withColumns(
        {name: F.lit(count).cast("bigint") for name, count in row_counts.items()}
    )
