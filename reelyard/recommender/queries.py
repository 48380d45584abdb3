"""Predefined recommender queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue.queries import cleaned_movies
from reelyard.operators.combining import union_with_labels
from reelyard.ratings.queries import movie_titles, read_raw_ratings
from reelyard.ratings.selection import filter_usable_ratings, select_training_columns
from reelyard.recommender import biases, content, evaluation, popular, splitting, tuning
from reelyard.sources.store import scratch_store
from reelyard.sources.tables import read_table


def split_ratings_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the non-null ratings into materialized train and test sets, and return their labeled union."""
    splits = splitting.split_ratings(
        read_raw_ratings(spark, data_dir).filter("rating IS NOT NULL")
    )
    return union_with_labels(
        dict(zip(splitting.TRAIN_TEST_WEIGHTS, splits)), "split"
    ).select(*splits[0].columns, "split")


def split_ratings_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable rating to a split by hashing its user and movie ids."""
    return splitting.with_split(
        filter_usable_ratings(read_raw_ratings(spark, data_dir)),
        keys=splitting.USER_MOVIE_KEYS,
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the test set a model cannot score because of new users or movies."""
    return evaluation.cold_start_report(*_load_train_test(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of the global, movie and user mean baselines, for comparison with the model."""
    return evaluation.evaluate_baselines(*_load_train_test(spark, data_dir))


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user rating biases relative to the global mean."""
    return biases.fit_biases(read_raw_ratings(spark, data_dir))


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four hyperparameter candidates on validation data, save the best model, and return the report."""
    train, validation, _ = splitting.holdout_split(
        select_training_columns(read_raw_ratings(spark, data_dir)),
        tuning.FIT_VALIDATE_TEST_WEIGHTS,
    )
    result = tuning.tune_als(train, validation)
    result.model.save(scratch_store(spark, "model"))
    return result.report


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each of the two latest years using a model trained only on earlier years."""
    return evaluation.backtest_by_year(read_raw_ratings(spark, data_dir))


def predict_new_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of held-out movies from their catalogue metadata alone."""
    movies = cleaned_movies(spark, data_dir, "id_ori", *content.FEATURE_SOURCE_COLUMNS)
    return content.predict_held_out_movies(
        read_raw_ratings(spark, data_dir), read_table(spark, data_dir, "links"), movies
    )


def recommend_popular_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten most-liked movies they have not seen."""
    return popular.recommend_popular_unseen(read_raw_ratings(spark, data_dir))


def similar_movies_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies, based on the users who like both."""
    return popular.similar_movies_by_likes(read_raw_ratings(spark, data_dir))


def _load_train_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return splitting.holdout_split(read_raw_ratings(spark, data_dir))


def _load_train_test_without_timestamps(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return splitting.holdout_split(
        select_training_columns(read_raw_ratings(spark, data_dir))
    )
