"""Entry points for rating queries. Each takes a SparkSession and a data folder and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue.queries import cleaned_movies
from reelyard.catalogue.statistics import NUMERIC_COLUMNS
from reelyard.ratings import activity, audience, sampling
from reelyard.sources.csv_files import write_csv
from reelyard.sources.scratch import create_scratch_folder
from reelyard.sources.tables import read_table


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unfiltered ratings table."""
    return read_table(spark, data_dir, "ratings")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title for each ``movieid`` that has one in the cleaned catalogue."""
    movies = cleaned_movies(spark, data_dir, "id_ori", "title")
    return audience.get_movie_titles(read_table(spark, data_dir, "links"), movies)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating summary statistics per movie, with the title where available."""
    stats = activity.movie_rating_stats(read_raw_ratings(spark, data_dir))
    return stats.join(movie_titles(spark, data_dir), "movieid", "left").select(
        "movieid", "title", *stats.columns[1:]
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of ratings and of active and new users and movies."""
    return activity.monthly_rating_activity(read_raw_ratings(spark, data_dir))


def rating_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per user and per movie, showing the rating matrix's sparsity and skew."""
    return activity.rating_count_distribution(read_raw_ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 movies by row count. These are the hot keys in joins on ``movieid``."""
    return activity.most_rated_movies(read_raw_ratings(spark, data_dir))


def genre_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per genre and year."""
    return audience.genre_ratings_by_year(
        *_load_ratings_and_catalogue(spark, data_dir, "genres")
    )


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by mean rating, among those with at least 20 ratings."""
    return audience.top_rated_per_genre(
        *_load_ratings_and_catalogue(spark, data_dir, "genres")
    )


def approx_audience_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count for each genre, per year and overall."""
    return audience.audience_per_genre(
        *_load_ratings_and_catalogue(spark, data_dir, "genres")
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user and genre."""
    return audience.user_genre_profiles(
        *_load_ratings_and_catalogue(spark, data_dir, "genres")
    )


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between individual ratings and each numeric attribute of the rated movie."""
    return audience.rating_correlations(
        *_load_ratings_and_catalogue(spark, data_dir, *NUMERIC_COLUMNS)
    )


def director_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per director."""
    return audience.director_ratings(
        *[read_table(spark, data_dir, name) for name in ("ratings", "links", "credits")]
    )


def sample_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings from a 10% sample of users to CSV, then read them back and return them."""
    sample = sampling.sample_by_user(read_raw_ratings(spark, data_dir))
    path = f"{create_scratch_folder(spark, 'sample')}/ratings"
    write_csv(sample, path)
    return spark.read.csv(path, sample.schema, header=True)


def sample_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the separately delivered sample against the full ratings table, per user."""
    return sampling.reconcile_sample(
        read_table(spark, data_dir, "ratings_sample"), read_raw_ratings(spark, data_dir)
    )


def _load_ratings_and_catalogue(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    links = read_table(spark, data_dir, "links")
    return [
        read_raw_ratings(spark, data_dir),
        links,
        cleaned_movies(spark, data_dir, "id_ori", *columns),
    ]
