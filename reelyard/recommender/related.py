"""Content-based related titles from keywords, cast and crew. No ratings are needed, so unrated movies are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.catalogue.cleaning import select_cleaned_columns
from reelyard.catalogue.entities import build_movie_features
from reelyard.operators.feature_search import top_similar_sets
from reelyard.operators.joins import lookup_join
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import TableStore

RELATED_TITLES_TABLE = "related_titles"
DEFAULT_TOP_K = 10


def find_related_titles(
    raw_movies: DataFrame,
    keywords: DataFrame,
    credits: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most similar titles for each cleaned movie.

    The output columns are ``id_ori``, ``rank``, ``related_id``, ``shared_features`` and ``similarity``. The score is
    the cosine similarity over all keywords and people, each weighted by its IDF: ln(movies / movies with the feature).
    Ties go to the lower id, and a movie that shares no feature with nonzero weight gets no rows.
    """
    movies = materialize(
        select_cleaned_columns(raw_movies, "id_ori").distinct().toDF("item"), "movies"
    )
    features = build_movie_features(keywords, credits).toDF("item", "feature")
    features = lookup_join(
        features,
        movies,
        "item",
        "left_semi",
        keys_like=credits.select(F.col("id").alias("item")),
    )
    neighbors = top_similar_sets(features, movies.count(), k)
    return neighbors.toDF(
        "id_ori", "rank", "related_id", "shared_features", "similarity"
    )


def publish_related_titles(
    store: TableStore,
    raw_movies: DataFrame,
    keywords: DataFrame,
    credits: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write the result of :func:`find_related_titles` to the store and return the stored table."""
    with scratch_scope():
        store.write(
            RELATED_TITLES_TABLE, find_related_titles(raw_movies, keywords, credits, k)
        )
    return store.read(RELATED_TITLES_TABLE)
