"""The denormalized wide table ``all_info``: each rating joined with its movie's metadata and credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.catalogue.updates import apply_updates, write_raw_catalogue
from reelyard.functions.columns import finite_or_null, nan_to_null
from reelyard.operators.joins import lookup_join
from reelyard.operators.rows import conform_to_schema
from reelyard.operators.sizing import fits_broadcast, repartition_small_input
from reelyard.sources import schemas
from reelyard.sources.store import TableStore

ALL_INFO_TABLE = "all_info"

# Columns of the wide table, grouped by source table.
MOVIE_COLUMNS = (
    "adult",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "popularity",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "video",
    "vote_average",
)
RATING_COLUMNS = ("rating", "timestamp")
CREDIT_COLUMNS = ("casts", "crew")


def join_all_info(
    metadata: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """Inner join ratings, catalogue metadata and credits on the movie id.

    Inputs are not cleaned: duplicate ids fan out and unmatched ratings are dropped. A rating's ``movieid`` is
    used as the catalogue id, unless ``links`` is given to map between the two.

    Ratings are shuffled before they are widened, so the wide rows are never shuffled. The output is clustered
    by movie, which lets columnar formats store each movie's long strings once.
    """
    ratings = repartition_small_input(ratings.select("movieid", *RATING_COLUMNS))
    if links is None:
        ratings = ratings.withColumnRenamed("movieid", "id")
    else:
        ratings = lookup_join(
            ratings, links.select("movieid", F.col("tmdbid").alias("id")), "movieid"
        ).drop("movieid")
    movies_df = conform_to_schema(metadata.select(*MOVIE_COLUMNS), schemas.METADATA)
    dimension_dfs = [movies_df, credits.select("id", *CREDIT_COLUMNS)]
    if all(map(fits_broadcast, dimension_dfs)):
        ratings = ratings.sortWithinPartitions("id")
    return lookup_join(ratings, dimension_dfs, "id").select(
        *MOVIE_COLUMNS, *RATING_COLUMNS, *CREDIT_COLUMNS
    )


def store_all_info(
    store: TableStore, metadata: DataFrame, ratings: DataFrame, credits: DataFrame
) -> None:
    """Write the wide table and its source catalogue in one commit, so it can be refreshed incrementally."""
    with store.commit() as draft:
        write_raw_catalogue(draft, metadata)
        draft.write(ALL_INFO_TABLE, join_all_info(metadata, ratings, credits))


def refresh_all_info(
    store: TableStore, updates: DataFrame, ratings: DataFrame, credits: DataFrame
) -> None:
    """Apply catalogue updates to the stored wide table, rewriting only the files that contain a changed movie."""
    with store.commit() as draft:
        changed_df = apply_updates(draft, updates)
        draft.replace(
            ALL_INFO_TABLE,
            join_all_info(changed_df, ratings, credits),
            ["id"],
            of=changed_df,
        )


def totals_per_movie(all_info: DataFrame) -> DataFrame:
    """Compute control totals of the wide table per ``id``, for reconciliation after a load or refresh."""
    rating = finite_or_null("rating")
    credit_chars = sum(F.coalesce(F.length(name), F.lit(0)) for name in CREDIT_COLUMNS)
    return all_info.groupBy("id").agg(
        F.count("*").alias("row_count"),
        F.count(rating).alias("rated_rows"),
        F.avg(rating).alias("mean_rating"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("budget").alias("max_budget"),
        F.max("revenue").alias("max_revenue"),
        F.max(nan_to_null("popularity")).alias("max_popularity"),
        F.sum(credit_chars).alias("credit_chars"),
    )
