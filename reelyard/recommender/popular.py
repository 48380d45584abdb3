"""Model-free recommendations based on popularity and on co-occurrence of likes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.cooccurrence import top_cooccurring
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import top_per_group, top_rows, with_running_total
from reelyard.ratings.selection import select_likes
from reelyard.recommender.lists import LIST_LENGTH
from reelyard.sources.scratch import materialize

SHORTLIST_SIZE = 256


def recommend_popular_unseen(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend the ``k`` most-liked movies to each user, excluding any movie the user already has a row for."""
    like_counts = (
        select_likes(ratings)
        .groupBy("movieid")
        .agg(F.count_distinct("userid").alias("like_count"))
    )
    return top_unseen_movies(like_counts, "like_count", ratings, k)


def top_unseen_movies(
    movies: DataFrame,
    score_col: str,
    seen: DataFrame,
    k: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` unseen movies by ``score_col`` for each ``userid`` in ``seen``. Ties go to the lower id.

    A broadcast shortlist of the top movies covers most users. Only users who have seen too much of the shortlist
    fall back to the full ranking, at a cost proportional to their row count.
    """
    movies = materialize(movies.select("movieid", score_col), "popularity")
    seen = seen.filter(F.col("userid").isNotNull()).select("userid", "movieid")
    order_by = [F.desc(score_col), F.asc("movieid")]
    shortlist = F.broadcast(
        top_rows(movies, order_by, shortlist_size).withColumnRenamed("rank", "place")
    )

    seen_ranks = F.collect_set("place")
    unseen_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size(seen_ranks) + k), seen_ranks), 1, k
    )
    users = materialize(
        seen.join(shortlist, "movieid", "left")
        .groupBy("userid")
        .agg(unseen_ranks.alias("free")),
        "free-places",
    )
    is_covered = (F.array_max("free") <= shortlist_size) | F.lit(
        movies.count() <= shortlist_size
    )
    recs = (
        users.filter(is_covered)
        .select("userid", F.posexplode("free").alias("index", "place"))
        .join(shortlist, "place")
    )
    recs = recs.select(
        "userid", (F.col("index") + 1).alias("rank"), "movieid", score_col
    )

    fallback_users = users.filter(~is_covered).select("userid")
    if fallback_users.isEmpty():
        return recs
    fallback_recs = _top_unseen_from_full_ranking(
        movies, order_by, materialize(fallback_users, "raters"), seen, k
    )
    return recs.unionByName(fallback_recs.select(recs.columns))


def similar_movies_by_likes(
    ratings: DataFrame, k: int = LIST_LENGTH, min_shared: int = 3
) -> DataFrame:
    """Return each movie's top ``k`` neighbors by cosine similarity between the sets of users who like them."""
    neighbors = top_cooccurring(
        select_likes(ratings).toDF("member", "item"), k, min_shared
    )
    return neighbors.toDF(
        "movieid", "rank", "similar_movieid", "shared_users", "similarity"
    )


def _top_unseen_from_full_ranking(
    movies: DataFrame, order_by: list[Column], users: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen movies from a ranking of all movies.

    Only the first ``k`` ranks of each gap between a user's seen ranks need to be considered.
    """
    ranking = with_running_total(movies, [], order_by, F.lit(1)).withColumnRenamed(
        "running_total", "place"
    )
    ranking = materialize(ranking.drop("group_total"), "ranking")
    seen = materialize(
        lookup_join(seen, users, "userid", "left_semi").distinct(), "seen"
    )
    seen_ranks = lookup_join(seen, ranking, "movieid").select("userid", "place")
    seen_ranks = seen_ranks.unionByName(users.withColumn("place", F.lit(0)))
    gap_starts = seen_ranks.withColumn("place", F.col("place") + 1).subtract(seen_ranks)
    unseen_ranks = gap_starts.withColumn(
        "place", F.explode(F.sequence("place", F.col("place") + k - 1))
    ).subtract(seen_ranks)
    return lookup_join(
        materialize(top_per_group(unseen_ranks, ["userid"], ["place"], k), "places"),
        ranking,
        "place",
    )
