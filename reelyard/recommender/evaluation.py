"""Evaluation of the rating model on held-out data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.concurrency import map_concurrently
from reelyard.functions.epoch import utc_year
from reelyard.operators.combining import (
    union_with_labels,
    union_all,
    fill_missing_labels,
)
from reelyard.operators.joins import lookup_join
from reelyard.ratings.selection import (
    ID_COLUMN_BY_SIDE,
    filter_dated_ratings,
    select_likes,
    totals_by_side,
)
from reelyard.recommender.lists import LIST_LENGTH, recommend_for_users
from reelyard.recommender.model import AlsSettings, RatingModel, predict_ratings
from reelyard.recommender.popular import top_unseen_movies
from reelyard.recommender.training import fit_als
from reelyard.sources.scratch import materialize, materialize_partitions

_COLD_START_STATUSES = ("scored", "new_user", "new_movie", "new_both")
_BACKTEST_SCHEMA = "test_year int, train_rows bigint, test_rows bigint, scored_rows bigint, rmse double, mean_rmse double"


def rmse(
    df: DataFrame, label: str = "rating", prediction: str = "prediction"
) -> DataFrame:
    """Return one row with the ``rmse`` over the ``n`` rows that have both a label and a prediction."""
    error = F.col(label).cast("double") - F.col(prediction)
    return df.filter(~F.isnan(error)).agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.count(error).alias("n")
    )


def sum_squared_errors(
    model: RatingModel, test: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``test_rows``, ``scored_rows`` and the squared error sums of the model and its mean rating per group.

    The sums are additive, so batches can be combined before calling :func:`compute_rmse_from_sums`.
    """
    rating = F.col("rating").cast("double")
    is_scored = ~F.isnan("prediction")
    return (
        predict_ratings(
            model,
            test.select("userid", "movieid", "rating", *group_cols),
            cold_start="nan",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(is_scored).alias("scored_rows"),
            F.sum(F.when(is_scored, (rating - F.col("prediction")) ** 2)).alias(
                "model_squares"
            ),
            F.sum(F.when(is_scored, (rating - F.lit(model.mean_rating)) ** 2)).alias(
                "mean_squares"
            ),
        )
    )


def compute_rmse_from_sums(sums: DataFrame) -> DataFrame:
    """Replace the squared error sums with ``rmse`` and ``mean_rmse``, which are null if no rows were scored."""
    sum_cols = {"rmse": "model_squares", "mean_rmse": "mean_squares"}
    rmse_exprs = {
        name: F.sqrt(F.try_divide(sum_col, "scored_rows"))
        for name, sum_col in sum_cols.items()
    }
    return sums.withColumns(rmse_exprs).drop(*sum_cols.values())


def evaluate_holdout(model: RatingModel, test: DataFrame) -> DataFrame:
    """Return one row with ``train_rows``, ``test_rows``, ``scored_rows``, ``rmse`` and the baseline ``mean_rmse``."""
    (train_rows,) = model.movies.agg(F.sum("rating_count")).first()
    metrics = compute_rmse_from_sums(sum_squared_errors(model, test))
    return metrics.select(
        F.lit(train_rows or 0).cast("bigint").alias("train_rows"), "*"
    )


def evaluate_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for the global, movie and user mean baselines, excluding cold-start rows."""
    df, global_mean = _with_training_means(train, test)
    predictors = {
        "global_mean": F.lit(global_mean),
        "movie_mean": F.col("movie_mean"),
        "user_mean": F.col("user_mean"),
    }

    def build_metrics(name: str) -> Column:
        error = F.col("rating").cast("double") - predictors[name]
        metrics = [
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        ]
        return F.struct(
            F.lit(name).alias("predictor"), F.count("*").alias("scored_rows"), *metrics
        )

    scored = df.na.drop(subset=["user_mean", "movie_mean"])
    return scored.agg(F.array(*map(build_metrics, predictors)).alias("errors")).select(
        F.inline("errors")
    )


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize the test rows by cold-start ``status``: scored, new user, new movie, or both new."""
    df, _ = _with_training_means(train, test)
    status_index = F.isnull("user_mean").cast("int") + 2 * F.isnull("movie_mean").cast(
        "int"
    )
    report = df.groupBy(
        F.lit(list(_COLD_START_STATUSES))[status_index].alias("status")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("userid").alias("user_count"),
        F.count_distinct("movieid").alias("movie_count"),
        F.avg("rating").alias("mean_rating"),
    )
    return fill_missing_labels(
        report,
        "status",
        _COLD_START_STATUSES,
        zero=["row_count", "user_count", "movie_count"],
    )


def backtest_by_year(
    ratings: DataFrame, years: int = 2, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Evaluate each of the latest ``years`` years with ratings using a model trained on all earlier years."""
    spark = ratings.sparkSession
    ratings = filter_dated_ratings(ratings).withColumn("year", utc_year("timestamp"))
    test_years = [
        row.year
        for row in ratings.select("year").distinct().orderBy(F.desc("year")).take(years)
    ]

    def backtest(year: int) -> DataFrame:
        model = fit_als(ratings.filter(F.col("year") < year), settings)
        return evaluate_holdout(model, ratings.filter(F.col("year") == year)).select(
            F.lit(year).alias("test_year"), "*"
        )

    return union_all(
        map_concurrently(spark, backtest, test_years)
        or [spark.createDataFrame([], _BACKTEST_SCHEMA)]
    )


def evaluate_ranking(
    model: RatingModel, train: DataFrame, test: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute mean precision@k and recall@k for the model and a most-rated baseline, over ``user_count`` users.

    Every user known to the model who likes a test movie is evaluated. Both recommenders exclude the movies that
    the user rated in the training set.
    """
    likes = lookup_join(
        select_likes(test),
        model.users.select(F.col("id").alias("userid")),
        "userid",
        "left_semi",
    )
    likes = materialize(likes.distinct(), "liked")
    users = likes.groupBy("userid").agg(F.count("*").alias("liked"))
    recs_by_name = {
        "popular": top_unseen_movies(
            model.movies.withColumnRenamed("id", "movieid"), "rating_count", train, k
        ),
        "model": recommend_for_users(model, k, users=users, seen=train),
    }
    all_recs = union_with_labels(
        {name: df.select("userid", "movieid") for name, df in recs_by_name.items()},
        "list",
    )
    hits = all_recs.join(likes, ["userid", "movieid"]).groupBy("userid")
    hits = hits.agg(
        *[F.count_if(F.col("list") == name).alias(name) for name in recs_by_name]
    )

    metrics = [F.count("*").alias("user_count")]
    for name in recs_by_name:
        metrics.append(F.avg(F.col(name) / k).alias(f"{name}_precision"))
        metrics.append(F.avg(F.col(name) / F.col("liked")).alias(f"{name}_recall"))
    return users.join(hits, "userid", "left").na.fill(0).agg(*metrics)


def _with_training_means(
    train: DataFrame, test: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the test rows with ``user_mean`` and ``movie_mean`` (null for new ids), and the global training mean."""
    totals = dict(
        zip(
            ID_COLUMN_BY_SIDE,
            materialize_partitions(
                totals_by_side(train), "side", list(ID_COLUMN_BY_SIDE), "means"
            ),
        )
    )
    df = test = test.select("userid", "movieid", "rating")
    for side, key in ID_COLUMN_BY_SIDE.items():
        mean = (F.col("rating_sum") / F.col("rating_count")).alias(f"{side}_mean")
        df = lookup_join(
            df,
            totals[side].select(F.col("id").alias(key), mean),
            key,
            "left",
            keys_like=test,
        )
    return (
        df,
        totals["movie"].agg(F.sum("rating_sum") / F.sum("rating_count")).first()[0],
    )
