"""Check training, recommendations and evaluation against NumPy and held-out ratings."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelyard.catalogue.cleaning import clean_movies
from reelyard.ratings.queries import movie_titles, read_raw_ratings
from reelyard.recommender import content, evaluation, queries, splitting
from reelyard.recommender.biases import fit_biases
from reelyard.recommender.popular import top_unseen_movies
from reelyard.sources import scratch
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_catalogue_df,
    movie,
    make_ratings_df,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def parts(spark, odd_data):
    return splitting.holdout_split(read_raw_ratings(spark, odd_data))


@pytest.fixture(scope="module")
def train(parts):
    return collect_rows(parts[0].select("userid", "movieid", "rating"))


def test_random_split_preserves_rows_and_assigns_duplicates_independently(
    spark, odd_data
):
    result = queries.split_ratings_random(spark, odd_data)
    assert_same_rows(
        result.drop("split"),
        read_raw_ratings(spark, odd_data).filter("rating IS NOT NULL"),
    )
    assert abs(
        result.filter("split = 'train'").count() - 0.8 * result.count()
    ) <= 2 * math.sqrt(result.count())
    splits = splitting.split_ratings(
        make_ratings_df(spark, [(1, 1, 3.0)] * 400), {"a": 1, "b": 1}, seed=7
    )
    assert (
        sum(split.count() for split in splits) == 400 and 160 < splits[0].count() < 240
    )


def test_top_unseen_movies_backfills_beyond_top_candidates_for_heavy_raters(
    spark, either_size
):
    rng = random.Random(1)
    weights = {item: rng.randrange(8) for item in range(60)}
    ranking = sorted(weights, key=lambda item: (-weights[item], item))
    seen = {
        1: [None],
        2: ranking[:40],
        3: ranking[:-2],
        4: ranking,
        5: ranking[1:30:1] + ranking[31::2],
        6: [-1] * 3,
    }
    seen |= {user: rng.sample(ranking, rng.randrange(1, 60)) for user in range(10, 40)}
    seen_df = table(
        spark,
        "userid bigint, movieid bigint",
        [(None, 1), *[(u, i) for u in seen for i in seen[u]]],
    )
    actual = top_unseen_movies(
        table(spark, "movieid bigint, weight bigint", weights.items()),
        "weight",
        seen_df,
        5,
        12,
    )
    unseen = {
        user: [item for item in ranking if item not in items][:5]
        for user, items in seen.items()
    }
    assert_same_rows(
        actual,
        [(u, rank, i, weights[i]) for u in seen for rank, i in enumerate(unseen[u], 1)],
    )


@pytest.mark.parametrize("passes", [1, 3])
def test_fit_biases_matches_reference_with_user_and_movie_skew(
    spark, as_if_large, passes
):
    rng = random.Random(2)
    rating_rows = [
        (
            rng.choice([0, rng.randrange(30)]),
            rng.choice([0, rng.randrange(30)]),
            n % 5 + 1.0,
        )
        for n in range(400)
    ]
    global_mean = np.mean([rating for _, _, rating in rating_rows])
    biases = {"user": defaultdict(float)}
    for _ in range(passes):
        for side, other_side, key_index in (("movie", "user", 1), ("user", "movie", 0)):
            residuals = defaultdict(list)
            for row in rating_rows:
                residuals[row[key_index]].append(
                    row[2] - global_mean - biases[other_side][row[1 - key_index]]
                )
            biases[side] = {
                key: sum(values) / (len(values) + 10)
                for key, values in residuals.items()
            }
    actual = fit_biases(make_ratings_df(spark, rating_rows), passes).select(
        "side", "id", "bias"
    )
    assert_same_rows(
        actual,
        [(side, key, value) for side in biases for key, value in biases[side].items()],
    )


def test_fit_biases_cleans_up_intermediate_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    biases = fit_biases(make_ratings_df(spark, [(1, 2, 3.0)]), passes=3)
    assert_same_rows(biases, [("user", 1, 1, 0.0, 3.0), ("movie", 2, 1, 0.0, 3.0)])
    assert len(list(tmp_path.iterdir())) == 2


def test_fit_biases_returns_no_rows_without_valid_ratings(spark):
    assert (
        collect_rows(fit_biases(make_ratings_df(spark, [(1, None, 3.0)]), passes=1))
        == []
    )


def test_backtest_does_not_leak_future_data(spark, data_root):
    ratings = read_raw_ratings(spark, str(data_root / "sf0.01"))
    latest_fold, previous_fold = (
        evaluation.backtest_by_year(ratings).orderBy(F.desc("test_year")).collect()
    )
    assert (latest_fold.test_year, previous_fold.test_year) == (2023, 2022)
    assert latest_fold.train_rows == previous_fold.train_rows + previous_fold.test_rows
    assert (
        latest_fold.rmse < latest_fold.mean_rmse
        and previous_fold.rmse < previous_fold.mean_rmse
    )
    (fold_without_future,) = evaluation.backtest_by_year(
        ratings.filter("timestamp < 1672531200"), years=1
    ).collect()
    assert tuple(fold_without_future) == pytest.approx(tuple(previous_fold), rel=1e-4)


def test_single_year_backtest_has_no_training_rows(spark):
    ratings = make_ratings_df(spark, [(1, 1, 3.0, 0), (1, 1, 3.0, None)])
    assert collect_rows(evaluation.backtest_by_year(ratings)) == [
        (1970, 0, 1, 0, None, None)
    ]


def test_content_model_beats_constant_baseline_on_held_out_movies(spark, data_root):
    held_out = queries.predict_new_movie_ratings(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert len(held_out) >= 100
    assert all(
        hashlib.md5(f"{row.id_ori}:42".encode()).hexdigest() >= "cccd"
        for row in held_out
    )
    mse = np.mean([(row.prediction - row.mean_rating) ** 2 for row in held_out])
    assert mse < np.var([row.mean_rating for row in held_out])


@pytest.mark.parametrize("labels", [[], [3.0], [3.0, 1.0]])
def test_content_predictions_are_finite_with_missing_features_or_labels(spark, labels):
    dirty_movies = [
        movie(0, genres="cut", runtime=NAN),
        movie(1, popularity="1e99", revenue=-5),
        movie(1, title="Again"),
    ]
    features = content.build_movie_features(
        clean_movies(make_catalogue_df(spark, *dirty_movies))
    )
    train_df = features.join(
        table(spark, "id_ori bigint, mean_rating double", enumerate(labels)), "id_ori"
    )
    predictions = dict(
        collect_rows(content.ContentModel.fit(train_df).predict(features))
    )
    assert set(predictions) == {0, 1} and all(map(math.isfinite, predictions.values()))


def test_holdout_split_is_written_without_sorting(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    num_rows = 2000

    # The padding fills the Python worker's output pipe, so backpressure keeps the UDF from running far ahead of the writer.
    @F.udf("files int, padding string")
    def count_files_at_last_row(user_id):
        return (
            len(list(tmp_path.rglob("*.parquet"))) if user_id == num_rows - 1 else None
        ), " " * 2**15

    ratings = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS userid", "id % 7 AS movieid", "3F AS rating"
    )
    train, test = splitting.holdout_split(
        ratings.withColumn("begun", count_files_at_last_row("userid"))
    )
    stats = train.union(test).agg(
        F.count_distinct("userid"), F.count("*"), F.max("begun.files")
    )
    assert collect_rows(stats) == [(num_rows, num_rows, 2)]
