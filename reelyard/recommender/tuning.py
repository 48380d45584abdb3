"""ALS hyperparameter tuning on a validation set."""

import math
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from reelyard.concurrency import map_concurrently
from reelyard.recommender.evaluation import sum_squared_errors, compute_rmse_from_sums
from reelyard.recommender.model import AlsSettings, RatingModel
from reelyard.recommender.training import RatingMatrix, fit_als

# The fit and validate splits together equal the default training split, so its test set stays held out.
FIT_VALIDATE_TEST_WEIGHTS = {"fit": 0.6, "validate": 0.2, "test": 0.2}
CANDIDATES = tuple(
    AlsSettings(rank=rank, reg=reg) for rank in (5, 10) for reg in (0.01, 0.1)
)

_REPORT_SCHEMA = (
    "candidate int, model_rank int, regularization double, fit_rows bigint, "
    "scored_rows bigint, rmse double, mean_rmse double, is_best boolean"
)


class TuningResult(NamedTuple):
    """A report with one row per candidate, and the best model refit on the training and validation sets."""

    report: DataFrame
    model: RatingModel


def tune_als(
    train: DataFrame,
    validation: DataFrame,
    candidates: Sequence[AlsSettings] = CANDIDATES,
) -> TuningResult:
    """Train the candidates concurrently and select the lowest validation RMSE. Ties go to the first candidate."""
    spark = train.sparkSession
    matrix = RatingMatrix(train)

    def evaluate_candidate(settings: AlsSettings) -> Row:
        return (
            compute_rmse_from_sums(sum_squared_errors(matrix.fit(settings), validation))
            .drop("test_rows")
            .first()
        )

    with closing(matrix):
        metrics = map_concurrently(spark, evaluate_candidate, candidates)
    best_index = min(
        range(len(metrics)),
        key=lambda i: math.inf if metrics[i].rmse is None else metrics[i].rmse,
    )
    report_rows = [
        (
            index + 1,
            settings.rank,
            float(settings.reg),
            matrix.rating_count,
            *metrics[index],
            index == best_index,
        )
        for index, settings in enumerate(candidates)
    ]
    model = fit_als(train.unionByName(validation), candidates[best_index])
    return TuningResult(spark.createDataFrame(report_rows, _REPORT_SCHEMA), model)
