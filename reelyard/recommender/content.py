"""Content-based model that predicts a cold-start movie's mean rating from its catalogue metadata."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import finite_or_null
from reelyard.functions.nested_text import extract_distinct_names
from reelyard.functions.text_values import to_date
from reelyard.operators.ranking import ascending, top_per_group
from reelyard.ratings.audience import totals_per_catalogue_id
from reelyard.ratings.selection import RATING_SCALE
from reelyard.recommender.splitting import split_ratings

FEATURE_SOURCE_COLUMNS = (
    "budget",
    "genres",
    "popularity",
    "release_date",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
)

_GENRE_SLOTS = 64
_RIDGE_PENALTY = 0.05
_MAX_RUNTIME = 300

# Shrinkage for ``vote_average``: the vote count at which it gets half weight, and the prior used with no votes.
_VOTES_FOR_HALF_WEIGHT = 10
_NEUTRAL_SCORE = 6.0


@dataclass(frozen=True)
class ContentModel:
    """Ridge regression on :func:`build_movie_features`, falling back to a mean if labels are absent or constant."""

    regression: LinearRegressionModel | None
    mean_rating: float

    @classmethod
    def fit(cls, train: DataFrame) -> "ContentModel":
        """Fit ``mean_rating`` on ``features`` in a single pass using the normal equations."""
        mean, has_variance = train.agg(
            F.avg("mean_rating"), F.min("mean_rating") < F.max("mean_rating")
        ).first()
        if not has_variance:
            return cls(
                None, sum(RATING_SCALE) / len(RATING_SCALE) if mean is None else mean
            )
        estimator = LinearRegression(
            labelCol="mean_rating", regParam=_RIDGE_PENALTY, solver="normal"
        )
        return cls(estimator.fit(_with_ml_vectors(train)), mean)

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and drop ``features``."""
        if self.regression is None:
            return movies.withColumn("prediction", F.lit(self.mean_rating)).drop(
                "features"
            )
        return self.regression.transform(_with_ml_vectors(movies)).drop("features")


def build_movie_features(movies: DataFrame) -> DataFrame:
    """Build an array of finite ``features`` for each ``id_ori`` from its cleaned row with the most votes.

    Values that span orders of magnitude are log-transformed, each numeric feature gets a missing-value
    indicator, and genres are feature-hashed into a fixed number of buckets.
    """
    df = top_per_group(
        movies,
        ["id_ori"],
        [F.desc_nulls_last("vote_count"), *ascending(FEATURE_SOURCE_COLUMNS)],
        1,
    )
    centered_score = _null_if_implausible("vote_average", highest=10) - _NEUTRAL_SCORE
    vote_count = _null_if_implausible("vote_count")
    numeric_features = [
        centered_score,
        centered_score * vote_count / (vote_count + _VOTES_FOR_HALF_WEIGHT),
        _null_if_implausible("runtime", highest=_MAX_RUNTIME),
        F.tanh((F.year(to_date("release_date")) - 2000) / 50),
        *[
            F.log1p(_null_if_implausible(name))
            for name in ("vote_count", "popularity", "budget", "revenue")
        ],
    ]
    genre_buckets = F.transform(
        extract_distinct_names("genres"),
        lambda name: F.pmod(F.hash(name), F.lit(_GENRE_SLOTS)),
    )
    df = df.select(
        "id_ori",
        F.array(*numeric_features).alias("figures"),
        F.explode(F.array(genre_buckets)).alias("slots"),
    )
    features = F.concat(
        F.transform("figures", lambda value: F.coalesce(value, F.lit(0.0))),
        F.transform("figures", lambda value: value.isNull().cast("double")),
        F.transform(
            F.sequence(F.lit(0), F.lit(_GENRE_SLOTS - 1)),
            lambda bucket: F.when(F.array_contains("slots", bucket), 1.0).otherwise(
                0.0
            ),
        ),
    )
    return df.select("id_ori", features.alias("features"))


def predict_held_out_movies(
    ratings: DataFrame, links: DataFrame, movies: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Train on 80% of the movies with at least ``min_ratings`` ratings, and predict the mean rating of the other 20%."""
    totals = totals_per_catalogue_id(ratings, links).filter(
        F.col("rating_count") >= min_ratings
    )
    labels = totals.select(
        "id_ori",
        "rating_count",
        (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"),
    )
    train, held_out = split_ratings(
        labels.join(build_movie_features(movies), "id_ori"), keys=["id_ori"]
    )
    return ContentModel.fit(train).predict(held_out)


def _null_if_implausible(column: str, highest: float = float("inf")) -> Column:
    """Return the value as a double if it is finite and in (0, ``highest``], else null. The catalogue uses 0 for unknown."""
    value = finite_or_null(F.col(column).cast("double"))
    return F.when((value > 0) & (value <= highest), value)


def _with_ml_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
