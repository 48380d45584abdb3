"""Tests that top-k feature similarity search matches brute force without comparing all pairs that share a feature."""

import math
import random
from collections import Counter

import pytest

from reelyard import cli
from reelyard.operators import feature_search
from reelyard.operators.feature_search import top_similar_sets
from reelyard.recommender.related import RELATED_TITLES_TABLE
from reelyard.sources.store import TableStore
from tests.helpers import assert_same_rows, make_catalogue_df, movie, table


def make_features_df(spark, feature_sets):
    return table(
        spark,
        "item bigint, feature string",
        [(item, f) for item, features in feature_sets.items() for f in features],
    )


def brute_force_top_k(feature_sets, k):
    feature_counts = Counter(
        feature for features in feature_sets.values() for feature in features
    )
    squared_idf = {
        feature: math.log(len(feature_sets) / count) ** 2
        for feature, count in feature_counts.items()
    }
    norms = {
        item: math.sqrt(math.fsum(map(squared_idf.get, features)))
        for item, features in feature_sets.items()
    }
    for item, features in feature_sets.items():
        shared_weights = {
            other: [
                squared_idf[f] for f in features & feature_sets[other] if squared_idf[f]
            ]
            for other in feature_sets
            if other != item
        }
        scored = [
            (other, len(weights), math.fsum(weights) / (norms[item] * norms[other]))
            for other, weights in shared_weights.items()
            if weights
        ]
        scored.sort(key=lambda entry: (-round(entry[2], 9), entry[0]))
        yield from ((item, rank, *entry) for rank, entry in enumerate(scored[:k], 1))


def test_top_similar_sets_matches_brute_force(spark, either_size):
    rng = random.Random(3)
    feature_sets = {
        item: {str(int(300 ** rng.random())) for _ in range(rng.randrange(12))}
        for item in range(300)
    }
    feature_sets |= {item: {"1", "5"} for item in range(300, 330)} | {
        -1: set(map(str, range(300)))
    }
    feature_sets = {
        item: features | {"everywhere"} for item, features in feature_sets.items()
    }
    features_df = make_features_df(spark, feature_sets)
    noisy_df = features_df.union(features_df).union(
        make_features_df(spark, {None: {"1"}, 4: {None}})
    )
    assert_same_rows(
        top_similar_sets(noisy_df, len(feature_sets), 5, holders_per_cell=7),
        brute_force_top_k(feature_sets, 5),
    )


@pytest.mark.parametrize(
    "own_feature", [lambda item: f"pair {item // 2}", lambda item: f"club {item // 8}"]
)
def test_frequent_feature_does_not_cause_all_pairs_join(
    spark, monkeypatch, own_feature
):
    rng = random.Random(5)
    feature_sets = {
        item: {own_feature(item), *(f"{item}/{n}" for n in range(rng.randrange(30)))}
        for item in range(1800)
    }
    for item in range(600):
        feature_sets[item].add("common")
    join_counts = []
    original_visits = feature_search._visits

    def spy_visits(probes_df, postings_df):
        join_counts.append(
            original_visits(probes_df, postings_df).join(postings_df, "cell").count()
        )
        return original_visits(probes_df, postings_df)

    monkeypatch.setattr(feature_search, "_visits", spy_visits)
    assert_same_rows(
        top_similar_sets(make_features_df(spark, feature_sets), len(feature_sets), 5),
        brute_force_top_k(feature_sets, 5),
    )
    assert join_counts[0] < 600**2 / 8


def test_also_sharing_frequent_feature_does_not_make_pair_a_candidate(
    spark, monkeypatch
):
    rng = random.Random(7)
    feature_sets = {
        item: {f"genre {item % 2}", f"star {item // 2}", f"director {item // 2}"}
        for item in range(600)
    }
    feature_sets = {
        item: features | set(map(str, rng.sample(range(800), 8)))
        for item, features in feature_sets.items()
    }
    original_candidates = feature_search._candidates
    candidate_counts = []

    def spy_candidates(*args):
        candidate_counts.append((pairs_df := original_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(feature_search, "_candidates", spy_candidates)
    assert_same_rows(
        top_similar_sets(
            make_features_df(spark, feature_sets),
            len(feature_sets),
            1,
            holders_per_cell=4,
        ),
        brute_force_top_k(feature_sets, 1),
    )
    assert candidate_counts[0] < 3 * len(feature_sets)


def test_empty_features_produce_no_rows(spark):
    assert top_similar_sets(make_features_df(spark, {}), 0, 5).count() == 0


def test_cli_finds_related_titles_by_keywords_and_credits(spark, tmp_path):
    keywords = [
        (1, "[{'name': '7'}, {'name': 'sea'}]"),
        (2, "[{'name': 'sea'}]"),
        (9, "[{'name': 'sea'}]"),
        (4, "[{"),
    ]
    credits = [
        ("[{'id': 7}, {'id': 7}]", "[]", 3),
        (None, "[{'id': 7}, {'id': None}]", 4),
        ("[{'id': 7}]", "[]", None),
    ]
    inputs = {
        "movies": make_catalogue_df(spark, *map(movie, (1, 2, 3, 4))),
        "keywords": table(spark, "id bigint, keywords string", keywords),
        "credits": table(spark, "casts string, crew string, id bigint", credits),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / name))
    cli.main(
        [
            "relate-titles",
            *(f"parquet.`{tmp_path / name}`" for name in inputs),
            str(tmp_path / "lists"),
        ]
    )
    expected = [
        (1, 1, 2, 1, 5**-0.5),
        (2, 1, 1, 1, 5**-0.5),
        (3, 1, 4, 1, 1.0),
        (4, 1, 3, 1, 1.0),
    ]
    assert_same_rows(
        TableStore(spark, str(tmp_path / "lists")).read(RELATED_TITLES_TABLE), expected
    )
