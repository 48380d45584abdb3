"""Check that every predefined query with a reference SQL statement returns the same result as that SQL."""

import pytest

from reelyard.catalogue import queries as catalogue
from reelyard.catalogue import step_queries
from reelyard.duckdb_sql import load_sql, find_sql_files
from reelyard.plans import queries as plans
from reelyard.ratings import queries as ratings
from reelyard.recommender import queries as recommender
from reelyard.streaming import queries as streaming
from reelyard.warehouse import queries as warehouse
from tests.helpers import assert_matches_sql

QUERIES = [
    query
    for module in (
        catalogue,
        step_queries,
        warehouse,
        ratings,
        recommender,
        plans,
        streaming,
    )
    for name, query in vars(module).items()
    if name in find_sql_files()
    and getattr(query, "__module__", None) == module.__name__
]

# The queries whose plans change most when tables are too large to broadcast.
SIZE_SENSITIVE_QUERIES = [
    catalogue.duplicate_clusters,
    catalogue.box_office_by_genre_decade,
    catalogue.upsert_catalogue,
    warehouse.all_info_via_links,
    warehouse.refresh_all_info,
    ratings.user_genre_profiles,
    ratings.director_ratings,
    ratings.sample_reconciliation,
    recommender.cold_start_report,
    plans.build_catalogue_history,
    plans.content_recommender_job,
    streaming.stream_all_info,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, odd_data, query):
    assert_matches_sql(query(spark, odd_data), load_sql(query.__name__), odd_data)


@pytest.mark.parametrize("query", SIZE_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_without_broadcasts(
    spark, odd_data, as_if_large, query
):
    assert_matches_sql(query(spark, odd_data), load_sql(query.__name__), odd_data)
