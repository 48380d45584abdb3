"""Predefined catalogue queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.catalogue import audits, cleaning, entities, reports, statistics, updates
from reelyard.operators.nested import CASE_SENSITIVE_CONF
from reelyard.sessions import settings
from reelyard.sources.scratch import materialize
from reelyard.sources.store import scratch_store
from reelyard.sources.tables import read_datasets, read_table

_KNOWN_COLLECTION_KEYS = ("backdrop_path", "id", "name", "original_name", "poster_path")


def raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scraped catalogue."""
    return read_table(spark, data_dir, "movies_metadata")


def cleaned_movies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Compute the given columns of the cleaned catalogue on the fly."""
    return cleaning.select_cleaned_columns(raw_movies(spark, data_dir), *columns)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalogue and return it with only the four standard collection keys."""
    raw = raw_movies(spark, data_dir)
    stored = scratch_store(spark, "catalogue").write(
        "clean_movies", cleaning.clean_movies(raw)
    )
    base_columns = stored.columns[: len(raw.columns)]
    return stored.select(
        *base_columns, *cleaning.COLLECTION_KEYS, *cleaning.NAME_COLUMNS.values()
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows dropped by cleaning and return their identifying columns and rejection reason."""
    stored = scratch_store(spark, "catalogue").write(
        "rejects", cleaning.get_rejected_rows(raw_movies(spark, data_dir))
    )
    return stored.select("id", "imdb_id", "title", "popularity", "reason")


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial catalogue, upsert the updates in two batches, and return the cleaned table."""
    store = scratch_store(spark, "catalogue")
    updates.initialize_catalogue(store, raw_movies(spark, data_dir))
    for batch in updates.split_update_batches(
        read_table(spark, data_dir, "metadata_updates"), 2
    ):
        updates.upsert_catalogue(store, batch)
    value_columns = ["budget", "revenue", "popularity", "vote_count", "genres_value"]
    return store.read(updates.CLEANED_TABLE).select(
        "id_ori", *cleaning.MOVIE_DEDUP_KEYS, *value_columns
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the five raw inputs."""
    return audits.build_table_inventory(read_datasets(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of the five inputs."""
    return audits.count_missing_values(read_datasets(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with duplicate rows in the catalogue."""
    return audits.duplicate_groups(raw_movies(spark, data_dir))


def duplicate_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate groups in the catalogue and the total rows in those groups."""
    return audits.duplicate_row_total(raw_movies(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalogue ids that are transitively linked by shared identifiers."""
    return audits.find_duplicate_clusters(raw_movies(spark, data_dir))


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cleaning would silently convert to null."""
    return audits.find_unparsable_values(raw_movies(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and exact quartiles of each numeric column."""
    return statistics.numeric_summary(
        cleaned_movies(spark, data_dir, *statistics.NUMERIC_COLUMNS)
    )


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each numeric column, without sorting."""
    return statistics.numeric_summary(
        cleaned_movies(spark, data_dir, *statistics.NUMERIC_COLUMNS), exact=False
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of runtime, revenue and votes, with the number of bins derived from the data."""
    return statistics.histograms(
        cleaned_movies(spark, data_dir, *statistics.CHART_COLUMNS)
    )


def runtime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of movie runtimes."""
    return statistics.runtime_density(cleaned_movies(spark, data_dir, "runtime"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of budget, revenue, profit, popularity, runtime and votes."""
    return statistics.correlation_matrix(
        cleaned_movies(spark, data_dir, *statistics.NUMERIC_COLUMNS)
    )


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per release year."""
    return reports.movies_per_year(cleaned_movies(spark, data_dir, "release_date"))


def movies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per production country. A co-production counts toward each of its countries."""
    return reports.movies_per_country(
        cleaned_movies(spark, data_dir, "production_countries")
    )


def movies_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per named collection."""
    return reports.movies_per_collection(cleaned_movies(spark, data_dir, "name"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre."""
    return reports.genre_counts(cleaned_movies(spark, data_dir, "genres"))


def top_voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 21 movies by vote count."""
    return reports.top_voted(
        cleaned_movies(
            spark, data_dir, "id_ori", "original_title", "vote_count", "vote_average"
        )
    )


def top_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by budget."""
    return reports.top_budget(_load_box_office(spark, data_dir, "original_title"))


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by revenue."""
    return reports.top_revenue(_load_box_office(spark, data_dir, "original_title"))


def top_flops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 movies with the largest losses."""
    return reports.top_flops(_load_box_office(spark, data_dir, "original_title"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by movie count."""
    return reports.top_countries(
        cleaned_movies(spark, data_dir, "production_countries")
    )


def top_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 collections by movie count."""
    return reports.top_collections(cleaned_movies(spark, data_dir, "name"))


def company_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue, profit and flop count per production company."""
    return reports.aggregate_company_profits(
        _load_box_office(spark, data_dir, "production_companies")
    )


def box_office_by_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box-office metrics per genre and release decade."""
    return reports.aggregate_box_office_by_genre_decade(
        _load_box_office(spark, data_dir, "genres", "release_date")
    )


def collection_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys found in collection objects, with their frequencies."""
    return entities.profile_collection_keys(raw_movies(spark, data_dir))


def widen_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collections with one column per discovered key, and return them with only the five known keys.

    Keys may differ only in case, so the table is written and read with case sensitivity enabled.
    """
    with settings(spark, {CASE_SENSITIVE_CONF: "true"}):
        wide_df = entities.widen_collection(raw_movies(spark, data_dir))
        stored = scratch_store(spark, "catalogue").write("collections", wide_df)
        missing_columns = {
            key: F.lit(None).cast("string")
            for key in _KNOWN_COLLECTION_KEYS
            if key not in stored.columns
        }
        known_keys_df = stored.withColumns(missing_columns).select(
            *cleaning.RENAMED_COLUMNS.values(), *_KNOWN_COLLECTION_KEYS
        )
        return materialize(known_keys_df, "known-keys")


def movie_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bridge table linking movies to their genres, companies, countries and languages."""
    movies = cleaned_movies(
        spark, data_dir, "id_ori", *cleaning.UNKNOWN_PLACEHOLDERS, "spoken_languages"
    )
    return scratch_store(spark, "catalogue").write(
        "movie_entities", entities.build_movie_entity_bridge(movies)
    )


def flatten_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cast or crew credit."""
    return entities.flatten_credits(read_table(spark, data_dir, "credits"))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per keyword."""
    return entities.count_movies_by_keyword(
        read_table(spark, data_dir, "movie_keywords")
    )


def _load_box_office(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return cleaned_movies(spark, data_dir, "id_ori", "budget", "revenue", *others)
