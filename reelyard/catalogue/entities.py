"""Extract collections, companies, people and keywords from the catalogue's nested string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.catalogue.cleaning import RENAMED_COLUMNS
from reelyard.functions.nested_text import extract_distinct_names, parse_entries
from reelyard.operators.nested import (
    discover_map_keys,
    explode_entities,
    map_key_counts,
    parse_json_map,
    pivot_map,
)
from reelyard.operators.rows import project
from reelyard.operators.sizing import repartition_small_input

_ENTITY_TYPE_BY_COLUMN = {
    "genres": "genre",
    "production_companies": "company",
    "production_countries": "country",
    "spoken_languages": "language",
}
_CREDIT_TYPE_BY_COLUMN = {"casts": "cast", "crew": "crew"}


def profile_collection_keys(raw: DataFrame) -> DataFrame:
    """For each collection key, count the rows that contain it and the rows where it has a value."""
    return map_key_counts(
        parse_json_map(raw, "belongs_to_collection", "collection"), "collection"
    )


def widen_collection(raw: DataFrame, max_keys: int | None = None) -> DataFrame:
    """Return each raw row's movie id and poster path, plus one string column per collection key in the data.

    Raises an error if ``max_keys`` is set and the data has more keys than that.
    """
    parsed = parse_json_map(raw, "belongs_to_collection", "collection")
    keys = discover_map_keys(parsed, "collection", max_keys)
    return pivot_map(
        project(parsed, RENAMED_COLUMNS | {"collection": "collection"}),
        "collection",
        keys,
    )


def build_movie_entity_bridge(movies: DataFrame) -> DataFrame:
    """Build a bridge table with one row per genre, company, country and language of each cleaned movie."""
    entries = _explode_list_columns(
        movies,
        "id_ori",
        _ENTITY_TYPE_BY_COLUMN,
        ["id", "iso_3166_1", "iso_639_1", "name"],
    )
    entity_code = (
        F.when(F.col("kind") == "country", F.col("iso_3166_1"))
        .when(F.col("kind") == "language", F.col("iso_639_1"))
        .otherwise(F.col("id"))
    )
    return entries.select(
        "id_ori", "kind", "position", entity_code.alias("entity_code"), "name"
    )


def extract_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (``id_ori``, ``genre``) pairs in the cleaned catalogue, excluding unnamed genres."""
    return movies.select(
        "id_ori", F.explode(extract_distinct_names("genres")).alias("genre")
    ).distinct()


def flatten_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate the input and return one row per cast or crew entry, with the character or job as ``credit``."""
    deduped_df = (
        credits.filter(F.col("id").isNotNull())
        .select(F.col("id").alias("movie"), *_CREDIT_TYPE_BY_COLUMN)
        .distinct()
    )
    entries = _explode_list_columns(
        repartition_small_input(deduped_df),
        "movie",
        _CREDIT_TYPE_BY_COLUMN,
        ["id", "name", "character", "job"],
    )
    return entries.select(
        F.col("movie").alias("id"),
        "kind",
        "position",
        F.col("id").try_cast("bigint").alias("person_id"),
        "name",
        F.when(F.col("kind") == "cast", F.col("character"))
        .otherwise(F.col("job"))
        .alias("credit"),
    )


def extract_directors(credits: DataFrame) -> DataFrame:
    """Return one row per movie (``id_ori``) and director (``person_id``), with the minimum credited ``name``.

    Rows with a null movie id are kept because they still provide the director's name.
    """
    crews = repartition_small_input(credits.select(F.col("id").alias("id_ori"), "crew"))
    entries = explode_entities(
        crews, parse_entries("crew", ["id", "job", "name"]), ["id_ori"]
    )
    entries = entries.withColumn("person_id", F.col("id").try_cast("bigint"))
    directors = entries.filter(
        (F.col("job") == "Director") & F.col("person_id").isNotNull()
    )
    return directors.groupBy("id_ori", "person_id").agg(F.min("name").alias("name"))


def count_movies_by_keyword(keywords: DataFrame) -> DataFrame:
    """Count distinct movies per ``keyword``."""
    keywords = repartition_small_input(keywords.filter(F.col("id").isNotNull()))
    movie_keywords = keywords.select(
        "id", F.explode(extract_distinct_names("keywords")).alias("keyword")
    )
    return movie_keywords.groupBy("keyword").agg(
        F.count_distinct("id").alias("movie_count")
    )


def build_movie_features(keywords: DataFrame, credits: DataFrame) -> DataFrame:
    """Return (``id``, ``feature``) pairs for each movie's keywords, cast and crew. The result may contain duplicates.

    Features are prefixed by type so that keyword names cannot collide with person ids.
    """
    keyword_names = repartition_small_input(keywords).select(
        "id", F.explode(extract_distinct_names("keywords")).alias("name")
    )
    people = _explode_list_columns(
        repartition_small_input(credits.withColumnRenamed("id", "movie")),
        "movie",
        _CREDIT_TYPE_BY_COLUMN,
        ["id"],
    )
    keyword_features = keyword_names.select(
        "id", F.concat(F.lit("keyword "), "name").alias("feature")
    )
    person_feature = F.concat(
        F.lit("person "), F.col("id").try_cast("bigint").cast("string")
    )
    return keyword_features.union(people.select("movie", person_feature)).dropna()


def _explode_list_columns(
    df: DataFrame, key: str, kind_by_column: dict[str, str], fields: list[str]
) -> DataFrame:
    """Explode several list columns in a single scan, labelling each entry with its source column's ``kind``."""
    unpivoted = df.unpivot(
        key,
        [F.col(name).alias(kind) for name, kind in kind_by_column.items()],
        "kind",
        "text",
    )
    return explode_entities(unpivoted, parse_entries("text", fields), [key, "kind"])
