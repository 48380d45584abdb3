"""Transform the raw scraped catalogue into the cleaned table used by all reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.nested_text import concat_names, parse_entries, parse_object
from reelyard.operators.duplicates import deduplicate
from reelyard.operators.nested import discover_map_keys, parse_json_map, pivot_map
from reelyard.operators.rows import (
    coerce_types,
    exclude_ids,
    fill_empty_lists,
    rename_columns,
    require_columns,
)
from reelyard.sources.scratch import materialize

# Catalogue ids whose rows are known to be corrupt.
BLOCKED_IDS = (82663, 162372, 215848)

# Rows with equal values in these columns are duplicates of the same movie.
MOVIE_DEDUP_KEYS = ("imdb_id", "title", "release_date", "overview")

# Required list columns, mapped to the placeholder that replaces an empty list.
UNKNOWN_PLACEHOLDERS = {
    "genres": "[{'id': 0, 'name': 'Unknown'}]",
    "production_companies": "[{'name': 'Unknown', 'id': 0}]",
    "production_countries": "[{'iso_3166_1': 'Unknown', 'name': 'Unknown'}]",
}

NUMERIC_TYPES = {"budget": "bigint", "revenue": "bigint", "popularity": "float"}

# Rename these movie columns to avoid collisions with the flattened collection keys.
RENAMED_COLUMNS = {"id": "id_ori", "poster_path": "poster_path_ori"}
COLLECTION_KEYS = ("id", "name", "poster_path", "backdrop_path")

# Output column for the concatenated names of each list column.
NAME_COLUMNS = {
    "production_companies": "production_companies_values",
    "production_countries": "production_countries_values",
    "genres": "genres_value",
}

_CLEANED_TO_RAW_COLUMN = {
    **{cleaned: raw for raw, cleaned in (RENAMED_COLUMNS | NAME_COLUMNS).items()},
    **dict.fromkeys(COLLECTION_KEYS, "belongs_to_collection"),
}


def filter_valid_movies(
    raw: DataFrame, blocked_ids: Sequence[int] = BLOCKED_IDS
) -> DataFrame:
    """Drop rows with a null or blocked id, or with any of the three required lists missing."""
    return raw.transform(exclude_ids, blocked_ids).transform(
        require_columns, UNKNOWN_PLACEHOLDERS
    )


def deduplicate_movies(
    raw: DataFrame, blocked_ids: Sequence[int] = BLOCKED_IDS
) -> DataFrame:
    """Keep the valid row with the lowest id per movie, breaking ties by the remaining columns in schema order."""
    return deduplicate(
        filter_valid_movies(raw, blocked_ids), MOVIE_DEDUP_KEYS, _get_dedup_order(raw)
    )


def discover_collection_keys(
    movies: DataFrame, max_keys: int | None = None
) -> list[str]:
    """Return the four standard collection keys, followed by any others found in the data.

    Raises an error if ``max_keys`` is set and the data has more keys than that.
    """
    collections = movies.select("belongs_to_collection").distinct()
    discovered_keys = discover_map_keys(
        collections, parse_object("belongs_to_collection"), max_keys
    )
    return list(dict.fromkeys([*COLLECTION_KEYS, *discovered_keys]))


def clean_movies(
    raw: DataFrame,
    blocked_ids: Sequence[int] = BLOCKED_IDS,
    keys: Sequence[str] | None = None,
    max_keys: int | None = None,
) -> DataFrame:
    """Filter, deduplicate, cast and flatten the raw catalogue.

    The collection is flattened into one string column per key in ``keys``, which defaults to the keys that
    :func:`discover_collection_keys` finds in the deduplicated rows.
    """
    if keys is None:
        keys = discover_collection_keys(
            select_cleaned_columns(
                raw, "belongs_to_collection", blocked_ids=blocked_ids
            ),
            max_keys,
        )
    movies = _fill_and_cast_columns(deduplicate_movies(raw, blocked_ids), raw.columns)
    return _add_name_columns(_flatten_collection(movies, keys), NAME_COLUMNS)


def select_cleaned_columns(
    raw: DataFrame, *columns: str, blocked_ids: Sequence[int] = BLOCKED_IDS
) -> DataFrame:
    """Select standard columns of the :func:`clean_movies` output, pruning unneeded columns from the scan.

    Raw columns after the last requested one in the sort order only break ties between rows whose requested
    values are equal, so they are omitted from the ordering and need not be scanned.
    """
    sort_columns = _get_dedup_order(raw)
    source_columns = {_CLEANED_TO_RAW_COLUMN.get(name, name) for name in columns}
    last_index = max(
        (index for index, name in enumerate(sort_columns) if name in source_columns),
        default=0,
    )
    movies = deduplicate(
        filter_valid_movies(raw, blocked_ids),
        MOVIE_DEDUP_KEYS,
        sort_columns[: last_index + 1],
    )
    movies = _fill_and_cast_columns(movies, source_columns)
    if keys := [key for key in COLLECTION_KEYS if key in columns]:
        movies = _flatten_collection(movies, keys)
    return _add_name_columns(
        movies, [name for name, target in NAME_COLUMNS.items() if target in columns]
    ).select(*columns)


def get_rejected_rows(
    raw: DataFrame, blocked_ids: Sequence[int] = BLOCKED_IDS
) -> DataFrame:
    """Return the rows dropped by cleaning, with all raw columns and the first matching rejection ``reason``."""
    has_null_list = F.array_contains(
        F.array(*map(F.isnull, UNKNOWN_PLACEHOLDERS)), True
    )
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("id").isin(list(blocked_ids)), "blocked_id")
        .when(has_null_list, "missing_list")
        .otherwise("duplicate")
    )
    # Join on a materialized row id to distinguish identical rows and avoid skew when there are many of them.
    indexed_df = materialize(
        raw.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows"
    )
    retained_row_ids = deduplicate_movies(indexed_df, blocked_ids).select("_row")
    return (
        indexed_df.join(retained_row_ids, "_row", "left_anti")
        .drop("_row")
        .withColumn("reason", reason)
    )


def _get_dedup_order(raw: DataFrame) -> list[str]:
    return [
        "id",
        *(name for name in raw.columns if name not in ("id", *MOVIE_DEDUP_KEYS)),
    ]


def _fill_and_cast_columns(movies: DataFrame, columns: Collection[str]) -> DataFrame:
    """Fill empty lists and cast numeric values in the given raw columns, then apply all column renames."""
    return (
        movies.transform(
            fill_empty_lists,
            {
                name: value
                for name, value in UNKNOWN_PLACEHOLDERS.items()
                if name in columns
            },
        )
        .transform(
            coerce_types,
            {name: dtype for name, dtype in NUMERIC_TYPES.items() if name in columns},
        )
        .transform(rename_columns, RENAMED_COLUMNS)
    )


def _flatten_collection(movies: DataFrame, keys: Sequence[str]) -> DataFrame:
    parsed = parse_json_map(movies, "belongs_to_collection", "_collection")
    return pivot_map(parsed, "_collection", keys, allow_clashes=True)


def _add_name_columns(movies: DataFrame, list_columns: Collection[str]) -> DataFrame:
    return movies.withColumns(
        {
            NAME_COLUMNS[name]: concat_names(parse_entries(name, ["name"]))
            for name in list_columns
        }
    )
