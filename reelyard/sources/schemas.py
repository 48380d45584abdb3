"""The declared schemas of the five datasets. CSV fields are matched to them by position."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT = FloatType()
_FLAG = BooleanType()
_DATE = DateType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_string_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema with the named fields changed to ``StringType``."""
    return _build_schema(
        **{f.name: _TEXT if f.name in names else f.dataType for f in schema}
    )


RATINGS = _build_schema(userid=_LONG, movieid=_LONG, rating=_FLOAT, timestamp=_LONG)
CREDITS = _build_schema(casts=_TEXT, crew=_TEXT, id=_LONG)
KEYWORDS = _build_schema(id=_LONG, keywords=_TEXT)
LINKS = _build_schema(movieid=_LONG, imdbid=_LONG, tmdbid=_LONG)
METADATA = _build_schema(
    adult=_FLAG,
    belongs_to_collection=_TEXT,
    budget=_LONG,
    genres=_TEXT,
    homepage=_TEXT,
    id=_LONG,
    imdb_id=_LONG,
    original_language=_TEXT,
    original_title=_TEXT,
    overview=_TEXT,
    popularity=_FLOAT,
    poster_path=_TEXT,
    production_companies=_TEXT,
    production_countries=_TEXT,
    release_date=_DATE,
    revenue=_LONG,
    runtime=_FLOAT,
    spoken_languages=_TEXT,
    status=_TEXT,
    tagline=_TEXT,
    title=_TEXT,
    video=_FLAG,
    vote_average=_FLOAT,
    vote_count=_INT,
)

# Schema of the raw scraped catalogue. These three columns stay strings until the cleaning step parses them.
RAW_METADATA = with_string_fields(METADATA, "budget", "popularity", "release_date")

DECLARED_SCHEMAS = {
    "ratings": RATINGS,
    "metadata": METADATA,
    "credits": CREDITS,
    "keywords": KEYWORDS,
    "links": LINKS,
}


def has_string_fields(schema: StructType) -> bool:
    """Return whether the schema has any string field, in which case values may contain line breaks."""
    return any(isinstance(field.dataType, StringType) for field in schema)
