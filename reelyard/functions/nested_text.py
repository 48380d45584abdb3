"""Parsers for lists and objects that a scraper serialized as strings.

The format is JSON with three extensions: strings may be single-quoted, a bare ``None`` is null,
and ``\\xNN`` is a character escape. A value is valid only if the entire string has the expected
structure; truncated input, trailing garbage and values of the wrong type all parse to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reelyard.functions.columns import ColumnOrName, as_column, null_unless

# Skip quoted strings when searching for the next None, so that a None inside a name is preserved. Possessive
# quantifiers keep matching linear and avoid stack overflows on long input.
_BARE_NONE_PATTERN = (
    r"""(?s)\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"N]++)*+)None"""
)
_HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"
_JSON_OPTIONS = {"allowUnquotedControlChars": "true", "allowNonNumericNumbers": "false"}

# Chosen to be unlikely to collide with a key in real data.
_SENTINEL_KEY = "end_5d0f3b9c71e2"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":"true"}}'


def parse_object(text: ColumnOrName, normalize: bool = True) -> Column:
    """Parse an object into a ``map<string, string>``. Looking up a duplicate key returns its first value.

    With ``normalize=False``, input containing a bare ``None`` or a ``\\xNN`` escape parses to null.
    """
    parsed = _parse_with_sentinel(
        as_column(text), _SENTINEL_JSON, MapType(StringType(), StringType()), normalize
    )
    return null_unless(
        parsed, lambda values: F.get(values, 1)[_SENTINEL_KEY].isNotNull()
    )[0]


def parse_entries(
    text: ColumnOrName, fields: Sequence[str] | StructType, normalize: bool = True
) -> Column:
    """Parse a list of objects into an array of structs.

    ``fields`` is the struct schema, or a sequence of field names to read as strings. Fields missing from
    an entry are null.
    """
    if not isinstance(fields, StructType):
        fields = StructType([StructField(name, StringType()) for name in fields])
    array_type = ArrayType(
        StructType([*fields, StructField(_SENTINEL_KEY, StringType())])
    )

    def is_valid(arrays: Column) -> Column:
        return F.get(F.get(arrays, 1), 0)[_SENTINEL_KEY].isNotNull() & F.forall(
            F.get(arrays, 0), F.isnotnull
        )

    entries = null_unless(
        _parse_with_sentinel(
            as_column(text), f"[{_SENTINEL_JSON}]", array_type, normalize
        ),
        is_valid,
    )[0]
    return F.transform(entries, lambda entry: entry.dropFields(_SENTINEL_KEY))


def extract_names(text: ColumnOrName) -> Column:
    """Extract the ``name`` of each entry in a serialized list, preserving order."""
    return parse_entries(text, ["name"])["name"]


def extract_distinct_names(text: ColumnOrName) -> Column:
    """Extract the distinct non-null names from a serialized list."""
    return F.array_distinct(F.array_compact(extract_names(text)))


def concat_names(entries: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate the names of parsed entries into one string, rendering null names as ``None``."""
    return F.array_join(as_column(entries)["name"], separator, "None")


def _parse_with_sentinel(
    text: Column, sentinel: str, value_type: DataType, normalize: bool
) -> Column:
    """Parse ``[text, sentinel]`` as JSON. The sentinel is the second element only if the text is exactly one value."""
    if normalize:
        text = F.when(
            text.contains("None"), F.regexp_replace(text, _BARE_NONE_PATTERN, "$1null")
        ).otherwise(text)
        text = F.regexp_replace(text, _HEX_ESCAPE_PATTERN, r"$1\\u00$2")
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        ArrayType(value_type),
        _JSON_OPTIONS,
    )
