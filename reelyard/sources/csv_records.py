"""Parallel parsing of physical CSV lines into records and typed fields.

Spark's built-in reader processes each multiline file in a single task, does not expose a record's raw text, and
parses ``4f`` as a number. This module instead represents a file as rows of ``dataset``, ``file_name``, ``chunk``,
``line_id`` and ``line``, where chunk ids increase within a file and line ids increase within a chunk.

A quote can only open at the start of a field. For a given line, the quote state at its end therefore depends only on
the state at its start, and two flags describe the transition: ``opens`` (starting outside quotes, it ends inside) and
``closes`` (starting inside quotes, it ends outside). The same flags summarize a whole chunk, so only the per-chunk
summaries need to be combined to find each chunk's initial state.

The steps are built as SQL strings so that catalog views and DataFrames parse files identically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.functions.columns import quoted as identifier
from reelyard.functions.text_values import build_cast_sql
from reelyard.sources.scratch import materialize

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)
_FIELD_AND_COMMA_PATTERN = rf'\G((?:{_OPEN_FIELD_PATTERN}")?[^,]*+),'

_FILE_CHUNKS_WINDOW = "PARTITION BY dataset, file_name ORDER BY chunk"
_PIECE_WINDOW = "PARTITION BY dataset, file_name, piece"
_PIECE_LINES_WINDOW = f"{_PIECE_WINDOW} ORDER BY chunk, line_id"


def assign_chunks(lines: DataFrame) -> DataFrame:
    """Add a ``chunk`` column by range partitioning, which keeps chunks balanced even when line ids are sparse."""
    partitioned = lines.repartitionByRange("dataset", "file_name", "line_id")
    return materialize(partitioned.withColumn("chunk", F.spark_partition_id()), "lines")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble a DataFrame of lines into CSV records. See :func:`records_sql`."""
    return lines.sparkSession.sql(records_sql("{lines}"), lines=assign_chunks(lines))


def records_sql(lines_sql: str, chunks_are_splits: bool = False) -> str:
    """Build a query for ``dataset``, ``file_name``, ``is_header`` and the raw ``record``, skipping empty lines.

    A record may span any number of lines. If a quote is still unclosed at the end of a file, each line from that
    point on is treated as a separate record. Only chunks that overlap a multiline record are sorted.
    """
    annotated = annotate_lines_sql(lines_sql, chunks_are_splits)
    sorted_lines = _quote_state_sql(
        _quote_flags_sql(f"(SELECT * FROM {annotated} WHERE NOT simple)"),
        _PIECE_LINES_WINDOW,
    )
    return f"""(
        SELECT dataset, file_name, is_header, trim(TRAILING '\\r' FROM record) AS record
        FROM (
            SELECT dataset, file_name, is_header, line AS record FROM {annotated} WHERE simple
            UNION ALL
            SELECT dataset, file_name, bool_or(is_header),
                array_join(sort_array(collect_list(struct(chunk, line_id, line))).line, '\\n')
            FROM (
                SELECT *,
                    count_if(NOT open_after) OVER ({_PIECE_LINES_WINDOW}) - int(NOT open_after) AS number,
                    count_if(NOT open_after) OVER ({_PIECE_WINDOW}) AS finished
                FROM {sorted_lines}
            )
            GROUP BY dataset, file_name, piece, number, if(number = finished, struct(chunk, line_id), NULL)
        )
        WHERE is_header OR record NOT IN ('', '\\r')
    )"""


def annotate_lines_sql(lines_sql: str, chunks_are_splits: bool = False) -> str:
    """Build a query that adds ``is_header``, ``piece`` and ``simple`` (known to be a complete record) to each line.

    A piece is a chunk with its boundaries moved forward to the next record start. When the chunks are the input
    splits of a file scan, their summaries are broadcast, as they are no larger than the split list Spark already holds.
    """
    return f"""(
        SELECT {"/*+ BROADCAST(chunks) */" if chunks_are_splits else ""} dataset, file_name, chunk, line_id, line,
            is_first AND line_id = first_id AS is_header,
            if(continues AND line_id <= coalesce(first_close, line_id), open_since, chunk) AS piece,
            if(open_before, NOT continues, NOT any_opens) AS simple
        FROM {lines_sql} JOIN {_chunks_sql(lines_sql)} AS chunks USING (dataset, file_name, chunk)
    )"""


def fields_sql(record: str, quoted: bool = True) -> str:
    """Build an expression that splits a raw record into fields, keeping their quotes.

    With ``quoted=False``, every comma is a delimiter.
    """
    plain_split = f"split({record}, ',')"
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA_PATTERN}')"
    )
    return (
        f"""if(contains({record}, '"'), {quote_aware_split}, {plain_split})"""
        if quoted
        else plain_split
    )


def unquoted_sql(field: str, lossless: bool = False) -> str:
    """Build an expression that unquotes a field. Empty fields are null; if ``lossless``, ``""`` is an empty string."""
    null_literals = "''" if lossless else """'', '""'"""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ({null_literals}) THEN NULL WHEN {field} LIKE '"%"' THEN {unescaped} ELSE {field} END"""


def build_typed_projections(
    schema: StructType, quoted: bool = True, lossless: bool = False
) -> list[list[str]]:
    """Build the sequence of projections that parses a raw ``record`` into the columns of the schema.

    Fields are matched by position. Extra fields are ignored, and a field that is missing or fails to cast becomes
    null without affecting the rest of the record.
    """
    names = [identifier(name) for name in schema.names]
    text_exprs = [
        unquoted_sql(name, lossless) if quoted else f"nullif({name}, '')"
        for name in names
    ]
    return [
        [f"{fields_sql('record', quoted)} AS fields"],
        [f"get(fields, {position}) AS {name}" for position, name in enumerate(names)],
        [f"{expr} AS {name}" for expr, name in zip(text_exprs, names)],
        [
            f"{build_cast_sql(name, field.dataType)} AS {name}"
            for name, field in zip(names, schema)
        ],
    ]


def _chunks_sql(lines_sql: str) -> str:
    """Build a query for each chunk's initial quote state, whether it ``continues`` a record, and where that began."""
    summaries = f"""(
        SELECT *,
            coalesce(decider.opens != flipped, flipped) AS opens,
            coalesce(decider.opens = flipped, flipped) AS closes
        FROM (
            SELECT *, size(filter(flips, id -> decider IS NULL OR id > decider.line_id)) % 2 = 1 AS flipped
            FROM (
                SELECT dataset, file_name, chunk,
                    min(line_id) AS first_id,
                    min(if(closes, line_id, NULL)) AS first_close,
                    bool_or(opens) AS any_opens,
                    max(if(opens != closes, struct(line_id, opens), NULL)) AS decider,
                    collect_list(if(opens AND closes, line_id, NULL)) AS flips
                FROM {_quote_flags_sql(lines_sql)}
                GROUP BY dataset, file_name, chunk
            )
        )
    )"""
    return f"""(
        SELECT dataset, file_name, chunk, first_id, first_close, any_opens, open_before, is_first,
            open_before AND coalesce(chunk <= last_closing, false) AS continues,
            max(if(NOT open_before OR first_close IS NOT NULL, chunk, NULL))
                OVER ({_FILE_CHUNKS_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_since
        FROM (
            SELECT *,
                lag(open_after, 1, false) OVER ({_FILE_CHUNKS_WINDOW}) AS open_before,
                row_number() OVER ({_FILE_CHUNKS_WINDOW}) = 1 AS is_first,
                max(if(first_close IS NULL, NULL, chunk)) OVER (PARTITION BY dataset, file_name) AS last_closing
            FROM {_quote_state_sql(summaries, _FILE_CHUNKS_WINDOW)}
        )
    )"""


def _quote_flags_sql(lines_sql: str) -> str:
    return f"""(
        SELECT *,
            contains(line, '"') AND line RLIKE r'{_ENDS_INSIDE_QUOTES_PATTERN}' AS opens,
            contains(line, '"') AND concat('"', line) NOT RLIKE r'{_ENDS_INSIDE_QUOTES_PATTERN}' AS closes
        FROM {lines_sql}
    )"""


def _quote_state_sql(source_sql: str, window: str) -> str:
    """Build a query that adds ``open_after``, which is true if a quote is open after the row.

    A row with exactly one of ``opens`` and ``closes`` sets the state, and a row with both toggles it.
    """
    return f"""(
        SELECT *,
            (flip_count + coalesce(last(if(opens != closes, flip_count + int(opens), NULL), true) OVER ({window}), 0))
                % 2 = 1 AS open_after
        FROM (SELECT *, count_if(opens AND closes) OVER ({window}) AS flip_count FROM {source_sql})
    )"""
