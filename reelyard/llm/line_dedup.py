"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. A window is the shortest sequence of lines from a given start that reaches ``min_chars``. Its minimum line hash is
   its fingerprint, so a repeated sequence of that size has the same fingerprint wherever it occurs.
2. Positions are joined on fingerprint. Most fingerprints are unique and are filtered out here.
3. Each remaining position is expanded backwards and forwards into the minimal windows that reach ``min_chars``.
4. Identical windows are grouped, and all but the earliest are removed. Overlapping windows cover repeats of any length.
5. Lines shorter than a window are counted across the corpus, and treated as one-line windows if the total length of
   their occurrences reaches ``min_chars``.

Grouping the windows, rather than expanding one pair of positions at a time, keeps the cost linear even for a line
that occurs in a third of the corpus. Only hashes and positions are shuffled until the final step, which also shuffles
the texts that have lines to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.documents import (
    DOC_KEY,
    build_document_key,
    bind_once,
    text_or_empty,
    left_join_attributes,
)
from reelyard.operators.joins import lookup_join
from reelyard.sources.scratch import materialize, materialize_result

MIN_CHARS = 50

_WHITESPACE_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, lone_words: bool = False
) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus from ``text``, and add a ``removed_lines`` column.

    A sequence of one or more lines qualifies if it has at least ``min_chars`` characters. A shorter non-blank line
    qualifies if its occurrences total that many, which removes boilerplate but keeps coincidental repeats. Lines with
    no internal whitespace, such as "}" in source code, qualify that way only with ``lone_words``, which suits prose.

    Lines are trimmed before comparison, and each counts one extra character for its newline. An earlier occurrence is
    one in an earlier document, or one that ends before the repeat starts in the same document. ``removed_lines``
    contains the zero-based numbers of the removed lines.

    Texts with nothing to remove, including nulls, are unchanged. A text with all lines removed becomes empty. Duplicate
    rows are treated as one document and are not deduplicated against each other.
    """
    if min_chars < 2:
        raise ValueError(f"min_chars must be at least 2, got {min_chars}")
    removals = materialize_result(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, min_chars, lone_words),
        "removed-lines",
    )
    joined = left_join_attributes(docs, removals)
    removed_lines = F.col("removed_lines")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), join_remaining_lines)
    )
    return joined.withColumns(
        {"text": text, "removed_lines": F.coalesce(removed_lines, F.array())}
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    length_column: str | None = None,
    lone_words: bool = False,
) -> DataFrame:
    """Apply :func:`remove_repeated_lines`, preserving the input columns and dropping documents that become blank.

    If ``length_column`` is present, it is updated with the character count of each modified text.
    """
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original")),
        min_chars,
        lone_words,
    )
    is_unchanged = F.size("removed_lines") == 0
    original = F.col("original")
    columns = {name: original[name] for name in docs.columns} | {"text": F.col("text")}
    if length_column in columns:
        columns[length_column] = F.when(
            is_unchanged, original[length_column]
        ).otherwise(F.length("text"))
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select(*(value.alias(name) for name, value in columns.items()))


def _find_lines_to_remove(
    docs: DataFrame, min_chars: int, lone_words: bool
) -> DataFrame:
    line_index = materialize(
        _build_line_index(docs, min_chars, lone_words), "line-outlines"
    )
    windows = _expand_matches_to_windows(
        _find_shared_positions(line_index), line_index
    ).unionByName(_find_boilerplate_lines(line_index, min_chars))
    return _find_duplicate_lines(materialize(windows, "line-runs"))


def _build_line_index(docs: DataFrame, min_chars: int, lone_words: bool) -> DataFrame:
    """Return one row per document with arrays of line hashes and window bounds.

    For each line, ``ends`` is the last line of the window that starts there, and ``starts`` is the first line of the
    window that ends there. Each is null if there is too little text to fill the window. ``short_sizes`` contains the
    sizes of boilerplate candidates, and 0 for all other lines.
    """

    def get_short_line_size(line: Column) -> Column:
        size = F.length(line) + 1
        return F.when(
            (size < min_chars) & line.rlike(r"\S" if lone_words else r"\S\s+\S"), size
        ).otherwise(0)

    lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS)),
    )
    line_stats = docs.select(build_document_key(), lines.alias("lines")).select(
        DOC_KEY,
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line) + 1).alias("sizes"),
        F.transform("lines", get_short_line_size).alias("short_sizes"),
    )

    def find_window_end(_: Column, line_number: Column) -> Column:
        return line_number + _count_extra_lines_needed(
            F.slice("sizes", line_number + 1, min_chars), min_chars
        )

    def find_window_start(_: Column, line_number: Column) -> Column:
        lookback = F.least(line_number + 1, F.lit(min_chars))
        return line_number - _count_extra_lines_needed(
            F.reverse(F.slice("sizes", line_number + 2 - lookback, lookback)), min_chars
        )

    window_bounds = {
        "ends": F.transform("sizes", find_window_end),
        "starts": F.transform("sizes", find_window_start),
    }
    return line_stats.distinct().withColumns(window_bounds).drop("sizes")


def _count_extra_lines_needed(sizes: Column, min_chars: int) -> Column:
    """Return the number of lines after the first needed to reach ``min_chars``, or null if it is never reached."""

    def build_state(char_count: Column, line_count: Column) -> Column:
        return F.struct(char_count.alias("chars"), line_count.alias("lines"))

    def accumulate(acc: Column, size: Column) -> Column:
        return F.when(
            acc["chars"] < min_chars, build_state(acc["chars"] + size, acc["lines"] + 1)
        ).otherwise(acc)

    initial_state = build_state(F.lit(0), F.lit(-1))
    return F.aggregate(
        sizes,
        initial_state,
        accumulate,
        lambda acc: F.when(acc["chars"] >= min_chars, acc["lines"]),
    )


def _find_shared_positions(line_index: DataFrame) -> DataFrame:
    """Return each document's sorted ``positions`` of fingerprints that were selected more than once in the corpus."""

    def find_min_hash_position(end: Column, start: Column) -> Column:
        window = F.slice("hashes", start + 1, end - start + 1)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    positions = F.array_compact(
        F.array_distinct(F.transform("ends", find_min_hash_position))
    )
    selected = F.transform(
        positions,
        lambda pos: F.struct(
            pos.alias("position"), F.col("hashes")[pos].alias("fingerprint")
        ),
    )
    fingerprints = materialize(
        line_index.select(DOC_KEY, F.inline(selected)), "line-fingerprints"
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = lookup_join(
        fingerprints,
        materialize(shared_fingerprints, "shared-lines"),
        "fingerprint",
        "left_semi",
    )
    return matches.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )


def _expand_matches_to_windows(matches: DataFrame, line_index: DataFrame) -> DataFrame:
    """Return the ``first`` line, ``last`` line and content hash (``run``) of each window containing a matched position.

    A position skips windows that extend to a neighbouring match, which covers them instead. This limits the output to
    two windows per line.
    """
    starts = F.col("starts")
    ends = F.col("ends")
    positions = F.col("positions")

    def build_window(first: Column, last: Column) -> Column:
        line_hashes = F.slice("hashes", first + 1, last - first + 1)
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            F.xxhash64(line_hashes).alias("run"),
        )

    def expand_position(position: Column, index: Column) -> Column:
        lower_bound = F.greatest(
            F.get(starts, position - 1), F.get(positions, index - 1), F.lit(-1)
        )
        upper_bound = F.least(
            F.get(ends, position + 1), F.get(positions, index + 1), F.size(ends)
        )
        return F.concat(
            F.transform(
                F.sequence(lower_bound + 1, position),
                lambda first: build_window(first, ends[first]),
            ),
            F.transform(
                F.sequence(position, upper_bound - 1),
                lambda last: build_window(starts[last], last),
            ),
        )

    windows = line_index.join(matches, DOC_KEY).select(
        DOC_KEY, F.inline(F.flatten(F.transform(positions, expand_position)))
    )
    return windows.dropna(subset=["first", "last"]).distinct()


def _find_boilerplate_lines(line_index: DataFrame, min_chars: int) -> DataFrame:
    """Return a one-line window for each occurrence of a short line whose occurrences total at least ``min_chars``."""
    lines = line_index.select(
        DOC_KEY,
        F.posexplode(F.arrays_zip("hashes", "short_sizes")).alias("first", "line"),
    )
    short_lines = lines.withColumns(
        {"run": F.col("line.hashes"), "size": F.col("line.short_sizes")}
    ).filter("size > 0")
    boilerplate = (
        short_lines.groupBy("run")
        .agg(F.sum("size").alias("chars"))
        .filter(F.col("chars") >= min_chars)
        .select("run")
    )
    occurrences = short_lines.select(
        DOC_KEY, "first", F.col("first").alias("last"), "run"
    )
    return lookup_join(
        occurrences, materialize(boilerplate, "boilerplate"), "run", "left_semi"
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return each document's line numbers in windows that start after the earliest identical window ends."""
    occurrences = windows.groupBy("run").agg(
        F.min(F.struct(DOC_KEY, "last")).alias("earliest"), F.count("*").alias("count")
    )
    repeated = lookup_join(windows, occurrences.filter("count > 1"), "run")
    duplicates = repeated.filter(
        F.struct(DOC_KEY, F.col("first").alias("last")) > F.col("earliest")
    )
    spans = F.sort_array(F.collect_list(F.struct("first", "last")))
    return duplicates.groupBy(DOC_KEY).agg(
        bind_once(spans, _expand_line_spans).alias("removed_lines")
    )


def _expand_line_spans(spans: Column) -> Column:
    """Expand sorted spans into sorted line numbers. Spans overlap heavily, so each skips lines in the previous span."""

    def get_new_lines(span: Column, index: Column) -> Column:
        first = F.greatest(span["first"], F.get(spans, index - 1)["last"] + 1)
        return F.sequence(F.least(first, span["last"]), span["last"])

    return F.sort_array(F.array_distinct(F.flatten(F.transform(spans, get_new_lines))))
