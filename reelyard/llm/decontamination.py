"""Detect benchmark contamination in documents with sliding-window SimHash, using only DataFrame functions.

1. Slide windows of roughly each item's length over every document and compute a 63-bit SimHash of each window's words
   (Charikar, 2002). Items of similar length share a width, and items over 54 words use the maximum of 47. Document
   windows advance by a stride while item windows cover every offset, so every exact copy of an item contains a window
   with the same fingerprint as one of the item's windows.
2. Split fingerprints into ``radius + 1`` blocks. Two fingerprints within Hamming distance ``radius`` share at least
   one block, so a join on the blocks finds every such pair (Manku et al., 2007). An edit occasionally flips more bits,
   so items are also indexed by narrower windows that fit between the tolerated edits. These must match exactly.
3. Around each candidate pair, compare the item with the passages that start and end with one of its shingles, using
   weighted Jaccard similarity. A match may therefore be shorter or longer than the item.

Words are case-insensitive runs of letters and digits, so whitespace and punctuation do not affect matching. Only the
candidate passages are shuffled, not the corpus.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.documents import (
    DOC_KEY,
    build_document_key,
    get_doc_id,
    text_or_empty,
    left_join_attributes,
    exclude_documents,
)
from reelyard.operators.combining import union_all
from reelyard.operators.joins import lookup_join
from reelyard.sources.scratch import materialize, materialize_result

FINGERPRINT_BITS = 63

# Stride for each window width. A width applies to items of at least width + stride - 1 words.
# Widths are odd so that the bitwise majority vote never ties.
STRIDE_BY_WIDTH = {
    1: 1,
    3: 1,
    5: 1,
    7: 2,
    9: 4,
    11: 4,
    15: 4,
    19: 4,
    23: 6,
    31: 6,
    39: 8,
    47: 8,
}

_ALL_BITS = -1

# Edits to low-weight shingles can remove this many times more shingles than they could under uniform weights.
_WEIGHT_SKEW_FACTOR = 1.5


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    ``similarity`` is the minimum Jaccard similarity between their sets of ``shingle_words``-word shingles, weighted by
    character count. A shorter item forms a single shingle. Exact copies are always detected. Edited copies are detected
    whenever an item-sized window stays within ``radius`` bits or a window between two edits is unchanged.

    If ``verbatim_words`` is set, that many consecutive words of an item also match, regardless of similarity. Such runs
    are always detected, which catches items that are partially quoted or missing some lines.

    The last two settings limit memory use and do not affect the match criteria: long texts are scanned in overlapping
    segments, and the index is broadcast in chunks of about ``index_rows`` windows (100 bytes each), one scan per chunk.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 6
    verbatim_words: int | None = field(default=None, kw_only=True)
    segment_words: int = 8192
    index_rows: int = 500_000

    def __post_init__(self):
        if not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(
                f"radius must be from 0 to {FINGERPRINT_BITS - 1}, got {self.radius}"
            )
        if self.verbatim_words is not None and self.verbatim_words < self.shingle_words:
            raise ValueError(
                f"verbatim_words must be at least {self.shingle_words}, got {self.verbatim_words}"
            )


# A 13-gram overlap is the standard criterion for training data contamination (Brown et al., 2020).
DEFAULT_MATCH_CONFIG = MatchConfig(verbatim_words=13)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best ``similarity`` and its passage's zero-based ``first_word`` per matching ``doc_id`` and ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items and documents without words never match, duplicate
    rows in either table count once, and ties go to the earliest passage.
    """
    matches = _find_matches(docs, benchmark, config)
    return matches.select(
        get_doc_id(F.col(DOC_KEY)).alias("doc_id"),
        "item_id",
        "similarity",
        "first_word",
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the best ``similarity`` (0 for clean documents)."""
    matches_by_doc = (
        _find_matches(docs, benchmark, config)
        .groupBy(DOC_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    defaults = {
        "contaminated": F.lit(False),
        "item_ids": F.array(),
        "similarity": F.lit(0.0),
    }
    marked = left_join_attributes(docs, materialize(matches_by_doc, "contaminated"))
    return marked.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item."""

    def find_contaminated_keys() -> DataFrame:
        return _find_matches(docs, benchmark, config).select(DOC_KEY).distinct()

    return exclude_documents(
        docs,
        materialize_result(docs.sparkSession, find_contaminated_keys, "contaminated"),
    )


def compute_window_fingerprints(texts: DataFrame, window_specs: Column) -> DataFrame:
    """Return one row per sliding window over ``words``, with its ``width``, ``window_start`` and ``fingerprint``.

    ``window_specs`` lists each ``stride`` with its ``widths``. A fingerprint is the bitwise majority of the word hashes.
    """
    width = F.col("width")
    start = F.col("window_start")
    max_width = max(STRIDE_BY_WIDTH)
    hashes = F.concat(
        F.transform("words", lambda word: F.xxhash64(word)),
        F.array_repeat(F.lit(0), max_width),
    )
    word_hashes = [f"hashes[window_start + {n}] h{n}" for n in range(max_width)]
    windows = (
        texts.withColumn("hashes", F.coalesce(hashes, F.array()))
        .select("*", F.inline(window_specs))
        .withColumn(
            "window_start", F.explode(F.sequence(F.lit(0), F.size("words"), "stride"))
        )
        .selectExpr(*texts.columns, "widths", "window_start", *word_hashes)
        .withColumn("width", F.explode("widths"))
        .filter(start + width <= F.size("words"))
    )
    # Pad narrower windows with alternating all-one and all-zero votes, which cancel out.
    votes = [
        F.expr(f"if(width > {n}, h{n}, {_ALL_BITS * (n % 2)}L)")
        for n in range(max_width)
    ]
    with_majority = _add_bitwise_majority(
        windows, [*texts.columns, "width", "window_start"], votes
    )
    return with_majority.withColumn(
        "fingerprint", F.col("majority").bitwiseAND(2**FINGERPRINT_BITS - 1)
    ).drop("majority")


def explode_hamming_blocks(windows: DataFrame, *radii: int) -> DataFrame:
    """Explode each window into r + 1 ``block`` keys per radius r. Same-width windows within distance r share a key."""
    block_bounds = (
        [FINGERPRINT_BITS * block // (radius + 1) for block in range(radius + 2)]
        for radius in sorted(set(radii))
    )
    masks = F.array(
        *(
            F.lit(2**high - 2**low).cast("bigint")
            for bounds in block_bounds
            for low, high in pairwise(bounds)
        )
    )
    block = F.xxhash64(
        F.col("fingerprint").bitwiseAND(F.col("mask")), F.col("mask") - F.col("width")
    )
    return (
        windows.withColumn("mask", F.explode(masks))
        .withColumn("block", block)
        .drop("mask")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items"
    )

    words = F.col("words")
    passage = F.col("passage")
    verbatim_words = config.verbatim_words
    shingle_size = F.least(F.size(words), F.lit(config.shingle_words))
    item_shingles = items.withColumn("wanted", _build_shingles(words, shingle_size))
    is_verbatim = (
        F.arrays_overlap(
            _build_shingles(passage, verbatim_words),
            _build_shingles(words, verbatim_words),
        )
        if verbatim_words
        else F.lit(False)
    )
    candidates = lookup_join(_candidates(docs, items, config), item_shingles, "item")
    candidates = _trim_passages(
        candidates.withColumns(
            {"found": _build_shingles(passage, shingle_size), "verbatim": is_verbatim}
        )
    )
    similarity = _total_shingle_weight(
        F.array_intersect("found", "wanted")
    ) / _total_shingle_weight(F.array_union("found", "wanted"))
    best = F.max(
        F.struct(similarity.alias("similarity"), -F.col("first_word"), "first_word")
    ).alias("best")
    scored = candidates.groupBy(DOC_KEY, "item_id").agg(
        best, F.bool_or("verbatim").alias("verbatim")
    )
    matches = scored.filter(
        (F.col("best.similarity") >= config.similarity) | F.col("verbatim")
    )
    return matches.select(DOC_KEY, "item_id", "best.similarity", "best.first_word")


def _trim_passages(candidates: DataFrame) -> DataFrame:
    """Return every slice of ``found`` from the start of a run of ``wanted`` shingles to the end of such a run.

    These include the most similar slice: extending a slice by a matching shingle never lowers its similarity, and
    extending it by a non-matching one never raises it.
    """
    shared = F.col("shared")
    first = F.col("first")
    last = F.col("last")

    def find_run_boundaries(step: int) -> Column:
        return F.array_compact(
            F.transform(
                shared,
                lambda is_shared, i: F.when(
                    is_shared & ~F.get(shared, i + step).eqNullSafe(True), i
                ),
            )
        )

    return (
        candidates.withColumn(
            "shared",
            F.transform("found", lambda shingle: F.array_contains("wanted", shingle)),
        )
        .withColumn("first", F.explode(find_run_boundaries(-1)))
        .withColumn(
            "last", F.explode(F.filter(find_run_boundaries(1), lambda i: i >= first))
        )
        .withColumn("found", F.slice("found", first + 1, last - first + 1))
        .withColumn("first_word", F.col("first_word") + first)
    )


def _candidates(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``passage``, starting at ``first_word``, around each document window similar to an ``item`` window.

    Each index chunk is joined in a separate job, so no job broadcasts more than one chunk.
    """
    index = materialize(_build_benchmark_index(items, config), "item-windows")
    widths, max_length, row_count = index.agg(
        F.sort_array(F.collect_set("width")), F.max("length"), F.count("*")
    ).first()

    segments = _split_into_segments(
        docs, config.segment_words, overlap=2 * (max_length or 0)
    )
    widths_by_stride = groupby(widths or [1], STRIDE_BY_WIDTH.get)
    window_specs = F.array(
        *(
            _make_window_spec(stride, F.lit(list(group)))
            for stride, group in widths_by_stride
        )
    )
    probes = explode_hamming_blocks(
        compute_window_fingerprints(segments, window_specs), config.radius, 0
    )
    num_chunks = math.ceil((row_count or 1) / config.index_rows)
    chunk_id = F.pmod(F.xxhash64("item", "offset"), F.lit(num_chunks))
    chunk_matches = (
        _find_similar_windows(probes, index.filter(chunk_id == i), config.radius)
        for i in range(num_chunks)
    )
    return union_all(
        materialize(_build_candidate_passages(matches), "passages")
        for matches in chunk_matches
    )


def _find_similar_windows(
    probes: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Join each probe to the index windows that share its block and are within the Hamming radius.

    Most block matches are false positives. Each block therefore stores only its fingerprints, in a single array, which
    is much faster to scan than joining rows. Window details are looked up only for the few within the radius.
    """
    blocks = explode_hamming_blocks(index.filter("item_sized"), radius).union(
        explode_hamming_blocks(index.filter("NOT item_sized"), 0)
    )
    fingerprints_by_block = blocks.groupBy("block").agg(
        F.collect_set("fingerprint").alias("listed")
    )
    candidates = probes.join(F.broadcast(fingerprints_by_block), "block").withColumn(
        "other", F.explode("listed")
    )
    matches = candidates.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius
    )
    item_offsets = index.select(
        F.xxhash64("width", "fingerprint").alias("window"), "item", "offset", "length"
    )
    return matches.withColumn("window", F.xxhash64("width", "other")).join(
        F.broadcast(item_offsets), "window"
    )


def _build_candidate_passages(window_matches: DataFrame) -> DataFrame:
    """Extract the span an exact copy would occupy, padded by the item's length on each side to allow for insertions."""
    aligned_start = F.col("window_start") - F.col("offset")
    length = F.col("length")
    start = F.greatest(aligned_start - length, F.lit(0))
    passage = F.slice("words", start + 1, aligned_start + 2 * length - start).alias(
        "passage"
    )
    return window_matches.select(
        DOC_KEY, "item", (F.col("segment_start") + start).alias("first_word"), passage
    ).distinct()


def _build_benchmark_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Fingerprint each item's ``item_sized`` windows and narrower exact-match windows at every ``offset``."""
    length = F.size("words")
    unedited_length = F.least(
        _min_unedited_run_length(length, config), F.lit(config.verbatim_words)
    )
    wide = _max_window_width(length)
    narrow = _max_window_width(unedited_length)
    with_widths = items.select(
        "item",
        "words",
        length.alias("length"),
        wide.alias("wide"),
        narrow.alias("narrow"),
    )
    windows = compute_window_fingerprints(
        with_widths,
        F.array(_make_window_spec(1, F.array_distinct(F.array("wide", "narrow")))),
    )
    offset = F.col("window_start").alias("offset")
    item_sized = (F.col("width") == F.col("wide")).alias("item_sized")
    return windows.select("item", "length", offset, "width", "fingerprint", item_sized)


def _min_unedited_run_length(length: Column, config: MatchConfig) -> Column:
    """Return how many consecutive words stay unchanged when the maximum tolerated edits are spread evenly over an item.

    Truncating either end adds no non-matching shingles, so a short item can lose more words that way.
    """
    similarity = config.similarity
    overlap = config.shingle_words - 1
    num_shingles = F.greatest(length - overlap, F.lit(1))
    max_lost = num_shingles * min(
        _WEIGHT_SKEW_FACTOR * (1 - similarity) / (1 + similarity), 1 - similarity
    )
    num_runs = F.floor(max_lost / max(overlap, 1)) + 1
    run_after_edits = F.ceil((num_shingles - F.round(max_lost)) / num_runs)
    run_after_truncation = F.floor(
        num_shingles * (1 - _WEIGHT_SKEW_FACTOR * (1 - similarity))
    )
    return F.least(
        F.greatest(F.least(run_after_edits, run_after_truncation), F.lit(1)) + overlap,
        length,
    )


def _split_into_segments(docs: DataFrame, length: int, overlap: int) -> DataFrame:
    texts = docs.select(build_document_key(), _words().alias("words"))
    segments = texts.withColumn(
        "segment_start", F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(length)))
    )
    return segments.withColumn(
        "words", F.slice("words", F.col("segment_start") + 1, length + overlap)
    )


def _max_window_width(length: Column) -> Column:
    """Return the largest window width that fits in ``length`` words at any alignment with its stride."""
    return F.greatest(
        *(
            F.when(length >= width + stride - 1, width)
            for width, stride in STRIDE_BY_WIDTH.items()
        )
    )


def _make_window_spec(stride: int, widths: Column) -> Column:
    return F.struct(F.lit(stride).alias("stride"), widths.alias("widths"))


def _add_bitwise_majority(
    df: DataFrame, keep_cols: list[str], votes: list[Column]
) -> DataFrame:
    """Return ``keep_cols`` and the bitwise ``majority`` of an odd number of long columns.

    A tree of full adders computes all 64 counts at once. Each adder reduces three bits of one binary place to a sum
    bit in that place and a carry bit in the next. Unlike a loop over an array, this stays in whole-stage codegen. The
    counters start from a bias chosen so that their top bit is set exactly when there is a majority.
    """
    threshold = len(votes) // 2 + 1
    top_bit = threshold.bit_length()
    bias = 2**top_bit - threshold
    digits = {
        place: [f"{_ALL_BITS}L"] * (bias >> place & 1) for place in range(top_bit)
    }
    df = df.select(
        *keep_cols, *(vote.alias(f"vote_{i}") for i, vote in enumerate(votes))
    )
    digits[0] += df.columns[len(keep_cols) :]
    while any(len(digits[place]) > 1 for place in range(top_bit)):
        sums = defaultdict(list, {top_bit: list(digits.get(top_bit, []))})
        for place in range(top_bit):
            pending = digits[place] + ["0L"] * (len(digits[place]) == 2)
            while len(pending) >= 3:
                a, b, c, *pending = pending
                sums[place].append(f"{a} ^ {b} ^ {c}")
                sums[place + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
            sums[place] += pending
        digits = {
            place: [f"digit_{place}_{n}" for n in range(len(terms))]
            for place, terms in sums.items()
        }
        df = df.selectExpr(
            *keep_cols,
            *(
                f"{term} AS {name}"
                for p in sums
                for term, name in zip(sums[p], digits[p])
            ),
        )
    return df.selectExpr(*keep_cols, f"{' | '.join(digits[top_bit])} AS majority")


def _words() -> Column:
    """Tokenize the text into uppercase words. Unlike lowercasing, this makes the German sharp s match "SS"."""
    return F.regexp_extract_all(
        F.upper(text_or_empty()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def _build_shingles(words: Column, size: Column | int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )


def _total_shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))
