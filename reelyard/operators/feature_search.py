"""Exact top-k cosine similarity search over feature sets, without a full self-join on each feature.

A feature's IDF weight is ln(items / items with the feature), and its ``mass`` is the squared weight. The cosine
similarity of two items is the total mass of their shared features divided by the product of their norms.
A posting is an (item, feature) row: ``seekers`` are the query-side postings and ``holders`` the indexed ones.

1. For each of its features, an item is compared with the few items that have that feature and the smallest norms.
   This gives a lower bound on its k-th highest similarity.
2. Features are ordered from rare to common. A pair is generated from its rarest shared feature, so its shared mass
   cannot exceed either item's remaining mass (the suffix bound of Bayardo, Ma and Srikant, 2007). Each posting list
   is ranked by that bound and split into levels of doubling size, and an item probes only the levels that could meet
   its lower bound. Common features have low weights and come last, so few of their postings are ever probed.
3. Bit signatures of the remaining features, with separate words for low-weight ones, give an upper bound on the
   additional mass a candidate pair can share. This prunes most candidates; the rest are scored on their full sets.

Bounds are computed in single precision to halve their shuffle size. Scores use double precision.

The features of one item must fit in a single row. There is no limit on the number of items per feature.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import top_per_group, with_running_total
from reelyard.operators.sizing import fits_broadcast, repartition_small_input
from reelyard.sources.scratch import materialize

POSTINGS_PER_CELL = 1024
DECIMALS = 9

_FIRST_LEVEL_SIZE = 16
_CELLS_PER_SORT = 64

# Number of 64-bit signature words per mass band, keyed by the band's upper limit.
_SIGNATURE_WORDS_BY_MASS = {math.log(64) ** 2: 1, math.log(1024) ** 2: 2, math.inf: 3}
_WORD_MASS_LIMITS = [
    mass
    for mass, num_words in _SIGNATURE_WORDS_BY_MASS.items()
    for _ in range(num_words)
]
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(len(_WORD_MASS_LIMITS))]
_PARTNER_ALIASES = {"item": "partner"} | {
    name: f"partner_{name}" for name in ("norm", "rest", "codes", *_SIGNATURE_COLUMNS)
}

# Pruning margin that covers single-precision error and the rounding of similarity scores.
_SIMILARITY_TOLERANCE = 2.0**-19 + 2 * 10.0**-DECIMALS


def top_similar_sets(
    features: DataFrame,
    item_count: int,
    k: int,
    holders_per_cell: int = POSTINGS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` most similar items for each item, given (``item``, ``feature``) rows.

    Returns ``item``, ``rank``, ``partner``, ``shared`` and ``similarity``. ``item_count`` includes items without
    features. Partners must share a feature that not every item has. They are ranked by similarity rounded to nine
    decimals, then by id. Duplicate rows count once, and rows containing a null are ignored.
    """
    postings = materialize(_build_postings(features, item_count), "postings")
    vectors = materialize(_build_sparse_vectors(postings), "feature-vectors")
    pairs = materialize(
        _candidates(postings, vectors, k, holders_per_cell), "candidates"
    )

    partners = vectors.drop("masses").withColumnsRenamed(_PARTNER_ALIASES)
    joined = lookup_join(
        repartition_small_input(pairs) if fits_broadcast(vectors) else pairs,
        partners,
        "partner",
    )
    joined = lookup_join(joined, vectors, "item", keys_like=pairs)
    joined = joined.withColumn("common", F.array_intersect("codes", "partner_codes"))
    masses = F.transform(
        "common", lambda code: F.col("masses")[F.array_position("codes", code) - 1]
    )
    similarity = F.aggregate(masses, F.lit(0.0), lambda acc, x: acc + x) / (
        F.col("norm") * F.col("partner_norm")
    )
    shared_count = F.size("common").cast("bigint")
    scored = joined.select(
        "item", "partner", shared_count.alias("shared"), similarity.alias("similarity")
    )
    top_k = top_per_group(
        scored, ["item"], [F.round("similarity", DECIMALS).desc(), "partner"], k
    )
    return top_k.select("item", "rank", "partner", "shared", "similarity")


def _build_postings(features: DataFrame, item_count: int) -> DataFrame:
    """Build one posting per item and shared feature, with the feature's ``code`` and ``mass`` and the item's ``norm``.

    ``rest`` is the suffix mass: the item's total mass in this feature and its more common ones. The signature sets
    a bit for each of the more common features, and ``hidden`` counts their hash collisions.
    """
    item_features = materialize(
        features.select("item", "feature").dropna().distinct(), "features"
    )
    counts = (
        item_features.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") < item_count)
    )
    codes = materialize(
        counts.withColumn("code", F.monotonically_increasing_id()), "feature-codes"
    )
    weighted = lookup_join(item_features, codes, "feature").withColumn(
        "mass", F.log(item_count / F.col("holders")) ** 2
    )

    item_window = Window.partitionBy("item").orderBy(F.desc("holders"), "code")
    preceding_window, running_window, full_window = (
        item_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    )
    bit = F.expr("shiftleft(1L, int(xxhash64(code) & 63))")
    word_by_mass = {
        mass: _WORD_MASS_LIMITS.index(mass) + F.pmod(F.hash("code"), F.lit(n))
        for mass, n in _SIGNATURE_WORDS_BY_MASS.items()
    }
    word_index = F.coalesce(
        *[
            F.when(F.col("mass") <= limit, index)
            for limit, index in word_by_mass.items()
        ]
    )
    signature = [
        F.coalesce(
            F.bit_or(F.when(word_index == index, bit)).over(preceding_window), F.lit(0)
        ).alias(name)
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    suffix_mass = F.sum("mass").over(running_window).alias("rest")
    norm = F.sqrt(F.sum("mass").over(full_window)).alias("norm")
    hashed_count = F.count("*").over(preceding_window).alias("signed")
    postings = weighted.select(
        "item", "code", "mass", "holders", suffix_mass, norm, hashed_count, *signature
    ).filter("holders > 1")
    return postings.withColumn(
        "hidden", F.col("signed") - reduce(add, map(F.bit_count, _SIGNATURE_COLUMNS))
    ).drop("signed")


def _build_sparse_vectors(postings: DataFrame) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("mass", "code"))).alias("entries")
    vectors = postings.groupBy("item", "norm").agg(entries)
    return vectors.select(
        "item",
        "norm",
        F.col("entries.code").alias("codes"),
        F.col("entries.mass").alias("masses"),
    )


def _candidates(
    postings: DataFrame, vectors: DataFrame, k: int, holders_per_cell: int
) -> DataFrame:
    """Return the (``item``, ``partner``) pairs that could still be in the item's top ``k`` after pruning."""
    postings = postings.withColumns(
        {name: F.col(name).cast("float") for name in ("mass", "rest", "norm")}
    )
    # Items with identical vectors always tie, so only those with the lowest ids can appear as partners.
    eligible = top_per_group(vectors, ["codes", "norm"], ["item"], k + 1).select("item")
    excluded = materialize(
        vectors.select("item").join(eligible, "item", "left_anti"), "surplus"
    )
    holders = _rank_postings(
        lookup_join(postings, excluded, "item", "left_anti"), holders_per_cell
    )
    seekers = lookup_join(
        postings,
        materialize(_compute_similarity_lower_bounds(postings, holders, k), "floors"),
        "item",
        "left",
    )
    threshold = (
        F.coalesce("floor", F.lit(0.0)) - _SIMILARITY_TOLERANCE * F.col("norm")
    ).cast("float")
    probes = _visits(seekers.withColumn("needed", threshold), holders)
    pairs = lookup_join(
        probes, holders.drop("code"), "cell", keys_like=holders.select(_first_cell())
    )

    threshold = F.col("needed") * F.col("partner_norm")
    candidates = pairs.filter(
        (F.least("rest", "partner_rest") >= threshold)
        & (_shared_mass_upper_bound() >= threshold)
    )
    return candidates.filter("item != partner").select("item", "partner").distinct()


def _first_cell() -> Column:
    """Return the key of a feature's first cell, which nearly all items with that feature probe."""
    return F.struct(
        "code",
        F.lit(0).cast("bigint").alias("level"),
        F.lit(1).cast("bigint").alias("part"),
    ).alias("cell")


def _shared_mass_upper_bound() -> Column:
    """Return an upper bound on a pair's shared mass, based on the matched feature and the signature overlap."""
    bit_counts = [
        F.bit_count(F.col(name).bitwiseAND(F.col(_PARTNER_ALIASES[name])))
        for name in _SIGNATURE_COLUMNS
    ]
    mass = F.col("mass").cast("double")
    max_masses = [F.least(mass, F.lit(limit)) for limit in _WORD_MASS_LIMITS]
    collisions = F.when(reduce(add, bit_counts) > 0, F.col("hidden")).otherwise(0)
    return reduce(
        add,
        (count * max_mass for count, max_mass in zip(bit_counts, max_masses)),
        (1 + collisions) * mass,
    )


def _rank_postings(postings: DataFrame, holders_per_cell: int) -> DataFrame:
    """Build the partner-side index, assigning each posting to a bounded-size ``cell`` within a level of its feature.

    Each posting list is sorted in a single task, unless it spans more than ``_CELLS_PER_SORT`` cells.
    """
    order_by = [(F.col("rest") / F.col("norm")).desc(), "item"]
    columns = ["item", "code", "rest", "norm", *_SIGNATURE_COLUMNS]
    fits_one_task = F.col("holders") <= _CELLS_PER_SORT * holders_per_cell
    row_number = (
        F.row_number()
        .over(Window.partitionBy("code").orderBy(*order_by))
        .alias("running_total")
    )
    ranked = postings.filter(fits_one_task).select(*columns, row_number)
    if not (hot_postings := postings.filter(~fits_one_task).select(columns)).isEmpty():
        ranked = ranked.unionByName(
            with_running_total(hot_postings, ["code"], order_by, F.lit(1)).drop(
                "group_total"
            )
        )
    rank = F.col("running_total")
    level = F.ceil(F.log2(F.ceil(rank / _FIRST_LEVEL_SIZE)))
    part = F.ceil(rank / holders_per_cell)
    cell = F.struct("code", level.alias("level"), part.alias("part")).alias("cell")
    return materialize(
        ranked.select(*columns, cell).withColumnsRenamed(_PARTNER_ALIASES), "holders"
    )


def _compute_similarity_lower_bounds(
    postings: DataFrame, holders: DataFrame, k: int
) -> DataFrame:
    """Compute ``floor``, a lower bound on each item's k-th highest similarity, multiplied by the item's norm.

    Items with fewer than ``k`` partners are omitted. Each feature's lowest-norm partners are joined to the postings
    as arrays and exploded only after the shuffle.
    """
    lowest_norm = holders.select("code", "partner", "partner_norm")
    lowest_norm = top_per_group(
        lowest_norm, ["code"], ["partner_norm", "partner"], k + 1
    ).groupBy("code")
    lowest_norm = lowest_norm.agg(
        F.collect_list(F.struct("partner", "partner_norm")).alias("entries")
    )
    lowest_norm = materialize(
        lowest_norm.select("code", "entries.partner", "entries.partner_norm"),
        "shortest",
    )
    pairs = (
        lookup_join(postings.select("item", "code", "mass"), lowest_norm, "code")
        .drop("code")
        .repartition("item")
    )
    pairs = pairs.select(
        "item", "mass", F.inline(F.arrays_zip("partner", "partner_norm"))
    ).filter("item != partner")
    lower_bound = F.sum(F.col("mass") / F.col("partner_norm")).alias("floor")
    top_k = top_per_group(
        pairs.groupBy("item", "partner").agg(lower_bound),
        ["item"],
        [F.desc("floor")],
        k,
    )
    return top_k.filter(F.col("rank") == k).select("item", F.col("floor").cast("float"))


def _visits(seekers: DataFrame, holders: DataFrame) -> DataFrame:
    """Expand each query posting to one row per ``cell`` of its feature that could meet the ``needed`` threshold."""
    level_stats = holders.groupBy("code", "cell.level").agg(
        F.max(F.col("partner_rest") / F.col("partner_norm")).alias("reach"),
        F.min("partner_norm").alias("least_norm"),
        F.min("cell.part").alias("first_part"),
        F.max("cell.part").alias("last_part"),
    )
    joined = lookup_join(seekers, materialize(level_stats, "levels"), "code")
    probes = joined.filter(
        F.least("reach", F.col("rest") / F.col("least_norm")) >= F.col("needed")
    )
    probes = probes.withColumn("part", F.explode(F.sequence("first_part", "last_part")))
    cell = F.struct("code", "level", "part").alias("cell")
    return probes.select(
        cell, "item", "mass", "rest", "needed", "hidden", *_SIGNATURE_COLUMNS
    )
