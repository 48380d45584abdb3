"""Bloom filter pre-filtering, to avoid shuffling most of a large table in a join that matches few of its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.sources.scratch import materialize

BITS_PER_VALUE = 64
MAX_BITS = 2**28

_WORD_BITS = 64
_PAGE_WORDS = 16


def sieve(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the materialized ``keys_df`` and rows whose key definitely is not.

    Each key sets one bit in a broadcast bitmap that is capped at 32 MB. A saturated bitmap only increases the false
    positive rate.
    """
    num_bits = min(BITS_PER_VALUE * (keys_df.count() + 1), MAX_BITS)
    bit_index = F.pmod(F.xxhash64(key_col), F.lit(num_bits))
    page = F.floor(bit_index / (_WORD_BITS * _PAGE_WORDS)).alias("page")
    word_index = (F.floor(bit_index / _WORD_BITS) % _PAGE_WORDS).cast("int")
    bit_offset = (bit_index % _WORD_BITS).cast("int")

    positions_df = keys_df.select(
        page, word_index.alias("word"), bit_offset.alias("position")
    )
    word_aggs = [
        F.expr(f"bit_or(if(word = {i}, shiftleft(1L, position), 0L))")
        for i in range(_PAGE_WORDS)
    ]
    bitmap_df = materialize(
        positions_df.groupBy("page").agg(F.array(*word_aggs).alias("words")), "sieve"
    )

    is_set = F.getbit(F.col("words")[word_index], bit_offset).eqNullSafe(1)
    joined_df = df.select("*", page).join(F.broadcast(bitmap_df), "page", "left")
    return joined_df.filter(is_set).select(df.columns), joined_df.filter(
        ~is_set
    ).select(df.columns)
