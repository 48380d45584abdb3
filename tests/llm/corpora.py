"""Small synthetic corpora, and the edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import table

SYLLABLES = "ba ke li mo nu ra se ti vo wu pra sko len dor fim gul".split()


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    seed: int, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(random.Random(seed), word_count, syllables))


def make_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n "),
    (None, "a text without an id"),
    (None, None),
    (9004, generate_text(1, 30)),
    (9004, generate_text(1, 30)),
    (9005, "one of two texts under one id"),
    (9005, "the other of them"),
    (-(2**63), "Ünï çödé 日本語 🙂 ​ \x00 İẞ\r\n"),
    (2**63 - 1, "\n".join(generate_text(seed, 100) for seed in range(1000, 1200))),
    (9006, "x" * 20_000),
]
