import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelyard.llm.decontamination import (
    FINGERPRINT_BITS,
    STRIDE_BY_WIDTH,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    explode_hamming_blocks,
    mark_contaminated,
    compute_window_fingerprints,
)
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text, words


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def weighted_similarity(a, b):
    a, b = (
        {" ".join(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        for tokens in (a, b)
    )
    return sum(map(len, a & b)) / sum(map(len, a | b))


def find_best_passage(text, item):
    """Return the similarity and word offset of the earliest best-matching passage, by brute-force search."""
    scored = (
        (weighted_similarity(text[start:end], item), start)
        for start, end in combinations(range(len(text) + 1), 2)
    )
    return max(scored, key=lambda passage: passage[0])


def test_window_fingerprints_match_reference_simhash(spark):
    texts = table(
        spark, "words array<string>", [(words(random.Random(0), 330) + ["same"] * 330,)]
    )
    hashes = texts.select(F.transform("words", lambda word: F.xxhash64(word))).first()[
        0
    ]
    window_specs = list(STRIDE_BY_WIDTH.items())
    specs_col = F.array(
        *(
            F.struct(F.lit(s).alias("stride"), F.lit([w]).alias("widths"))
            for w, s in window_specs
        )
    )

    def simhash(window):
        return sum(
            2**bit
            for bit in range(FINGERPRINT_BITS)
            if 2 * sum(h >> bit & 1 for h in window) > len(window)
        )

    expected = [
        (w, start, simhash(hashes[start : start + w]))
        for w, stride in window_specs
        for start in range(0, 661 - w, stride)
    ]
    assert_same_rows(
        compute_window_fingerprints(texts, specs_col).drop("words"), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_pairs_within_hamming_radius_share_a_block(spark, radius):
    rng, pairs = random.Random(radius), []
    for pair_id in range(300):
        fingerprint, flipped_bits = rng.getrandbits(FINGERPRINT_BITS), rng.sample(
            range(FINGERPRINT_BITS), radius
        )
        pairs += [
            (pair_id, 11, fingerprint),
            (pair_id, 11, fingerprint ^ sum(2**bit for bit in flipped_bits)),
        ]
    blocks = explode_hamming_blocks(
        table(spark, "pair int, width int, fingerprint bigint", pairs), radius
    )
    assert (
        blocks.groupBy("pair", "block")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
        .count()
        == 300
    )


def test_finds_exact_copies_at_any_length_and_offset_across_segments_and_index_partitions(
    spark,
):
    rng = random.Random(1)
    items = {
        n: [f"{word}q{n}" for word in words(rng, n)]
        for n in [*range(1, 64), 100, 250, 450]
    }
    docs, expected = [], []
    for length, item in items.items():
        for offset in (0, *rng.sample(range(1, 140), 3)):
            expected.append((len(docs), length, 1.0, offset))
            docs.append(
                (
                    len(docs),
                    " ".join(
                        words(rng, offset) + item + words(rng, rng.choice([0, 9]))
                    ),
                )
            )
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    config = MatchConfig(segment_words=64, index_rows=3000)
    assert_same_rows(
        find_contamination(make_corpus_df(spark, docs), benchmark, config), expected
    )


def test_reports_exact_similarity_for_edited_copies(spark):
    rng = random.Random(2)
    item = words(rng, 70)
    passages = [
        item[:-1] + ["new"],
        ["new"] + item[1:],
        item[:3] + ["new"] + item[4:],
        item[:35],
        sorted(item),
    ]
    texts = [words(rng, 21) + passage + words(rng, 50) for passage in passages]
    best_passages = [find_best_passage(text, item) for text in texts]
    docs = make_corpus_df(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(docs, make_benchmark_df(spark, [(5, " ".join(item))]))
    assert [similarity >= 0.8 for similarity, _ in best_passages] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(matches, [(n, 5, *best_passages[n]) for n in range(3)])


def test_finds_randomly_edited_copies_that_meet_similarity_threshold(spark):
    rng = random.Random(4)
    items = {n: words(rng, n) for n in [*range(14, 64), 100, 150, 250]}
    docs, expected = [], set()
    for length, item in [*items.items()] * 30:
        passage = list(item)
        for _ in range(max(length // 45, 1)):
            passage[
                rng.choice([0, -1, rng.randrange(length), rng.randrange(length)])
            ] = f"new{rng.randrange(99)}"
        if weighted_similarity(passage, item) >= 0.8:
            expected.add((len(docs), length))
        docs.append(
            (
                len(docs),
                " ".join(words(rng, rng.randrange(30)) + passage + words(rng, 9)),
            )
        )
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    missed = expected - set(
        collect_rows(
            find_contamination(make_corpus_df(spark, docs), benchmark).select(
                "doc_id", "item_id"
            )
        )
    )
    assert (
        len(expected) > 900 and not missed
    ), f"missed {len(missed)} of {len(expected)}"


def test_finds_copies_with_insertions_or_deletions_that_meet_similarity_threshold(
    spark,
):
    # The items and their edited copies are synthetic.
    rng = random.Random(5)
    items = {n: words(rng, n) for n in [*range(10, 64), 100, 250]}
    docs, expected = [], {}
    for length, item in [*items.items()] * 6:
        pos, edit_length = rng.randrange(length), rng.randint(1, length // 4)
        with_insertions = (
            item[:pos] + words(rng, count) + item[pos:] for count in (1, edit_length)
        )
        for passage in (
            item[:pos] + item[pos + 1 :],
            *with_insertions,
            item[:-edit_length],
            item[edit_length:],
        ):
            if (similarity := weighted_similarity(passage, item)) >= 0.8:
                expected[len(docs), length] = similarity
            docs.append(
                (
                    len(docs),
                    " ".join(words(rng, rng.randrange(70)) + passage + words(rng, 30)),
                )
            )
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    matches = find_contamination(
        make_corpus_df(spark, docs), benchmark, MatchConfig(segment_words=64)
    ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches}
    missed = expected.keys() - actual.keys()
    assert (
        len(expected) > 800 and not missed
    ), f"missed {len(missed)} of {len(expected)}"
    assert all(actual[key] >= similarity for key, similarity in expected.items())


def test_pipeline_drops_excerpts_and_copy_with_missing_middle_line(spark, tmp_path):
    # The item and its partial copies are synthetic.
    item = [f"item{n}" for n in range(48)]
    lines = [" ".join(item[:19]), " ".join(item[19:29]), " ".join(item[29:])]
    make_benchmark_df(spark, [(1, "\n".join(lines))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def make_excerpts(length):
        return [
            " ".join(
                [
                    generate_text(start, start % 7),
                    *item[start : start + length],
                    generate_text(start, 9),
                ]
            )
            for start in range(49 - length)
        ]

    docs = make_corpus_df(
        spark,
        enumerate(
            [
                f"{generate_text(1, 9)}\n{lines[0]}\n{lines[2]}",
                *make_excerpts(13),
                *make_excerpts(12),
            ]
        ),
    )
    assert_same_rows(
        corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).select("text"),
        zip(make_excerpts(12)),
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, as_if_large):
    item = f"Straße, {generate_text(7, 20)}."
    benchmark = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, generate_text(8, 9)),
            (3, None),
            (4, "..."),
        ],
    )
    uppercase_copy = "!!\n".join(item.upper().split())
    rows = [
        *EDGE_CASE_ROWS,
        (1, uppercase_copy),
        (1, uppercase_copy),
        (1, "clean"),
        (None, generate_text(8, 9)),
    ]
    marked = mark_contaminated(make_corpus_df(spark, rows), benchmark).collect()
    assert len(marked) == len(rows)
    assert_same_rows(
        [(r.doc_id, r.item_ids) for r in marked if r.contaminated],
        [(1, [1, 2])] * 2 + [(None, [])],
    )
    assert all(
        row.item_ids == [] and row.similarity == 0
        for row in marked
        if not row.contaminated
    )


def test_empty_benchmark_drops_nothing(spark):
    assert collect_rows(
        drop_contaminated(
            make_corpus_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        )
    ) == [(1, "text")]
