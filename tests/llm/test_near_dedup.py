import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from reelyard.llm.shingle_sets import compute_min_max_signatures, build_shingle_sets
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text, words


def get_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def reference_near_dedup(rows, threshold_percent):
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def make_near_duplicate_groups():
    """Generate rows for near-duplicate detection.

    Includes a large cluster with varying edit distances, a long chain of overlapping texts, exact duplicates,
    and pairs at and just below 85% Jaccard similarity.
    """
    rng = random.Random(0)
    base_words = words(rng, 150)
    chain_words = words(rng, 400)
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [base_words] * 30
    for _ in range(130):
        edited = list(rng.choice([base_words, base_words, texts[-1]]))
        for pos in rng.sample(range(150), rng.randint(1, 5)):
            edited[pos] = rng.choice(chain_words)
        texts.append(edited)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        numbered_words[:24],
        numbered_words[:21],
        numbered_words[100:125],
        numbered_words[100:121],
        ["Few", "WORDS"],
        ["few\twords"],
    ]
    texts += [["É", "a"], ["é", "a"], ["few", "words", "more"]]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_connected_components_match_all_pairs_reference(spark):
    rows = make_near_duplicate_groups() + EDGE_CASE_ROWS
    marked = mark_near_duplicates(make_corpus_df(spark, rows), MinHashConfig(0.85))
    assert_same_rows(marked.drop("text"), reference_near_dedup(rows, 85))


def test_clusters_spanning_many_blocks_stay_connected(spark, as_if_large):
    rows = make_near_duplicate_groups()
    marked = mark_near_duplicates(
        make_corpus_df(spark, rows), MinHashConfig(0.85, block_shingles=500)
    )
    assert_same_rows(marked.drop("text"), reference_near_dedup(rows, 85))


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(4, 200)
    docs = make_corpus_df(
        spark,
        [
            (None, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (3, text),
            (4, ""),
            (5, ""),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(2, f"{text} more"), (4, ""), (5, "")]
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [" ".join(f"w{n}" for n in range(start, start + 84)) for start in (0, 20)]
    signatures = compute_min_max_signatures(
        build_shingle_sets(pa.array(texts), 5), permutations=4000
    )
    assert np.mean(signatures[..., 0] == signatures[..., 1], axis=0) == pytest.approx(
        [0.6, 0.6], abs=0.03
    )
