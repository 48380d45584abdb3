import random

import pytest

import corpus_pipeline
from reelyard.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from reelyard.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text


def reference_line_dedup(texts, min_chars):
    """Deduplicate lines by brute force, without fingerprints.

    Checks every run of lines that reaches ``min_chars`` but falls short without its first or its last line.
    """
    first_occurrences = {}
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        for last in range(len(lines)):
            for first in range(last + 1):
                run = tuple(line.strip(" \t\r") for line in lines[first : last + 1])
                sizes = [len(line) + 1 for line in run]
                if sum(sizes) >= min_chars > sum(sizes) - max(sizes[0], sizes[-1]):
                    if first_occurrences.setdefault(run, (doc_id, last)) < (
                        doc_id,
                        first,
                    ):
                        removed.update(range(first, last + 1))
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), sorted(removed)


@pytest.mark.parametrize("min_chars", [6, 14])
def test_winnowing_finds_all_repeated_runs(spark, as_if_large, min_chars):
    rng = random.Random(min_chars)
    common_lines = ["", "a", " a\r", "bb", "ccc", "dddd", "a long line of its own"]
    lines = [
        rng.choice(common_lines) if rng.random() < 0.7 else str(rng.randrange(3000))
        for _ in range(2400)
    ]
    texts = [
        "\n".join(lines[start : start + rng.randint(1, 16)])
        for start in range(0, 2400, 12)
    ]
    deduplicated = remove_repeated_lines(
        make_corpus_df(spark, enumerate(texts)), min_chars
    )
    assert_same_rows(deduplicated, reference_line_dedup(texts, min_chars))


def test_edge_case_rows_are_unchanged_and_null_ids_sort_last(spark):
    passage = "\n".join(generate_text(seed, 3) for seed in range(50, 70))
    rows = [*EDGE_CASE_ROWS, (None, f"top\n{passage}\nend"), (5, f"other\n{passage}")]
    expected = [
        *((*row, []) for row in EDGE_CASE_ROWS),
        (None, "top\nend", list(range(1, 21))),
        (*rows[-1], []),
    ]
    assert_same_rows(remove_repeated_lines(make_corpus_df(spark, rows)), expected)


@pytest.mark.parametrize(("line", "first_run"), [("", 50), ("ab", 17)])
def test_keeps_only_first_run_of_many_identical_short_lines(spark, line, first_run):
    count = 100_000
    text = "\n".join([line] * count)
    first_doc, second_doc = sorted(
        remove_repeated_lines(
            make_corpus_df(spark, [(1, text), (2, f"{text}\nend")])
        ).collect()
    )
    assert tuple(first_doc) == (
        1,
        "\n".join([line] * first_run),
        list(range(first_run, count)),
    )
    assert tuple(second_doc) == (2, "end", list(range(count)))


def test_drops_emptied_documents_and_updates_length_of_shortened_ones(spark):
    line = generate_text(3, 20)
    rows = [
        (1, line, 7),
        (2, f"{line}\n", 7),
        (3, f"own\n{line}", 7),
        (4, "", 7),
        (5, None, None),
    ]
    deduplicated = drop_repeated_lines(
        table(spark, "doc_id bigint, text string, n bigint", rows), length_column="n"
    )
    assert_same_rows(
        deduplicated, [(1, line, 7), (3, "own", 3), (4, "", 7), (5, None, None)]
    )


def wrap_with_unique_lines(doc_id, *lines):
    return doc_id, "\n".join([f"top of {doc_id}", *lines, f"end of {doc_id}"])


def test_keeps_only_first_occurrence_of_boilerplate_of_any_length(spark, tmp_path):
    boilerplate = (
        ["Subscribe to our weekly letter"] * 2
        + ["Read more"] * 5
        + ["広告"] * 17
        + ["*"] * 25
    )
    lines = boilerplate + ["Yes."] * 9 + [" "] * 60
    rows = [wrap_with_unique_lines(n, line) for n, line in enumerate(lines)]
    expected = [
        wrap_with_unique_lines(n) if line in boilerplate[:n] else rows[n]
        for n, line in enumerate(lines)
    ]
    docs = make_corpus_df(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        deduplicated_lines(spark, str(tmp_path)).select("doc_id", "text"), expected
    )
    assert_same_rows(
        corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path)), expected
    )


def test_removes_source_code_boilerplate_but_keeps_braces(spark, as_if_large):
    rows = [wrap_with_unique_lines(n, "// Do not edit", "}") for n in range(30)]
    expected = [
        rows[0],
        rows[0],
        *(wrap_with_unique_lines(n, "}") for n in range(1, 30)),
    ]
    assert_same_rows(
        drop_repeated_lines(make_corpus_df(spark, [rows[0], *rows])), expected
    )
