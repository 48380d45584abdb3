"""Language identification for whole texts and for spans within mixed-language texts.

Each word's candidates are limited to the languages that use its script. Naive Bayes on character n-grams scores each
candidate, and Viterbi decoding picks the best label sequence for the text, with a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.scripts import (
    NGRAM_BITS,
    NGRAM_SIZES,
    NUM_SCRIPTS,
    CharacterTable,
    WordBatch,
    unicode_alphabet,
)
from reelyard.llm.text_batches import (
    CHUNK_BYTES,
    to_list_array,
    limit_arrow_batch_size,
    apply_text_udf,
    run_start_mask,
    iter_text_chunks,
    sanitize_text,
    add_struct_fields,
)
from reelyard.llm.viterbi import viterbi_decode
from reelyard.operators.batches import register_pickle_by_value

UNDETERMINED = "und"
SWITCH_PENALTY = 16.0
MIN_SCORE = 0.4

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
_NUM_BUCKETS = 2**NGRAM_BITS
_LOG_PROB_SCALE = 64
_EXCLUDED_SCORE = -(2**28)
_MIN_SCRIPT_SHARE = 0.02
_POOLED_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Per-language model parameters: quantized log-odds for each n-gram bucket, a log prior, and the scripts used.

    The model takes 256 KB per language, regardless of corpus size.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray
    scripts: np.ndarray
    alphabet: CharacterTable


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram and script counts of each ``text`` with a ``lang``. Languages with no letters are skipped."""
    limit_arrow_batch_size(labelled.sparkSession)
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_features, unicode_alphabet()), "lang string, feature int, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS + NUM_SCRIPTS))
    row_indices = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[row_indices.to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    valid_rows = np.flatnonzero(counts[:, _NUM_BUCKETS:].any(axis=1))
    ngram_counts, letter_counts = np.hsplit(counts[valid_rows], [_NUM_BUCKETS])

    # Smooth towards the mean of all languages so that unseen n-grams are neutral, regardless of class imbalance.
    freqs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    mean_freqs = freqs.sum(axis=0) / max(len(valid_rows), 1)
    odds = (
        np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
        * (1 - _POOLED_SHARE)
        + _POOLED_SHARE
    )
    return LanguageModel(
        languages=tuple(languages[row] for row in valid_rows),
        weights=np.rint(np.log(odds) / len(NGRAM_SIZES) * _LOG_PROB_SCALE).astype(
            np.int16
        ),
        priors=np.rint(
            np.log(letter_counts.sum(axis=1) / letter_counts.sum()) * _LOG_PROB_SCALE
        ).astype(np.int64),
        scripts=letter_counts
        >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
        alphabet=unicode_alphabet(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, based only on the text. ``switch_penalty`` is in nats.

    ``lang_pred`` is the language whose spans cover the most letters, weighting each span by its probability; ties are
    broken alphabetically. ``score`` is that weighted fraction of all letters. Spans are in code points, end exclusive.

    Texts without letters get ``und``, a score of 0 and no spans, as do all texts if the model has no languages. Words
    in a script unknown to the model are merged into the surrounding span but do not contribute to the score.
    """
    return add_struct_fields(
        docs,
        apply_text_udf(partial(_identify_batch, model, switch_penalty), _RESULT_SCHEMA),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``. Null texts and texts without letters are always dropped.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    result = apply_text_udf(
        partial(_identify_batch, model, SWITCH_PENALTY), _RESULT_SCHEMA
    )
    return docs.filter(result["score"] >= max(min_score, np.finfo(float).tiny.item()))


def _count_features(
    alphabet: CharacterTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + NUM_SCRIPTS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), CHUNK_BYTES
            ):
                words = alphabet.split(texts)
                lang_counts = counts[language.as_py()]
                lang_counts[1:_NUM_BUCKETS] += np.bincount(
                    words.ngrams.ravel(), minlength=_NUM_BUCKETS
                )[1:]
                lang_counts[_NUM_BUCKETS:] += np.bincount(
                    words.script, words.letters, NUM_SCRIPTS
                ).astype(np.int64)
    for language, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": lang_counts[feature_ids],
            }
        )


def _score_words(model: LanguageModel, words: WordBatch) -> np.ndarray:
    """Return a language-by-word matrix of scores relative to each word's best candidate language."""
    char_scores = (
        sum(weights[buckets] for buckets in words.ngrams) for weights in model.weights
    )
    scores = np.array(
        [np.add.reduceat(row, words.first_ngram, dtype=np.int64) for row in char_scores]
    )
    is_candidate = model.scripts.take(words.script, axis=1)
    best_scores = np.where(is_candidate, scores, scores.min(axis=0)).max(axis=0)
    return np.where(
        is_candidate, np.maximum(scores - best_scores, _EXCLUDED_SCORE), _EXCLUDED_SCORE
    ) * is_candidate.any(axis=0)


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    words = model.alphabet.split(texts)
    num_languages = len(model.languages)
    letter_counts = np.bincount(words.text, words.letters, len(texts))
    coverage = np.zeros((len(texts), num_languages + 1))
    first_word = last_word = label = np.zeros(0, np.intp)
    if num_languages and len(words.text):
        scores = _score_words(model, words)
        is_text_start = run_start_mask(words.text)
        scores[:, is_text_start] += model.priors[:, None]
        path = viterbi_decode(
            scores,
            (np.eye(num_languages) - 1) * round(switch_penalty * _LOG_PROB_SCALE),
            is_text_start,
        )

        first_word = np.flatnonzero(is_text_start | run_start_mask(path))
        last_word, label = np.append(first_word[1:], len(path)) - 1, path[first_word]
        span_scores = np.add.reduceat(scores, first_word, axis=1) / _LOG_PROB_SCALE
        odds = np.exp(span_scores - span_scores.max(axis=0))
        known_letters = np.add.reduceat(
            words.letters * model.scripts.any(axis=0)[words.script], first_word
        )
        probability = odds[label, np.arange(len(first_word))] / odds.sum(axis=0)
        np.add.at(
            coverage, (words.text[first_word], label), known_letters * probability
        )
        first_word, last_word, label = (
            column[letter_counts[words.text[first_word]] > 0]
            for column in (first_word, last_word, label)
        )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    fields = [words.start[first_word], words.end[last_word], lang_names.take(label)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    columns = {
        "lang_pred": lang_names.take(
            np.where(letter_counts > 0, coverage.argmax(axis=1), num_languages)
        ),
        "score": np.minimum(coverage.max(axis=1) / np.maximum(letter_counts, 1), 1.0),
        "lang_spans": to_list_array(
            spans, np.searchsorted(words.text[first_word], np.arange(len(texts) + 1))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


register_pickle_by_value(__name__)
