"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only DataFrame functions.

Each text is split into normalized sentences. Sentences containing a keyword are mapped to known sentence ids, and
ordered rules are then matched against the id sequence. The scan runs row by row and needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.documents import bind_once, text_or_empty
from reelyard.llm.licence_rules import (
    GENERIC_STEMS,
    LEGAL_STEMS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LICENCE_CATEGORY_PATTERNS,
)

UNKNOWN_SENTENCE_ID = "?"

# A sentence ends at a full stop followed by whitespace (except in "v. 2.0"), at a line without words, or at the end
# of a licence tag line. Other line breaks are treated as spaces because licence texts are hard-wrapped.
_SENTENCE_END_PATTERN = r"[.\n](?:(?<!\n)(?<!\bv\.)(?=\s)|(?<=\n)[^\p{L}\p{N}\n]*+\n)"
_TAG_LINE_PATTERN = r"(licen[sc]e(?:-identifier)?:[^\n]*)"
_NOT_NEGATED_PATTERN = r"(?<!\bnot |\bnever |\bno longer |\bnot be |n t )"


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = LICENCE_RULES,
) -> DataFrame:
    """Detect the licences in each text and add the following columns.

    - ``licence_sentences``: the ids of its legal sentences in order, with ``?`` for unrecognized ones.
    - ``licences``: the sorted names of the detected licences.
    - ``terms``: ``restricted``, ``copyleft``, ``permissive``, ``reserved``, or ``unstated`` if no licence is found.

    Non-legal sentences may appear between a rule's sentences. An unrecognized legal sentence breaks the match, as it
    could change the terms. Null or empty texts get empty arrays, and repeated licences are listed once.
    """
    licences = F.col("licences")
    categories = [
        F.when(_any_matches(licences, pattern), name)
        for name, pattern in LICENCE_CATEGORY_PATTERNS.items()
    ]
    return (
        docs.withColumn(
            "licence_sentences", extract_sentence_ids(text_or_empty(), patterns)
        )
        .withColumn("licences", match_rules(F.col("licence_sentences"), rules))
        .withColumn("terms", F.coalesce(*categories, F.lit("unstated")))
    )


def extract_sentence_ids(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the ids of a text's legal sentences. A sentence matching several patterns yields all of their ids."""

    def match_sentence(sentence: Column) -> Column:
        matches = [
            F.struct(
                F.regexp_instr(
                    sentence, F.lit(rf"\b{_NOT_NEGATED_PATTERN}{pattern}\b")
                ).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in patterns.items()
        ]
        ids = F.sort_array(F.filter(F.array(*matches), lambda match: match["at"] > 0))[
            "id"
        ]
        is_legal = _has_stem(sentence, LEGAL_STEMS)
        return bind_once(
            ids,
            lambda known_ids: F.when(
                (F.size(known_ids) == 0) & is_legal, F.array(F.lit(UNKNOWN_SENTENCE_ID))
            ).otherwise(known_ids),
        )

    sentences = F.split(
        F.regexp_replace(F.lower(text), _TAG_LINE_PATTERN, "$1. "),
        _SENTENCE_END_PATTERN,
    )
    candidates = F.filter(
        F.transform(sentences, _normalize),
        lambda sentence: _has_stem(sentence, LEGAL_STEMS + GENERIC_STEMS),
    )
    return F.flatten(F.transform(candidates, match_sentence))


def match_rules(
    ids: Column, rules: Sequence[tuple[str, Sequence[str]]] = LICENCE_RULES
) -> Column:
    """Return the sorted licences whose sentence ids appear consecutively. Rules run in order and consume matched ids."""

    def make_state(remaining: Column, licences: Column) -> Column:
        return F.struct(remaining.alias("rest"), licences.alias("licences"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(acc["rest"], rule["ids"], F.lit("<>"))
        updated = make_state(
            remaining, F.array_append(acc["licences"], rule["licence"])
        )
        return F.when(acc["rest"].contains(rule["ids"]), updated).otherwise(acc)

    rule_structs = [
        F.struct(
            F.lit(name).alias("licence"),
            _serialize_ids(F.lit(list(required_ids))).alias("ids"),
        )
        for name, required_ids in rules
    ]
    matched = F.aggregate(
        F.array(*rule_structs),
        make_state(_serialize_ids(ids), F.array().cast("array<string>")),
        apply_rule,
    )
    return F.sort_array(F.array_distinct(matched["licences"]))


def _normalize(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _has_stem(sentence: Column, stems: Sequence[str]) -> Column:
    padded = F.concat(F.lit(" "), sentence, F.lit(" "))
    return bind_once(
        padded, lambda words: F.greatest(*(words.contains(stem) for stem in stems))
    )


def _serialize_ids(ids: Column) -> Column:
    return F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))


def _any_matches(names: Column, pattern: str) -> Column:
    return F.exists(names, lambda name: name.rlike(pattern))
