"""Build document keys and join results computed on narrow tables back to the full document rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column
from reelyard.llm.sieve import sieve
from reelyard.operators.joins import Salting, lookup_join
from reelyard.operators.sizing import fits_broadcast
from reelyard.sources.scratch import materialize

DOC_KEY = "key"

_KEY_NUMBER_FIELD = f"{DOC_KEY}.number"


def build_document_key() -> Column:
    """Build a compact key that identifies a document even if its id is null or duplicated. Keys sort in corpus order."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("number"),
        F.xxhash64("text").alias("text_hash"),
    ).alias(DOC_KEY)


def get_doc_id(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.when(~key["unnumbered"], key["number"])


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join a materialized table with one row for every key. Its ``rows`` column holds each key's row count in ``docs``."""
    salting = Salting.of_counts(decisions, DOC_KEY, "rows")
    attributes = decisions.drop("rows")
    added_cols = attributes.drop(DOC_KEY).columns
    joined = salting.spread(_pack_with_key(docs, *added_cols)).join(
        salting.replicate(attributes), salting.join_columns, "left"
    )
    return joined.select("document.*", *added_cols)


def left_join_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join a materialized table with at most one row per key. Unmatched documents get nulls."""
    added_cols = attributes.drop(DOC_KEY).columns
    candidates, unmatched = _split_join_candidates(
        _pack_with_key(docs, *added_cols), attributes
    )
    joined = lookup_join(candidates, attributes, DOC_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select("document.*", *added_cols)


def join_texts(lookup: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document ``text`` to a materialized table with at most one row per key."""
    candidates, _ = sieve(
        docs.select(build_document_key(), "text"), lookup, _KEY_NUMBER_FIELD
    )
    return candidates.dropDuplicates([DOC_KEY]).join(lookup, DOC_KEY)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose key appears in the materialized ``keys`` table."""
    candidates, unmatched = _split_join_candidates(_pack_with_key(docs), keys)
    return (
        lookup_join(candidates, keys.select(DOC_KEY), DOC_KEY, "left_anti")
        .unionByName(unmatched)
        .select("document.*")
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept``. See :func:`join_decisions` for the format of ``decisions``."""
    dropped_or_duplicated = materialize(
        decisions.filter("NOT kept OR rows > 1").select(DOC_KEY, "kept"), "surplus"
    )
    candidates, unmatched = sieve(
        _pack_with_key(docs), dropped_or_duplicated, _KEY_NUMBER_FIELD
    )
    deduplicated = candidates.dropDuplicates([DOC_KEY]).join(
        dropped_or_duplicated.filter("NOT kept"), DOC_KEY, "left_anti"
    )
    return deduplicated.unionByName(unmatched).select("document.*")


def _split_join_candidates(
    keyed_docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates and rows that can skip the join. A broadcast join needs no prefiltering."""
    return (
        (keyed_docs, keyed_docs.limit(0))
        if fits_broadcast(lookup)
        else sieve(keyed_docs, lookup, _KEY_NUMBER_FIELD)
    )


def _pack_with_key(docs: DataFrame, *replaced_cols: str) -> DataFrame:
    """Return the key and a struct of the caller's columns, so their names cannot collide with internal columns."""
    return docs.select(
        build_document_key(),
        F.struct(*map(as_column, docs.drop(*replaced_cols).columns)).alias("document"),
    )
