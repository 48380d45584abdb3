"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow the same rules:

- Other columns pass through unchanged, but an output column overwrites any existing column of the same name.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are distinct documents.
- Rows with the same id and text are duplicates of one document, and all receive the same result.
- An empty corpus produces an empty result with the usual schema.
"""
