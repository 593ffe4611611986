"""Operators that turn raw text, pages and embeddings into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Operators that add columns overwrite input columns
of the same name and preserve all others. Empty input produces an empty result with the normal
output schema.
"""
