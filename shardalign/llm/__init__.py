"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Words are
delimited by ASCII whitespace, and null text is treated as empty. Columns added by an operator
overwrite input columns of the same name; all other columns pass through.
"""
