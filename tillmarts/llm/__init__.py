"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Documents are DataFrame rows with an integer ``doc_id`` and a ``text`` column. Per-document operators
are column functions. Cross-document operators take and return DataFrames.
"""
