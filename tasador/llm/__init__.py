"""Operators for preprocessing crawled documents into language model training data.

They take a DataFrame with ``doc_id`` and ``text`` columns; see ``corpus`` for how they handle edge cases.
The rest of the library does not depend on this package.
"""
