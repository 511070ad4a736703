"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Document operators read the ``doc_id`` and
``text`` columns; other columns are ignored or passed through, regardless of their names.
"""
