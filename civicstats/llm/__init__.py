"""Operators that prepare a text corpus for training language models.

The input is any DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on
this subpackage; :mod:`civicstats.llm.jobs` applies each operator to the tables in a directory.
"""
