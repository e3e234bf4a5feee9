"""Preparation of text corpora for language-model training.

Each module holds one operator and its preset query of ``(spark, tables_dir)``.
Inputs are DataFrames of documents with ``doc_id`` and ``text`` (``lang`` and
``source`` where an operator groups by them). Other columns pass through under
their own names: operators keep the input row in one struct while they work,
so no column name of the caller can clash with theirs.
"""
